"""Catalog tables: replace, count, and day-partitioned folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def replace_table(df: DataFrame, name: str, replace: bool = True) -> DataFrame:
    """Drop and recreate the managed table ``name`` with the rows of ``df``.

    Returns the table as it now stands in the catalog, so that later steps
    read the written data instead of recomputing ``df``.  Without
    ``replace``, an existing table is an error and is left untouched.
    """
    df.write.mode("overwrite" if replace else "errorifexists").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def table_row_count(spark: SparkSession, name: str) -> DataFrame:
    """One row, ``row_count``: the number of rows in table ``name``."""
    return spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))


def write_day_partitions(df: DataFrame, folder: str, day_col: str = "day") -> None:
    """Write ``df`` partitioned by ``day_col``, replacing only the days it holds.

    Rows with a NULL day go to one partition of their own.  Rewriting the rows
    of one day replaces that day's folder and leaves the others in place, so
    a rerun of any day gives the same result.  The rebalance hint gathers each
    day into few files while adaptive execution splits a day too large for
    one task.
    """
    (
        df.hint("rebalance", day_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_col)
        .parquet(folder)
    )


def read_day_partitions(spark: SparkSession, folder: str, schema: StructType, days=None, day_col: str = "day") -> DataFrame:
    """Read a day-partitioned folder as ``schema``; ``days`` prunes the scan to those partitions."""
    df = spark.read.schema(schema).parquet(folder)
    if days is not None:
        df = df.where(F.col(day_col).isin(list(days)))
    return df
