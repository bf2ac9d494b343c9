"""Erasing clients from stored layers on request."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.text import strip_control
from logtide.sources.catalog import replace_table


def busiest_clients(layer: DataFrame, k: int = 10) -> list[str]:
    """The ``k`` clients with most rows, the smaller text first on ties."""
    counted = layer.where(F.col("client_ip").isNotNull()).groupBy("client_ip").count()
    return [row.client_ip for row in counted.orderBy(F.desc("count"), "client_ip").limit(k).collect()]


def _survivors_of(table: str) -> str:
    """The table beside ``table`` that holds its remaining rows until they have replaced it."""
    return f"{table[:-1]}_remaining`" if table.endswith("`") else f"{table}_remaining"


def _finish(spark: SparkSession, table: str) -> None:
    """Puts the remaining rows in the place of ``table``.  They exist only once they are completely written."""
    remaining = _survivors_of(table)
    replace_table(spark.table(remaining), table)
    spark.sql(f"DROP TABLE {remaining}")


def erase_clients(spark: SparkSession, tables: Sequence[str], clients: Sequence[str]) -> DataFrame:
    """Erases every row of ``clients`` from each of ``tables``; returns the rows erased from each (table_name, n_erased).

    Addresses are compared as exact text without the white space that an
    untrimmed layer may have around them.  Rows without an address stay.  The
    remaining rows are written beside a table before they replace it, files
    and all; a run that was stopped in between is completed by the next one.
    A table that holds none of the clients is left as it is.
    """
    wanted = [client for client in clients if client]
    erased: Column = F.coalesce(strip_control(F.col("client_ip")).isin(wanted), F.lit(False))
    report = []
    for table in tables:
        if spark.catalog.tableExists(_survivors_of(table).replace("`", "")):
            _finish(spark, table)
        found = spark.table(table).where(erased).count()
        if found:
            replace_table(spark.table(table).where(~erased), _survivors_of(table))
            _finish(spark, table)
        report.append((table.replace("`", ""), found))
    return spark.createDataFrame(report, "table_name string, n_erased long")
