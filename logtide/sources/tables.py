"""Columnar tables: the collector's shipments and the layers as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in ``folder``; filters and projections push into the scan."""
    return spark.read.parquet(table_path(folder, name))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The collector's ``access_lines`` table."""
    return read_table(spark, folder, "access_lines")


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, in any file system that Spark can reach."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(location)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Removes a folder that the caller made itself, in any file system that Spark can reach."""
    location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(location, True)
