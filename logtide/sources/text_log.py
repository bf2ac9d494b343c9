"""Plain-text access logs: one row per line, with the file each line came from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.parse import assign_row_id


def _qualified_prefix(spark: SparkSession, folder: str) -> str:
    """The folder as Spark spells file paths on its file system, ending in '/'."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    system = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return system.makeQualified(path).toString().rstrip("/") + "/"


def read_text_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of every file below ``folder``.

    Columns: ``file_name`` (path relative to the folder), ``value`` (the line,
    without its LF or CR LF end; a CR elsewhere is text) and ``row_id``, a unique id that grows with
    the position of the line in its file.  ``file_path`` and ``block_start``
    are kept so that "first line received" can be decided as file order.
    Files are split across tasks like any text source; nothing is read on the
    driver.
    """
    prefix = _qualified_prefix(spark, folder)
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(folder)
        .select(
            F.regexp_replace("value", "\r$", "").alias("value"),
            # Spark percent-encodes file paths; a plus sign stands for itself in them.
            F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))).alias("file_path"),
            F.col("_metadata.file_block_start").alias("block_start"),
        )
    )
    named = lines.select(
        F.when(
            F.startswith(F.col("file_path"), F.lit(prefix)),
            F.substring(F.col("file_path"), len(prefix) + 1, 1 << 30),
        )
        .otherwise(F.col("file_path"))
        .alias("file_name"),
        "value",
        "file_path",
        "block_start",
    )
    return assign_row_id(named)


def write_text_log(lines: DataFrame, folder: str, mode: str = "append") -> None:
    """Write one text column as log lines, one file per task, appending by default."""
    lines.write.mode(mode).text(folder)
