"""Rotated logs: older files compressed, the newest plain, read into numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.sources.text_log import read_text_log

COMPRESSED = r"\.gz$"


def ingest_rotated_logs(spark: SparkSession, folder: str, table_folder: str) -> DataFrame:
    """Every line below ``folder`` with its file and place there: file_name (without '.gz'), position (from 1) and value.

    Plain and compressed files go through the same reader; large plain files
    are read in blocks by several tasks.  The lines are first stored with the
    block they came from, so that a block's lines are numbered from what is
    stored, however a later reading would cut the files: a line's position is
    its place in the block after the lines of the blocks before.
    """
    lines = read_text_log(spark, folder)
    lines.select("file_path", "file_name", "block_start", "row_id", "value").write.parquet(table_folder)
    stored = spark.read.schema("file_path string, file_name string, block_start long, row_id long, value string").parquet(table_folder)
    blocks = stored.groupBy("file_path", "block_start").agg(F.min("row_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
    before = (
        blocks.groupBy("file_path")
        .agg(F.sort_array(F.collect_list(F.struct("block_start", "first_id", "n"))).alias("blocks"))
        .select("file_path", F.posexplode("blocks").alias("at", "block"), "blocks")
        .select(
            "file_path", "block.block_start", "block.first_id",
            F.aggregate(F.slice("blocks", 1, F.col("at")), F.lit(0).cast("long"), lambda sum_, b: sum_ + b["n"]).alias("lines_before"),
        )
    )
    return stored.join(before, ["file_path", "block_start"]).select(
        F.regexp_replace("file_name", COMPRESSED, "").alias("file_name"),
        (F.col("lines_before") + F.col("row_id") - F.col("first_id") + 1).alias("position"),
        "value",
    )
