"""Files clustered by client and time, so that a lookup by either reads only a part of them.

Rows are cut into bands of clients and each band into slices of time.  The
cuts come from a bounded sample, so that every file gets about equally many
rows.  A manifest beside the files keeps each one's smallest and largest
client and time; a lookup opens only the files that can hold a match.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import timefmt

FILES = 64
#: Rows that the cuts are taken from: about a thousand for each file, so files differ by some per cent in size.
SAMPLE_PER_FILE = 1000


def _keys(rows: DataFrame) -> tuple[Column, Column]:
    """What rows are ordered by in each direction; a hash parts the rows of one client or second, NULLs first."""
    tie = F.xxhash64(*rows.columns)
    seconds = timefmt.wall_clock_epoch_seconds(F.col("datetime"))
    by_client = F.struct(F.coalesce("client_ip", F.lit("")).alias("client"), tie.alias("tie"))
    return by_client, F.struct(F.coalesce(seconds, F.lit(-(1 << 62))).alias("second"), tie.alias("tie"))


def _cuts(ordered: list, parts: int) -> list:
    """The ``parts`` - 1 values that part ``ordered`` evenly."""
    return [ordered[len(ordered) * i // parts] for i in range(1, parts)] if ordered else []


def _place(key: Column, cuts: list, like: str) -> Column:
    """How many of ``cuts`` the key lies at or above."""
    return sum((F.when(key >= F.struct(*map(F.lit, cut)).cast(like), 1).otherwise(0) for cut in cuts), F.lit(0))


def write_clustered(rows: DataFrame, folder: str, files: int = FILES) -> DataFrame:
    """Writes ``rows`` (with client_ip and datetime) as ``files`` Parquet files, replacing an earlier run's, and returns them read back.

    A client or hour with many rows is spread over several files; every row is
    written once, with or without client and time.
    """
    bands = 1 << (int(math.log2(files)) // 2)
    slices = files // bands
    by_client, by_time = _keys(rows)
    keyed = rows.withColumns({"_client": by_client, "_time": by_time})
    sampled = keyed.select("_client", "_time").orderBy(F.xxhash64("_client.tie")).limit(files * SAMPLE_PER_FILE).collect()
    client_cuts = _cuts(sorted(tuple(row["_client"]) for row in sampled), bands)
    band = _place(F.col("_client"), client_cuts, "struct<client string, tie bigint>")
    in_band: list[list] = [[] for _ in range(bands)]
    for row in sampled:
        in_band[sum(tuple(row["_client"]) >= cut for cut in client_cuts)].append(tuple(row["_time"]))
    slot = F.lit(0)
    for number, times in enumerate(in_band):
        within = _place(F.col("_time"), _cuts(sorted(times), slices), "struct<second bigint, tie bigint>")
        slot = F.when(F.col("_band") == number, number * slices + within).otherwise(slot)
    placed = keyed.withColumn("_band", band).withColumn("_file", slot.cast("int"))
    placed.repartitionById(files, "_file").select(*rows.columns).write.mode("overwrite").parquet(folder)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(folder)
    bounds = stored.groupBy(F.col("_metadata.file_path").alias("file_path")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("client_ip").alias("first_client"), F.max("client_ip").alias("last_client"),
        F.min("datetime").alias("first_time"), F.max("datetime").alias("last_time"),
    )
    bounds.coalesce(1).write.mode("overwrite").parquet(manifest_of(folder))
    return stored


def manifest_of(folder: str) -> str:
    return f"{folder.rstrip('/')}_manifest"


def files_for(spark: SparkSession, folder: str, client: str | None = None, hour=None) -> DataFrame:
    """The manifest rows of the files that can hold rows of ``client``, or of the clock hour that starts at ``hour``."""
    files = spark.read.parquet(manifest_of(folder))
    if client is not None:
        files = files.where(F.lit(client).between(F.col("first_client"), F.col("last_client")))
    if hour is not None:
        start = F.lit(hour).cast("timestamp_ntz")
        files = files.where((F.col("last_time") >= start) & (F.col("first_time") < start + F.expr("INTERVAL 1 HOUR")))
    return files


def look_up(spark: SparkSession, folder: str, client: str | None = None, hour=None) -> DataFrame:
    """The stored rows of ``client`` and of the clock hour from ``hour`` on, read from the files that can hold them."""
    whole = spark.read.parquet(folder)
    paths = [row.file_path for row in files_for(spark, folder, client, hour).select("file_path").collect()]  # one per file
    found = spark.read.schema(whole.schema).parquet(*paths) if paths else whole.limit(0)
    if client is not None:
        found = found.where(F.col("client_ip") == client)
    if hour is not None:
        found = found.where(F.date_trunc("hour", "datetime") == F.lit(hour).cast("timestamp_ntz"))
    return found
