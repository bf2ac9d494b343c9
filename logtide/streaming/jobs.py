"""Streaming layer jobs over the collector's line stream.

Every job reads the landing folder with ``line_stream``, keeps its progress
(and any dedup or aggregation state) in its checkpoint folder, and writes a
sink that tolerates replay: file sinks commit through their own log, and
changelog sinks overwrite the partition of the batch being replayed.  Start
a job again with the same checkpoint to continue where it stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.functions import text, timefmt
from logtide.operators.clean import bytes_to_kb, flag_referer, mark_missing, normalize_fields, raw_layer, scrub_request
from logtide.operators.clean import parse_log_time as clean_parse_log_time
from logtide.operators.parse import dedup_requests, is_parsed, parse_access_log, parsed_lines, unparsed_lines
from logtide.operators.quality import late_arrivals
from logtide.schemas import DEDUP_KEY, RAW
from logtide.streaming.lines import changelog_sink, key_day, on_days, read_batches, write_batch_partition

PER_DEVICE_KEY = ("day_hour", "client_ip")
ACROSS_KEY = ("day_hour",)

# State of a whole stream outgrows memory, so it is kept on each executor's disk.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def raw_steps(deduplicated: DataFrame) -> DataFrame:
    """The raw-layer steps, keeping any extra columns."""
    return mark_missing(bytes_to_kb(scrub_request(deduplicated)))


def _start(
    stream: DataFrame, checkpoint: str, available_now: bool, state_partitions: int | None = None, **sink
) -> StreamingQuery:
    """Start ``stream`` with its checkpoint.

    ``state_partitions`` sets the number of state-store partitions of a new
    checkpoint (a restart keeps the number stored in it); it only applies
    while the query starts, and the session setting is restored after.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if "foreach_batch" in sink:
        writer = writer.outputMode(sink.get("mode", "append")).foreachBatch(sink["foreach_batch"])
    else:
        writer = writer.outputMode("append").format("parquet").option("path", sink["path"])
    conf = stream.sparkSession.conf
    wanted = {STATE_STORE: ROCKSDB}
    if state_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(state_partitions)
    before = {key: conf.get(key) for key in wanted}
    try:
        for key, value in wanted.items():
            conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            conf.set(key, value)


def start_batches(
    lines: DataFrame, checkpoint: str, work: Callable[[DataFrame, int], None], available_now: bool = True,
    batch_partitions: int | None = None,
) -> StreamingQuery:
    """Start ``work`` on every micro-batch of ``lines``.

    Work inside a micro-batch runs without adaptive execution, so
    ``batch_partitions`` sets its shuffle width (the session setting by
    default); size it to a batch, not to the whole stream.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get("spark.sql.shuffle.partitions")
        try:
            conf.set("spark.sql.shuffle.partitions", str(batch_partitions or before))
            work(batch, batch_id)
        finally:
            conf.set("spark.sql.shuffle.partitions", before)

    return _start(lines, checkpoint, available_now, foreach_batch=run)


def hourly_counts(lines: DataFrame, per_device: bool, unparsed_spread: int = 64) -> DataFrame:
    """Streaming hourly counts of new requests: dedup state for the whole stream, then counts.

    Every field the counts depend on (client, time text, method) is part of
    the dedup key, so which line of a key survives does not matter and the
    built-in streaming dedup serves; its state remembers every key, however
    late it comes again.  Late lines are counted in their own hour.

    Streaming dedup cannot reduce rows before its shuffle, and all unparsed
    lines share one key, so they are spread over ``unparsed_spread`` salted
    keys; the counts then add one row for "some unparsed line was seen"
    instead of one per salt, which keeps the result exact.
    """
    unparsed = ~is_parsed()
    salted = (
        parse_access_log(lines)
        .withColumn("_unparsed", unparsed)
        .withColumn(
            "_salt",
            F.when(unparsed, F.pmod(F.xxhash64("row_id"), F.lit(unparsed_spread))).otherwise(F.lit(0)),
        )
    )
    first = salted.dropDuplicates([*DEDUP_KEY, "_salt"])
    cleansed = flag_referer(clean_parse_log_time(normalize_fields(raw_steps(first))))
    flag = F.col("_unparsed")
    keys = [timefmt.day_hour_of(F.col("datetime")).alias("day_hour")]
    if per_device:
        keys.append(F.col("client_ip"))
    method = F.col("method")
    counted = [
        (F.count_if(~flag) + F.coalesce(F.max(flag.cast("long")), F.lit(0))).alias("count_of_records"),
        F.count_if(method == "GET").alias("no_get"),
        F.count_if(method == "POST").alias("no_post"),
        F.count_if(method == "HEAD").alias("no_head"),
    ]
    if not per_device:
        counted.insert(0, F.count("client_ip").alias("no_of_clients"))
    return cleansed.groupBy(*keys).agg(*counted)


def start_hourly_counts(
    lines: DataFrame, result_folder: str, checkpoint: str, per_device: bool, available_now: bool = True,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the hourly table current: each batch's changed hours go to a changelog.

    Read the current table with ``current_rows(result_folder, PER_DEVICE_KEY
    or ACROSS_KEY)``.
    """
    return _start(
        hourly_counts(lines, per_device),
        checkpoint,
        available_now,
        state_partitions,
        foreach_batch=changelog_sink(result_folder, PER_DEVICE_KEY if per_device else ACROSS_KEY),
        mode="update",
    )


def start_raw_layer_ingest(
    lines: DataFrame, table_folder: str, checkpoint: str, available_now: bool = True,
    batch_partitions: int | None = None,
) -> StreamingQuery:
    """Append raw-layer rows of keys not seen earlier in the stream.

    Within a batch the earliest line of a key (received_at, then line_id)
    survives, by a partial aggregation that absorbs hot keys; keys already
    stored by earlier batches are removed by an anti join on the stored keys.
    A replayed batch overwrites its own partitions, so no row is appended
    twice.  Seen keys live in the checkpoint folder, apart from the table, so
    old rows can be archived without their keys coming in again.  They are
    partitioned by logged day: a batch reads only the keys of the few days
    its lines fall on, not the whole history.
    """

    keys_folder = f"{checkpoint.rstrip('/')}/seen_keys"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_access_log(batch, keep=["received_at"])
        survivors = (
            dedup_requests(parsed)
            .withColumn("dedup_key", F.struct(*DEDUP_KEY))
            .withColumn("key_day", key_day(F.col("datetime")))
        )
        rows = raw_steps(survivors).select(*RAW.fieldNames(), "dedup_key", "key_day")
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        days = [r.key_day for r in rows.select("key_day").distinct().collect()]
        keys = rows.select("dedup_key", "key_day")
        seen = on_days(read_batches(spark, keys_folder, keys.schema, before=batch_id), days)
        new = rows.join(seen.select("dedup_key"), "dedup_key", "left_anti")
        write_batch_partition(new.select(*RAW.fieldNames()), batch_id, table_folder)
        write_batch_partition(new.select("dedup_key", "key_day"), batch_id, keys_folder, partition_by=["key_day"])
        rows.unpersist()

    return start_batches(lines, checkpoint, ingest, available_now, batch_partitions)


def ingested_rows(spark, table_folder: str) -> DataFrame:
    """The raw-layer rows appended so far."""
    return spark.read.schema(RAW).parquet(table_folder).select(*RAW.fieldNames())


def start_unparsed_quarantine(
    lines: DataFrame, quarantine_folder: str, good_folder: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Route each line to one of two tables: those that do not fit the layout to quarantine, the rest onward.

    A replayed batch overwrites its own partition in both.
    """

    def route(batch: DataFrame, batch_id: int) -> None:
        bad = unparsed_lines(batch).select("line_id", "file_name", "line_no", "value")
        write_batch_partition(bad, batch_id, quarantine_folder)
        write_batch_partition(parsed_lines(batch), batch_id, good_folder)

    return _start(lines, checkpoint, available_now, foreach_batch=route)


def start_late_arrivals(
    lines: DataFrame, report_folder: str, checkpoint: str, max_lag_seconds: int = 3600,
    available_now: bool = True,
) -> StreamingQuery:
    """Append lines received more than ``max_lag_seconds`` after their logged time."""
    late = late_arrivals(parse_access_log(lines, keep=["received_at"]), max_lag_seconds)
    return _start(late, checkpoint, available_now, path=report_folder)


def _timed_requests(lines: DataFrame, lateness: str) -> DataFrame:
    """Parsed lines with a valid time, with ``event_time`` (wall clock read as UTC) and a watermark.

    The watermark trails the latest event time by ``lateness``; lines without
    a valid time have no event time and are left out.
    """
    wall = timefmt.parse_log_time(text.blank_to_null(F.col("datetime")))
    return (
        parse_access_log(lines)
        .withColumn("event_time", F.timestamp_seconds(timefmt.wall_clock_epoch_seconds(wall)))
        .where(F.col("event_time").isNotNull())
        .withWatermark("event_time", lateness)
    )


def watermarked_hourly_counts(lines: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Hourly counts with bounded state: an hour closes once the stream has moved ``lateness`` past it.

    Requests are deduplicated only within the lateness allowance, lines of a
    closed hour are dropped, and lines without a valid time are left out.
    Each hour is emitted once, when it closes (append mode).  Parsed methods
    have no white space, so counting them equals counting cleansed methods.
    """
    deduped = _timed_requests(lines, lateness).dropDuplicatesWithinWatermark(list(DEDUP_KEY))
    method = F.col("method")
    counts = deduped.groupBy(F.window("event_time", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("count_of_records"),
        F.count_if(method == "GET").alias("no_get"),
        F.count_if(method == "POST").alias("no_post"),
        F.count_if(method == "HEAD").alias("no_head"),
    )
    start = timefmt.wall_clock_from_epoch(F.unix_seconds(F.col("w.start")))
    return counts.select(
        timefmt.day_hour_of(start).alias("day_hour"),
        "count_of_records",
        "no_get",
        "no_post",
        "no_head",
    )


def start_watermarked_hourly_counts(
    lines: DataFrame, result_folder: str, checkpoint: str, lateness: str = "2 hours",
    available_now: bool = True, state_partitions: int | None = None,
) -> StreamingQuery:
    return _start(
        watermarked_hourly_counts(lines, lateness), checkpoint, available_now, state_partitions,
        path=result_folder,
    )


def dedup_within_lateness(lines: DataFrame, lateness: str = "2 hours") -> DataFrame:
    """Raw-layer rows of new requests, with dedup state that forgets a key after ``lateness``.

    A repeat of a key within the allowance is dropped; a repeat arriving
    later is emitted again, which is the price of bounded state.  Lines
    without a valid time have no event time and are left out.
    """
    deduped = _timed_requests(lines, lateness).dropDuplicatesWithinWatermark(list(DEDUP_KEY))
    return raw_layer(deduped)


def start_dedup_within_lateness(
    lines: DataFrame, table_folder: str, checkpoint: str, lateness: str = "2 hours",
    available_now: bool = True, state_partitions: int | None = None,
) -> StreamingQuery:
    return _start(
        dedup_within_lateness(lines, lateness), checkpoint, available_now, state_partitions,
        path=table_folder,
    )
