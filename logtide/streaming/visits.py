"""Live visits: each client's visit is reported as soon as nothing can extend it.

Requests that arrive within the allowed lag can extend a visit only until
its last request is silence + lag old.  A visit is therefore closed by the
clock of arrival, not by its client's next request, and the result does not
depend on how the stream is cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logtide.functions import timefmt
from logtide.operators.parse import parse_access_log
from logtide.operators.timeline import cut_visits
from logtide.sources.tables import is_stored
from logtide.streaming.jobs import start_batches
from logtide.streaming.lines import BATCH_COL, write_batch_partition

SILENCE_SECONDS = 1800
LAG_SECONDS = 3600

OPEN_SCHEMA = "client_ip string, first long, last long, n long"
SEEN_SCHEMA = "client_ip string, t long, request_key binary"
CLOCK_SCHEMA = "micros long"
#: State is kept in two alternating slots: the one that a batch reads is never the one it writes.
SLOTS = 2


def requests_in_time(lines: DataFrame, lag_seconds: int = LAG_SECONDS) -> DataFrame:
    """One row per request (client, time text and method) of lines with a valid time that arrived within the lag."""
    logged = timefmt.log_time_utc(F.col("datetime"))
    lag = F.unix_micros("received_at") - F.unix_micros(logged)
    return (
        parse_access_log(lines, keep=["received_at"])
        .where(lag <= lag_seconds * 1_000_000)
        .select("client_ip", F.unix_seconds(logged).alias("t"), F.sha2(F.to_json(F.struct("datetime", "method")), 256).alias("request_key"))
        .select("client_ip", "t", F.unhex("request_key").alias("request_key"))
        .distinct()
    )


def _state(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """What the batch before left in its slot; nothing before the first batch."""
    slot = f"{folder}/slot-{(batch_id - 1) % SLOTS}"
    return spark.read.schema(schema).parquet(slot) if batch_id and is_stored(spark, slot) else spark.createDataFrame([], schema)


def _keep(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{folder}/slot-{batch_id % SLOTS}")


def start_client_visits(
    lines: DataFrame, visits_folder: str, checkpoint: str, silence_seconds: int = SILENCE_SECONDS,
    lag_seconds: int = LAG_SECONDS, available_now: bool = True, batch_partitions: int | None = None,
) -> StreamingQuery:
    """Append each visit of a client once it is closed; read them with ``closed_visits``.

    Between batches only open visits, the requests of the last ``lag_seconds``
    (a line shipped twice counts once) and the latest arrival are kept; a
    reported visit is forgotten.  A replayed batch reads the same state and
    replaces its own output, so a restart from the checkpoint neither loses
    nor repeats visits.  Visits are cut per client and day from one row per
    second, so one busy client is shared by several tasks.
    """
    state = f"{checkpoint.rstrip('/')}/visits"

    def close(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        latest = _state(spark, f"{state}/clock", CLOCK_SCHEMA, batch_id).unionByName(batch.select(F.unix_micros("received_at").alias("micros")))
        clock = latest.agg(F.max("micros")).first()[0] or 0
        seen = _state(spark, f"{state}/seen", SEEN_SCHEMA, batch_id)
        new = requests_in_time(batch, lag_seconds).join(seen, ["client_ip", "t", "request_key"], "left_anti").persist()
        _keep(new.unionByName(seen).where((F.col("t") + lag_seconds) * 1_000_000 >= clock), f"{state}/seen", batch_id)

        opened = _state(spark, f"{state}/open", OPEN_SCHEMA, batch_id)
        seconds = new.groupBy("client_ip", "t").agg(F.count(F.lit(1)).alias("n")).select("client_ip", F.col("t").alias("first"), F.col("t").alias("last"), "n")
        visits = cut_visits(opened.unionByName(seconds), silence_seconds)
        closed = F.col("last") * 1_000_000 + (silence_seconds + lag_seconds) * 1_000_000 < clock
        _keep(visits.where(~closed), f"{state}/open", batch_id)
        report = visits.where(closed).select(
            "client_ip", F.timestamp_seconds("first").alias("visit_start"), F.timestamp_seconds("last").alias("visit_end"), F.col("n").alias("n_requests")
        )
        write_batch_partition(report, batch_id, visits_folder)
        _keep(spark.createDataFrame([(clock,)], CLOCK_SCHEMA), f"{state}/clock", batch_id)
        new.unpersist()

    return start_batches(lines, checkpoint, close, available_now, batch_partitions)


def closed_visits(spark: SparkSession, visits_folder: str) -> DataFrame:
    """The visits reported so far."""
    return spark.read.parquet(visits_folder).drop(BATCH_COL)
