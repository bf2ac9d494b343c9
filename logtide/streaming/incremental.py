"""Incremental hourly table: fold newly received log lines in by update-or-insert.

State lives in one folder:

* ``survivors/attempt=A``: the first line of each key in one batch;
* ``keys/key_day=K/attempt=A``: the dedup keys that the batch was the first
  to bring, by the logged day K of the key, so that a batch reads only the
  stored keys of the logged days its own lines fall on;
* ``hourly/version=N``: the hourly across-client table after N batches;
* ``ledger``: one row per applied batch with its receive day, the version it
  produced and the attempt that its keys are stored under;
* ``pending/run=R``: the lines of the days to apply, by receive day, while
  they are being applied.

Only keys that no applied batch has brought are counted.  Applying a day again
therefore changes nothing unless more of its lines have arrived since, and
then it adds just those.  A batch interrupted before its ledger row is written
leaves an attempt that nothing refers to.
"""

from __future__ import annotations

import datetime as dt
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions.timefmt import utc_day
from logtide.operators.clean import cleansed_layer, raw_layer
from logtide.operators.counts import hourly_across_devices
from logtide.operators.parse import dedup_requests, parse_access_log
from logtide.schemas import ACROSS_DEVICES, DEDUP_KEY
from logtide.sources.catalog import read_day_partitions, write_day_partitions
from logtide.sources.tables import is_stored, remove_folder
from logtide.streaming.lines import key_day, on_days

COUNT_COLUMNS = ("no_of_clients", "count_of_records", "no_get", "no_post", "no_head")
KEY_SCHEMA = f"dedup_key struct<{', '.join(f'{c}: string' for c in DEDUP_KEY)}>, key_day date, attempt string"
LEDGER_SCHEMA = "batch_day date, version int, attempt string"


class Applied(NamedTuple):
    """One applied batch."""

    version: int
    day: dt.date
    attempt: str


def received_between(lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Lines received from ``first`` to ``last`` (UTC days), as a range of instants that the scan can skip files by."""
    start, end = (dt.datetime.combine(day, dt.time(), dt.timezone.utc) for day in (first, last))
    received = F.col("received_at")
    return lines.where((received >= F.lit(start)) & (received < F.lit(end + dt.timedelta(days=1))))


def received_on(lines: DataFrame, day: dt.date) -> DataFrame:
    """Lines received on ``day`` (UTC)."""
    return received_between(lines, day, day)


class HourlyMerge:
    """The incremental hourly table kept in ``state_folder``."""

    def __init__(self, spark: SparkSession, state_folder: str):
        self.spark = spark
        self.keys_path = f"{state_folder}/keys"
        self.hourly_path = f"{state_folder}/hourly"
        self.ledger_path = f"{state_folder}/ledger"
        self.survivors_path = f"{state_folder}/survivors"
        self.pending_path = f"{state_folder}/pending"
        self._ledger: list[Applied] | None = None

    def ledger(self) -> list[Applied]:
        """Applied batches, oldest first; read from storage once, then kept up to date."""
        if self._ledger is None:
            stored = is_stored(self.spark, self.ledger_path)
            rows = self.spark.read.schema(LEDGER_SCHEMA).parquet(self.ledger_path).collect() if stored else []
            self._ledger = sorted(Applied(r.version, r.batch_day, r.attempt) for r in rows)
        return list(self._ledger)

    def current(self) -> DataFrame:
        """The hourly table as of the last applied batch (empty before the first)."""
        applied = self.ledger()
        if not applied:
            return self.spark.createDataFrame([], ACROSS_DEVICES)
        return self.spark.read.schema(ACROSS_DEVICES).parquet(f"{self.hourly_path}/version={applied[-1].version}")

    def apply_day(self, lines: DataFrame, day: dt.date) -> bool:
        """Fold the lines received on ``day`` (UTC) into the table; False if the table holds them all already."""
        applied = self.ledger()
        version = applied[-1].version + 1 if applied else 1
        attempt = uuid.uuid4().hex[:12]
        parsed = parse_access_log(received_on(lines, day), keep=["received_at"])
        # Written once: the key list, the key store and the counts all read it back.
        survivors_path = f"{self.survivors_path}/attempt={attempt}"
        (
            dedup_requests(parsed)
            .withColumn("dedup_key", F.struct(*DEDUP_KEY))
            .withColumn("key_day", key_day(F.col("datetime")))
            .write.parquet(survivors_path)
        )
        new = self.spark.read.parquet(survivors_path)
        if applied:
            key_days = [r.key_day for r in new.select("key_day").distinct().collect()]
            seen = on_days(self.spark.read.schema(KEY_SCHEMA).parquet(self.keys_path), key_days)
            seen = seen.where(F.col("attempt").isin([batch.attempt for batch in applied]))
            new = new.join(seen.select("dedup_key"), "dedup_key", "left_anti")
        if any(batch.day == day for batch in applied) and new.isEmpty():
            return False
        (
            new.select("dedup_key", "key_day", F.lit(attempt).alias("attempt"))
            .write.mode("append")
            .partitionBy("key_day", "attempt")
            .parquet(self.keys_path)
        )
        counts = hourly_across_devices(cleansed_layer(raw_layer(new.drop("dedup_key", "key_day"))))
        merged = (
            self.current()
            .unionByName(counts)
            .groupBy("day_hour")
            .agg(*[F.sum(c).cast("long").alias(c) for c in COUNT_COLUMNS])
        )
        merged.write.mode("overwrite").parquet(f"{self.hourly_path}/version={version}")
        entry = self.spark.createDataFrame([(day, version, attempt)], LEDGER_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self.ledger_path)
        self._ledger.append(Applied(version, day, attempt))
        return True

    def apply_pending(self, lines: DataFrame) -> DataFrame:
        """Apply every receive day that is new, and the newest applied one again; return the current table.

        That day may have been applied while lines were still arriving.  The
        list of days is the batch schedule (one row per day), not data.
        """
        applied = {batch.day for batch in self.ledger()}
        received = lines.select("line_id", "value", "received_at", utc_day(F.col("received_at")).alias("receive_day"))
        days = [row.receive_day for row in received.select("receive_day").distinct().orderBy("receive_day").collect()]
        days = [day for day in days if day not in applied or day == max(applied)]
        if days:
            # Sorted into days once, so that no batch reads the lines of the others.
            folder = f"{self.pending_path}/run={uuid.uuid4().hex[:12]}"
            pending = received_between(received, days[0], days[-1]).where(F.col("receive_day").isin(days))
            write_day_partitions(pending, folder, "receive_day")
            for day in days:
                self.apply_day(read_day_partitions(self.spark, folder, received.schema, [day], "receive_day"), day)
            remove_folder(self.spark, folder)
        return self.current()
