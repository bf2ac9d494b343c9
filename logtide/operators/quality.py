"""Data-quality reports: bad lines, bad cells, duplicates, redeliveries and lateness."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions import numbers, text, timefmt
from logtide.operators.counts import hourly_across_devices, hourly_per_device
from logtide.operators.parse import is_parsed
from logtide.schemas import DEDUP_KEY


# More than the numbers of 64 bits, so that a time and a row id fit one decimal.
ID_RANGE = "20000000000000000000BD"
SMALLEST_ID = "9223372036854775808BD"


def arrival_key() -> Column:
    """received_at and row_id as one number of the same order.

    Hash aggregation can hold its minimum in place; the minimum of a struct
    would sort all rows before and after the shuffle.
    """
    return F.expr(
        f"cast(unix_micros(received_at) as decimal(18, 0)) * {ID_RANGE}"
        f" + (cast(row_id as decimal(19, 0)) + {SMALLEST_ID})"
    )


def arrived_row(key: str) -> Column:
    """The row_id in the arrival key column ``key``."""
    return F.expr(f"cast(pmod({key}, {ID_RANGE}) - {SMALLEST_ID} as bigint)")


def bad_time_report(parsed: DataFrame) -> DataFrame:
    """Parsed lines whose time text, stripped, is not a valid dd/MMM/yyyy:HH:mm:ss time."""
    parsed_time = timefmt.parse_log_time(text.blank_to_null(F.col("datetime")))
    return parsed.where(is_parsed() & parsed_time.isNull()).select(
        F.col("row_id").alias("line_id"), "client_ip", "datetime"
    )


def duplicate_groups(parsed: DataFrame) -> DataFrame:
    """Keys of parsed lines held by two or more lines, with the surviving line.

    n_lines counts every line of the key, n_targets its distinct request
    texts, and kept_line_id is the earliest received, ties to the smaller id.
    Two aggregations (per key and target, then per key) replace a distinct
    count, so every step is a partial aggregation.  Targets are told apart by
    their SHA-256, which keeps long ones out of the shuffle.
    """
    per_target = (
        parsed.where(is_parsed())
        .groupBy(*DEDUP_KEY, F.sha2("request", 256).alias("target"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(arrival_key()).alias("first"))
    )
    return (
        per_target.groupBy(*DEDUP_KEY)
        .agg(
            F.sum("n").cast("long").alias("n_lines"),
            F.count(F.lit(1)).alias("n_targets"),
            F.min("first").alias("first"),
        )
        .where(F.col("n_lines") >= 2)
        .select(*DEDUP_KEY, "n_lines", "n_targets", arrived_row("first").alias("kept_line_id"))
    )


def redelivered_lines(lines: DataFrame) -> DataFrame:
    """File positions shipped more than once, the first copy received, and whether all copies agree.

    Copies are compared by the SHA-256 of their text.
    """
    per_text = (
        lines.withColumnRenamed("line_id", "row_id")
        .groupBy("file_name", "line_no", F.sha2("value", 256).alias("text"))
        .agg(F.count(F.lit(1)).alias("n"), F.min(arrival_key()).alias("first"))
    )
    return (
        per_text.groupBy("file_name", "line_no")
        .agg(
            F.sum("n").cast("long").alias("n_copies"),
            F.min("first").alias("first"),
            (F.count(F.lit(1)) == 1).alias("same_text"),
        )
        .where(F.col("n_copies") >= 2)
        .select("file_name", "line_no", "n_copies", arrived_row("first").alias("first_line_id"), "same_text")
    )


def late_arrivals(parsed: DataFrame, max_lag_seconds: int = 3600) -> DataFrame:
    """Lines received more than ``max_lag_seconds`` after their logged time.

    Only times valid under the wall-clock rule and followed by one space and
    a +HHMM / -HHMM offset are judged; the offset converts the logged time to
    UTC (+0200 is two hours ahead of UTC).  ``lag_seconds`` keeps the
    fraction of the receive time.  Each line is judged on its own, so the
    same rule serves a stream.
    """
    logged = timefmt.log_time_utc(F.col("datetime"))
    lag = (F.unix_micros(F.col("received_at")) - F.unix_micros(logged)) / 1_000_000.0
    return (
        parsed.select(
            F.col("row_id").alias("line_id"),
            "client_ip",
            logged.alias("log_time_utc"),
            "received_at",
            lag.alias("lag_seconds"),
        )
        .where(F.col("lag_seconds") > max_lag_seconds)
    )


def raw_record_type_rejects(records: DataFrame) -> DataFrame:
    """Cells of status_code, size_in_kb or datetime that hold a value but fail their type.

    Cells are stripped first; NULL, empty and 'NA' cells are not values.
    One row per (input row, failing column), in a single pass over the input.
    """
    checks = {
        "status_code": numbers.to_int,
        "size_in_kb": numbers.to_double,
        "datetime": timefmt.parse_log_time,
    }
    cells = []
    for name, convert in checks.items():
        value = text.blank_to_null(F.col(name))
        failed = value.isNotNull() & (value != "NA") & convert(value).isNull()
        cells.append(
            F.struct(
                F.lit(name).alias("column_name"),
                value.alias("bad_value"),
                F.coalesce(failed, F.lit(False)).alias("failed"),
            )
        )
    failing = F.filter(F.array(*cells), lambda cell: cell["failed"])
    return (
        records.select("row_id", F.explode(failing).alias("cell"))
        .select("row_id", "cell.column_name", "cell.bad_value")
    )


def aggregate_reconciliation(cleansed: DataFrame) -> DataFrame:
    """Per hour of the across-client aggregate: do the per-client rows sum to it?

    Both aggregates are computed as published and compared on day_hour, the
    NULL hour included (null-safe join).
    """
    methods = F.col("no_get") + F.col("no_post") + F.col("no_head")
    per_device = (
        hourly_per_device(cleansed)
        .groupBy("day_hour")
        .agg(
            F.sum("count_of_records").cast("long").alias("per_device_records"),
            F.sum(methods).cast("long").alias("per_device_methods"),
        )
    )
    across = hourly_across_devices(cleansed).select(
        "day_hour",
        F.col("count_of_records").alias("across_records"),
        methods.alias("across_methods"),
    )
    joined = across.join(
        per_device.withColumnRenamed("day_hour", "_dh"),
        across["day_hour"].eqNullSafe(F.col("_dh")),
        "left",
    )
    return joined.select(
        "day_hour",
        F.coalesce("per_device_records", F.lit(0)).alias("per_device_records"),
        "across_records",
        F.coalesce("per_device_methods", F.lit(0)).alias("per_device_methods"),
        "across_methods",
        (
            F.coalesce(F.col("per_device_records"), F.lit(0)) == F.col("across_records")
        ).alias("_r"),
        (
            F.coalesce(F.col("per_device_methods"), F.lit(0)) == F.col("across_methods")
        ).alias("_m"),
    ).select(
        "day_hour",
        "per_device_records",
        "across_records",
        "per_device_methods",
        "across_methods",
        (F.col("_r") & F.col("_m")).alias("matches"),
    )
