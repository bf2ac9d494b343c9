"""Load-test amplification: seeded copies of a small parsed log with edited fields.

Rows whose id is at most ``head`` (300) are edited in every copy:

* every 9th row: method 'GET' becomes 'POST' and the hour is redrawn (0-11);
* every 10th row: the last number of a dotted IPv4 client is redrawn (0-254)
  and the hour is redrawn (0-11);
* every 11th row: the day of the month is redrawn (10-31; the month's length
  is ignored).

Rules combine on one row, which then gets one hour draw.  Draws are hashes
of (seed, copy, row id, rule), so any partitioning and any rerun give the
same rows.  Unparsed rows and rows above ``head`` are copied unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions.draws import uniform_draw
from logtide.functions.timefmt import time_text
from logtide.schemas import AMPLIFIED, PARSED_FIELDS

EDITED_HEAD = 300
METHOD_EVERY = 9
CLIENT_EVERY = 10
DAY_EVERY = 11
HOURS = 12  # redrawn hours lie in 0-11
OCTETS = 255  # redrawn last octets lie in 0-254
FIRST_DAY, LAST_DAY = 10, 31
COPIES_PER_CHUNK = 100

# dd/MMM/yyyy:HH:mm:ss at the start of the time text (an offset may follow).
_TIME_PREFIX = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DOTTED_IPV4 = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def replicate(parsed: DataFrame, copies: int = 3, tasks: int | None = None) -> DataFrame:
    """Every parsed row ``copies`` times, unchanged, tagged with ``copy`` 0..copies-1.

    Copies are made in chunks of up to COPIES_PER_CHUNK: each seed row is first
    repeated once per chunk, the (chunk, row) pairs are spread over ``tasks``
    (the session's shuffle partitions by default), and each task expands its
    own.  A small seed is thus written by many tasks.  No copies, no rows.
    """
    spark = parsed.sparkSession
    tasks = tasks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    last_chunk = (max(copies, 1) - 1) // COPIES_PER_CHUNK
    chunks = F.explode(F.sequence(F.lit(0), F.lit(last_chunk))).alias("_chunk")
    spread = parsed.where(F.lit(copies > 0)).select(chunks, *parsed.columns).repartition(tasks, "_chunk", "row_id")
    first = F.col("_chunk") * COPIES_PER_CHUNK
    last = F.least(first + COPIES_PER_CHUNK, F.lit(copies)) - 1
    copy = F.explode(F.sequence(first, last).cast("array<int>")).alias("copy")
    return spread.select(copy, *parsed.columns).select(
        *AMPLIFIED.fieldNames()
    )


def _in_head(every: int) -> Column:
    row = F.col("row_id")
    return (row <= EDITED_HEAD) & (F.pmod(row, F.lit(every)) == 0)


def _draw(seed: int, rule: str, k: int) -> Column:
    return uniform_draw(k, F.lit(seed), F.col("copy"), F.col("row_id"), F.lit(rule))


def _has_time_layout(datetime: Column) -> Column:
    return time_text(datetime).rlike(_TIME_PREFIX)


def _with_hour(datetime: Column, hour: Column) -> Column:
    """The time text with its two-digit hour (characters 13-14) replaced."""
    return F.overlay(datetime, F.lpad(hour.cast("string"), 2, "0"), F.lit(13), F.lit(2))


def _with_day(datetime: Column, day: Column) -> Column:
    """The time text with its two-digit day (characters 1-2) replaced."""
    return F.overlay(datetime, F.lpad(day.cast("string"), 2, "0"), F.lit(1), F.lit(2))


def _with_last_octet(client: Column, octet: Column) -> Column:
    return F.concat(F.substring_index(client, ".", 3), F.lit("."), octet.cast("string"))


def _edit(
    copies: DataFrame, seed: int, method: bool, client: bool, day: bool
) -> DataFrame:
    """Apply the chosen rules to replicated rows."""
    dt = F.col("datetime")
    timed = _has_time_layout(dt)
    method_rule = _in_head(METHOD_EVERY) if method else F.lit(False)
    client_rule = _in_head(CLIENT_EVERY) if client else F.lit(False)
    day_rule = _in_head(DAY_EVERY) if day else F.lit(False)

    new_method = F.when(method_rule & (F.col("method") == "GET"), F.lit("POST")).otherwise(
        F.col("method")
    )
    new_client = F.when(
        client_rule & F.col("client_ip").rlike(_DOTTED_IPV4),
        _with_last_octet(F.col("client_ip"), _draw(seed, "octet", OCTETS)),
    ).otherwise(F.col("client_ip"))
    new_dt = F.when(
        (method_rule | client_rule) & timed, _with_hour(dt, _draw(seed, "hour", HOURS))
    ).otherwise(dt)
    new_dt = F.when(
        day_rule & timed,
        _with_day(new_dt, _draw(seed, "day", LAST_DAY - FIRST_DAY + 1) + FIRST_DAY),
    ).otherwise(new_dt)
    replaced = {"method": new_method, "client_ip": new_client, "datetime": new_dt}
    return copies.select(
        *[replaced[c].alias(c) if c in replaced else F.col(c) for c in copies.columns]
    )


def amplify_method(parsed: DataFrame, copies: int = 3, seed: int = 42) -> DataFrame:
    """Copies where every 9th early GET becomes POST and every 9th early row gets a new hour."""
    return _edit(replicate(parsed, copies), seed, method=True, client=False, day=False)


def amplify_client(parsed: DataFrame, copies: int = 3, seed: int = 42) -> DataFrame:
    """Copies where every 10th early IPv4 client moves within its /24 and gets a new hour."""
    return _edit(replicate(parsed, copies), seed, method=False, client=True, day=False)


def amplify_day(parsed: DataFrame, copies: int = 3, seed: int = 42) -> DataFrame:
    """Copies where every 11th early row moves to a drawn day of the month, 10-31."""
    return _edit(replicate(parsed, copies), seed, method=False, client=False, day=True)


def amplify(parsed: DataFrame, copies: int = 3, seed: int = 42) -> DataFrame:
    """Copies with all three rules applied together."""
    return _edit(replicate(parsed, copies), seed, method=True, client=True, day=True)


def render_lines(amplified: DataFrame, originals: DataFrame | None = None) -> DataFrame:
    """Log lines of amplified rows, with protocol HTTP/1.1.

    Parsed rows are written in the access-log layout; an unparsed row (empty
    fields) is written as its original line when ``originals`` (row_id,
    value) is given, else as an empty line.  Output: copy, row_id, value.
    """
    f = {name: F.col(name) for name in PARSED_FIELDS}
    line = F.concat(
        f["client_ip"], F.lit(" - - ["), f["datetime"], F.lit('] "'), f["method"], F.lit(" "),
        f["request"], F.lit(' HTTP/1.1" '), f["status_code"], F.lit(" "), f["size"],
        F.lit(' "'), f["referer"], F.lit('" "'), f["user_agent"], F.lit('"'),
    )
    rows = amplified
    fallback = F.lit("")
    if originals is not None:
        rows = amplified.join(originals.select("row_id", F.col("value").alias("_original")), "row_id")
        fallback = F.col("_original")
    return rows.select(
        "copy",
        "row_id",
        F.when(F.col("client_ip") != "", line).otherwise(fallback).alias("value"),
    )
