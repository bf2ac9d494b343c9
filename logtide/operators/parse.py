"""Parse log lines into request fields, and deduplicate requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions.parsing import field_from_match, is_log_line, matched_fields, split_match
from logtide.schemas import DEDUP_KEY, PARSED_FIELDS


def parse_access_log(lines: DataFrame, id_col: str = "line_id", keep: Sequence[str] = ()) -> DataFrame:
    """Split each ``value`` line into the eight text fields of a request.

    Output: ``keep`` columns, ``row_id`` (from ``id_col``) and the fields of
    ``PARSED_FIELDS``, verbatim.  A line that does not fit the layout gives ''
    in every field and is kept.

    One regex match per line serves all eight fields: the projections stay
    apart because Spark does not inline an expensive expression into several
    consumers.  The fields come out of a one-row ``inline`` so that a later
    filter on them is evaluated after the parse instead of being pushed below
    it with the regex copied into every reference.
    """
    keep = list(keep)
    matched = lines.select(
        *keep,
        F.col(id_col).alias("row_id"),
        "value",
        matched_fields(F.col("value")).alias("_match"),
    )
    split = matched.select(
        *keep, "row_id", "value", "_match", split_match(F.col("_match")).alias("_parts")
    )
    fields = F.struct(
        *[
            field_from_match(F.col("value"), F.col("_match"), F.col("_parts"), f).alias(f)
            for f in PARSED_FIELDS
        ]
    )
    return split.select(*keep, "row_id", F.inline(F.array(fields)))


def assign_row_id(lines: DataFrame, id_col: str | None = None) -> DataFrame:
    """Add ``row_id``: the caller's ordinal column when given, else a unique id from the scan.

    ``monotonically_increasing_id`` is unique and grows with the position of
    a row in its partition; it is not consecutive, and it changes with the
    split size, so keep a stored ordinal wherever the input has one.
    """
    ident = F.col(id_col) if id_col else F.monotonically_increasing_id()
    return lines.withColumn("row_id", ident.cast("long"))


def is_parsed() -> F.Column:
    """True for rows that came from a line fitting the layout.

    Every field of a parsed line has at least one character, so an empty
    client marks the rows of lines that did not fit.
    """
    return F.col("client_ip") != ""


def unparsed_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not fit the access-log layout, as given."""
    return lines.where(~F.coalesce(is_log_line(F.col("value")), F.lit(False)))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Lines that fit the access-log layout, as given."""
    return lines.where(is_log_line(F.col("value")))


def dedup_requests(
    parsed: DataFrame,
    order_by: Sequence[str] = ("received_at", "row_id"),
    group_size_col: str | None = None,
) -> DataFrame:
    """One row per (client_ip, datetime, method), compared as exact text.

    The survivor of a key is its row with the smallest ``order_by`` values
    (by default the earliest received, ties to the smaller id); it keeps all
    of its own fields.  The request target takes no part in the key, and all
    unparsed lines share the key of empty fields.  The order columns are
    dropped from the output unless they are part of it, like ``row_id``.

    The minimum is a partial aggregation: each task reduces its own rows per
    key before the shuffle, so a hot key (one crawler, or the many unparsed
    lines) reaches the final step as one row per task.
    ``group_size_col`` adds the number of rows each survivor stands for.
    """
    others = [c for c in parsed.columns if c not in DEDUP_KEY and c not in order_by]
    aggs = [F.min(F.struct(*order_by, *others)).alias("_first")]
    if group_size_col:
        aggs.append(F.count(F.lit(1)).alias(group_size_col))
    grouped = parsed.groupBy(*DEDUP_KEY).agg(*aggs)
    out_cols = [c for c in parsed.columns if c in DEDUP_KEY or c in others or c == "row_id"]
    selected = [
        F.col(c) if c in DEDUP_KEY else F.col(f"_first.{c}").alias(c) for c in out_cols
    ]
    if group_size_col:
        selected.append(F.col(group_size_col))
    return grouped.select(*selected)
