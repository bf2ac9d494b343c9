"""Whole-table steps that several corpus jobs share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that a running total sorts in one task, about.
ROWS_PER_SLICE = 20_000
MIN_SLICES = 64


#: Tells texts of one doc_id apart; named so that no column of a corpus clashes with it.
TEXT_KEY = "_text_key"


def text_key() -> Column:
    """A number for the ``text`` column; a null text differs from an empty one."""
    return F.xxhash64("text", F.length("text")).alias(TEXT_KEY)


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``kept`` names by doc_id, and by text too if it has a ``text_key``.

    Of rows with the same id and text one stays; different texts under one id
    are documents of their own.  Rows without an id stay unless ``kept`` can
    name them by text.
    """
    keyed = docs.withColumn(TEXT_KEY, text_key())
    by = [c for c in ("doc_id", TEXT_KEY) if c in kept.columns]
    named, unnamed = keyed.where(F.col("doc_id").isNotNull()), keyed.where(F.col("doc_id").isNull())
    if TEXT_KEY in by:
        unnamed = unnamed.join(kept.where(F.col("doc_id").isNull()), TEXT_KEY, "left_semi").dropDuplicates([TEXT_KEY])
    found = named.join(kept.select(*by), by, "left_semi").dropDuplicates(["doc_id", TEXT_KEY])
    return found.unionByName(unnamed).drop(TEXT_KEY)


def with_running_total(df: DataFrame, keys: list[str], order: Column, value: Column, rows: int, name: str) -> DataFrame:
    """Adds ``name``: the sum of ``value`` over the group's rows that come before this one.

    Rows of a group are ordered by the 64-bit hash ``order``, so any group can
    be cut into slices of its hash range.  Each slice is summed by itself and
    starts at the total of the slices before it; a group with most of the
    ``rows`` of the table is shared by all tasks.
    """
    slices = MIN_SLICES
    while slices < rows / ROWS_PER_SLICE:
        slices *= 2
    bits = slices.bit_length() - 1
    placed = df.withColumns({"_order": order, "_value": value.cast("long")})
    placed = placed.withColumn("_slice", F.shiftright("_order", 64 - bits))
    totals = placed.groupBy(*keys, "_slice").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.withColumn("_start", F.coalesce(F.sum("_total").over(earlier), F.lit(0))).drop("_total")
    within = Window.partitionBy(*keys, "_slice").orderBy("_order", *[c for c in df.columns if c not in keys]).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumn("_within", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    same = F.lit(True)
    for key in [*keys, "_slice"]:
        same &= summed[key].eqNullSafe(starts[key])
    joined = summed.join(starts, same)
    return joined.select(*[summed[c] for c in df.columns], (F.col("_within") + F.col("_start")).alias(name))
