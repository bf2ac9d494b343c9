"""Field cleaning: the raw-layer steps, the cleansed conversion and curation.

Kept on purpose, because they decide the published counts: the
scrub set deletes exactly ``" # $ % & , - . = ? |`` (slash and plus stay),
'-' becomes 'NA' only as a whole cell, the logged offset is dropped rather
than applied, and a NULL referer is flagged 'Y'.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions import numbers, text, timefmt
from logtide.schemas import CLEANSED, CURATED_COLUMNS, RAW


def _replace(df: DataFrame, name: str, expr: F.Column, new_name: str | None = None) -> DataFrame:
    """``df`` with column ``name`` replaced in place by ``expr``."""
    return df.select(
        *[expr.alias(new_name or name) if c == name else F.col(c) for c in df.columns]
    )


def scrub_request(df: DataFrame) -> DataFrame:
    """Delete the scrub set from ``request``; '-' becomes '' and '' stays ''."""
    return _replace(df, "request", text.scrub(F.col("request")))


def bytes_to_kb(df: DataFrame) -> DataFrame:
    """Replace text ``size`` (bytes) by ``size_in_kb``: /1024, two places, NULL unless decimal."""
    return _replace(df, "size", numbers.bytes_to_kb(F.col("size")), "size_in_kb")


def mark_missing(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Text cells exactly equal to '-' become 'NA'; all others, NULL included, stay."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    targets = set(columns)
    return df.select(
        *[text.dash_to_missing(F.col(c)).alias(c) if c in targets else F.col(c) for c in df.columns]
    )


def raw_layer(deduplicated: DataFrame) -> DataFrame:
    """The raw layer from deduplicated parsed rows: scrub, size in KB, then 'NA' markers.

    The order matters: a target of '-' is scrubbed to '' before the marker
    runs, and a size of '-' is already NULL by then.
    """
    return mark_missing(bytes_to_kb(scrub_request(deduplicated))).select(*RAW.fieldNames())


def normalize_fields(records: DataFrame) -> DataFrame:
    """Strip text cells of characters <= U+0020, empty text to NULL, type the numbers.

    ``status_code`` becomes int for an optionally signed decimal integer in
    int range, ``size_in_kb`` double for a decimal or scientific number, NaN
    or Infinity; anything else gives NULL.  'NA' stays 'NA' in text columns.
    Numeric input columns are kept as they are.  ``datetime`` stays text.
    """
    types = {f.name: f.dataType for f in records.schema.fields}
    out = []
    for c in records.columns:
        col = F.col(c)
        is_text = isinstance(types[c], T.StringType)
        if c == "status_code":
            expr = numbers.to_int(text.blank_to_null(col)) if is_text else col.cast("int")
        elif c == "size_in_kb":
            expr = numbers.to_double(text.blank_to_null(col)) if is_text else col.cast("double")
        elif is_text:
            expr = text.blank_to_null(col)
        else:
            expr = col
        out.append(expr.alias(c))
    return records.select(*out)


def parse_log_time(df: DataFrame) -> DataFrame:
    """Replace text ``datetime`` by its wall-clock ``timestamp_ntz``; the offset is dropped."""
    return _replace(df, "datetime", timefmt.parse_log_time(F.col("datetime")))


def flag_referer(df: DataFrame) -> DataFrame:
    """Add ``referer_present``: 'N' when referer is exactly 'NA', otherwise 'Y' (NULL too)."""
    return df.withColumn(
        "referer_present", F.when(F.col("referer") == "NA", F.lit("N")).otherwise(F.lit("Y"))
    )


def cleansed_layer(raw: DataFrame) -> DataFrame:
    """The cleansed layer from raw-layer rows, one row per input row."""
    return flag_referer(parse_log_time(normalize_fields(raw))).select(*CLEANSED.fieldNames())


def curate(cleansed: DataFrame) -> DataFrame:
    """The curated layer: the cleansed rows without ``referer``, values untouched."""
    return cleansed.select(*CURATED_COLUMNS)
