"""Derived columns of the aggregate layer: method markers and hour buckets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logtide.functions import timefmt

# The methods counted on their own, and the marker column of each.
COUNTED_METHODS = {"GET": "no_get", "POST": "no_post", "HEAD": "no_head"}


def method_markers(df: DataFrame) -> DataFrame:
    """Add no_get, no_post and no_head: the method when it is exactly that one, else NULL.

    Matching is case-sensitive with no trimming: 'get', 'PUT' and NULL mark
    nothing.
    """
    return df.withColumns(
        {col: F.when(F.col("method") == m, F.lit(m)) for m, col in COUNTED_METHODS.items()}
    )


def hour_bucket(df: DataFrame, time_col: str = "datetime") -> DataFrame:
    """Add ``day`` (date), ``hour`` (0-23) and ``day_hour`` ('yyyy-MM-dd H', unpadded).

    All three are NULL when the time is NULL.  The wall-clock value is used
    as it is, with no time-zone conversion.
    """
    wall = F.col(time_col)
    return df.withColumns(
        {
            "day": timefmt.day_of(wall),
            "hour": timefmt.hour_of(wall),
            "day_hour": timefmt.day_hour_of(wall),
        }
    )
