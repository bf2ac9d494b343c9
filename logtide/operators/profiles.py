"""One-row column profiles: how many cells are missing per column."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions.text import is_nan_text
from logtide.operators.buckets import hour_bucket, method_markers


def profile_null_nan(df: DataFrame) -> DataFrame:
    """Per column, rows whose cell is NULL or not-a-number.

    Text cells count when they read 'NaN' in any letter case, surrounded by
    white space or not; float cells when they are NaN; other columns count
    NULLs only.  'NA', '-' and empty text are not counted.
    """
    exprs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            missing = c.isNull() | is_nan_text(c)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            missing = c.isNull() | F.isnan(c)
        else:
            missing = c.isNull()
        exprs.append(F.count_if(missing).alias(f.name))
    return df.agg(*exprs)


def profile_null(df: DataFrame) -> DataFrame:
    """Per column, rows whose cell is NULL (NaN, 'NA' and '' are values)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])


def profile_derived_nulls(cleansed: DataFrame) -> DataFrame:
    """NULL profile of the cleansed rows with their method markers and hour bucket."""
    return profile_null(hour_bucket(method_markers(cleansed)))
