"""Numeric conversions of text fields, NULL instead of an error on bad input.

Each conversion is guarded by a pattern so that it accepts exactly the
documented spellings whatever the session's ANSI setting; ``try_cast`` then
only has to reject values out of range.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed decimal integer.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# An optionally signed decimal number without exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"

# A decimal or scientific number, NaN, or (signed) Inf / Infinity.
FLOAT_TEXT = (
    r"^([+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    r"|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY])|[nN][aA][nN])$"
)

BYTES_PER_KB = 1024


def to_int(text: Column) -> Column:
    """int for an optionally signed decimal integer in int range, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def to_bigint(text: Column) -> Column:
    """bigint for an optionally signed decimal integer in bigint range, else NULL."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def to_double(text: Column) -> Column:
    """double for a decimal or scientific number, NaN or Infinity, else NULL."""
    return F.when(text.rlike(FLOAT_TEXT), text.try_cast("double"))


def bytes_to_kb(size_text: Column) -> Column:
    """Bytes as KB, rounded half away from zero to two places; NULL unless decimal.

    128 gives 0.13, 1024 gives 1.0, '-' and '' give NULL.
    """
    return F.when(
        size_text.rlike(DECIMAL_TEXT),
        F.round(size_text.try_cast("double") / F.lit(BYTES_PER_KB), 2),
    )
