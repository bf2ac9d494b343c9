"""Text cleaning expressions shared by the layers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters deleted from a request target: the double quote, the range from
# '"' to '&' (# $ % &), and , - . = ? |.  Slash and plus are kept.
SCRUB_CHARS = "\"#$%&,-.=?|"

# Every character with code point 32 or below: the set that a CSV round trip
# strips from both ends of a cell.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(33))

# The log's placeholder for a missing value, and the marker that replaces it.
DASH = "-"
MISSING = "NA"


def scrub(target: Column) -> Column:
    """Delete every SCRUB_CHARS character; all other characters stay in order."""
    return F.translate(target, SCRUB_CHARS, "")


def strip_control(text: Column) -> Column:
    """Remove leading and trailing characters with code point 32 or below."""
    return F.trim(text, F.lit(CONTROL_AND_SPACE))


def blank_to_null(text: Column) -> Column:
    """Stripped text, with an empty result as NULL.  'NA' stays 'NA'."""
    return F.nullif(strip_control(text), F.lit(""))


def dash_to_missing(text: Column) -> Column:
    """'NA' for a cell that is exactly '-'; every other cell, NULL included, as is."""
    return F.when(text == DASH, F.lit(MISSING)).otherwise(text)


def is_nan_text(text: Column) -> Column:
    """True for the word NaN in any letter case, with surrounding white space."""
    return F.lower(strip_control(text)) == "nan"
