"""Column expressions that split an access-log line into its text fields.

The accepted layout is

    HOST - - [TIME] "METHOD TARGET PROTOCOL" STATUS BYTES "REFERER" "AGENT"

HOST and REFERER are the shortest non-empty texts that let the rest match,
TIME has no ']', METHOD, TARGET, STATUS and BYTES have no white space,
PROTOCOL has no '"' and a '/' with a character on each side, and AGENT has no
'"'.  The identity and user fields must both be a literal '-', and text after
AGENT's closing quote is ignored.  A line that does not fit gives '' in every
field; it is kept, not dropped.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtide.schemas import PARSED_FIELDS

# ASCII white space, spelled out so that the pattern means the same in every
# regex engine.
_NO_WS = r"[^ \t\n\x0B\f\r]+"

# The access-log layout.  Groups: 1 host, 2 time, 3 method, 4 target,
# 5 protocol (dropped), 6 status, 7 bytes, 8 referer, 9 agent.
LOG_PATTERN = (
    r"(?s)^(.+?) - - \[([^\]]+)\] "
    rf'"({_NO_WS}) ({_NO_WS}) ([^"]+/[^"]+)" '
    rf'({_NO_WS}) ({_NO_WS}) "(.+?)" "([^"]+)"'
)

# Regex group of each parsed field, in PARSED_FIELDS order.
FIELD_GROUPS = dict(zip(PARSED_FIELDS, (1, 2, 3, 4, 6, 7, 8, 9)))

# Separator used to return all groups from a single regex match.  Lines that
# contain it take the slower one-match-per-field path, so results never
# depend on it.
_SEP = "\u0001"


def matched_fields(value: Column) -> Column:
    """All eight groups of one match, joined by a separator and prefixed by it.

    The result is NULL when the line itself contains the separator, and the
    line unchanged when it does not match.  Pair it with ``field_from_match``
    in a later projection: Spark keeps the single regex evaluation because the
    expression is not cheap enough to be inlined into each field.
    """
    replacement = _SEP + _SEP.join(f"${g}" for g in FIELD_GROUPS.values())
    return F.when(
        F.instr(value, _SEP) > 0, F.lit(None).cast("string")
    ).otherwise(F.regexp_replace(value, F.lit(LOG_PATTERN + ".*$"), F.lit(replacement)))


def split_match(matched: Column) -> Column:
    """Array of the separator-joined match; nine elements exactly when it matched."""
    return F.split(matched, _SEP, -1)


def field_from_match(value: Column, matched: Column, parts: Column, field: str) -> Column:
    """One parsed field, from the split match or, for separator lines, its own regex."""
    group = FIELD_GROUPS[field]
    return (
        F.when(matched.isNull(), F.regexp_extract(value, LOG_PATTERN, group))
        .when(F.size(parts) == len(FIELD_GROUPS) + 1, parts.getItem(group if group < 5 else group - 1))
        .otherwise(F.lit(""))
    )


def is_log_line(value: Column) -> Column:
    """True when the line fits the access-log layout (NULL lines do not)."""
    return F.coalesce(value.rlike(LOG_PATTERN), F.lit(False))
