"""Time expressions: the logged time as wall-clock, hour buckets and UTC instants.

Everything here is independent of the session time zone: logged times are
kept as ``timestamp_ntz`` wall-clock values, and instants are computed from
epoch seconds rather than by formatting or zone conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logtide.functions.text import strip_control

# Layout of the logged time before the offset: dd/MMM/yyyy:HH:mm:ss.
LOG_TIME_LAYOUT = r"^[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}$"

SECONDS_PER_DAY = 86400

# Spark datetime pattern of the logged time before its offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss"

# The logged time, one space and a signed four-digit UTC offset.
LOG_TIME_WITH_OFFSET = LOG_TIME_LAYOUT[:-1] + r" [+-][0-9]{4}$"


def _epoch_ntz() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def time_text(logged: Column) -> Column:
    """The part of a logged time before its first space (all of it without one)."""
    return F.substring_index(logged, " ", 1)


def parse_wall_clock(text: Column) -> Column:
    """Wall-clock ``timestamp_ntz`` of a dd/MMM/yyyy:HH:mm:ss text, else NULL.

    Day, hour, minute and second have two digits, the year four, the month is
    an English abbreviation (Spark's parser ignores its letter case); the
    date must exist and the hour lie in 00-23.  31 Feb, a three-digit hour,
    a two-digit year or an ISO layout give NULL.

    The text is parsed as a UTC instant and turned back into wall-clock time
    by epoch arithmetic, so the session time zone (and its daylight-saving
    gaps) never shifts the value.  The layout is also checked by pattern, so
    the rule does not rest on the parser's leniency alone.
    """
    instant = F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(LOG_TIME_FORMAT + " Z"))
    wall = _epoch_ntz() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.unix_seconds(instant))
    return F.when(text.rlike(LOG_TIME_LAYOUT), wall)


def parse_log_time(logged: Column) -> Column:
    """Wall-clock time of a logged time text; the offset is dropped, not applied."""
    return parse_wall_clock(time_text(logged))


def log_time_utc(logged: Column) -> Column:
    """The instant of a logged 'dd/MMM/yyyy:HH:mm:ss +HHMM' text, the offset applied.

    +0200 is two hours ahead of UTC.  NULL unless the text is a valid
    wall-clock time, one space and a signed four-digit offset.
    """
    text = strip_control(logged)
    return F.when(
        text.rlike(LOG_TIME_WITH_OFFSET),
        F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT + " Z")),
    )


def wall_clock_from_epoch(seconds: Column) -> Column:
    """The wall-clock ``timestamp_ntz`` that is ``seconds`` after 1970-01-01 00:00:00."""
    return _epoch_ntz() + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), seconds)


def wall_clock_epoch_seconds(wall: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a wall-clock value, read as if UTC."""
    return (
        F.datediff(F.to_date(wall), F.lit("1970-01-01").cast("date")).cast("long") * SECONDS_PER_DAY
        + F.hour(wall) * 3600
        + F.minute(wall) * 60
        + F.second(wall)
    )


def utc_day(instant: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    days = F.floor(F.unix_seconds(instant) / SECONDS_PER_DAY).cast("int")
    return F.date_add(F.lit("1970-01-01").cast("date"), days)


def day_of(wall: Column) -> Column:
    """Calendar date of a wall-clock time."""
    return F.to_date(wall)


def hour_of(wall: Column) -> Column:
    """Hour 0-23 of a wall-clock time."""
    return F.hour(wall)


def day_hour_key(day: Column, hour: Column) -> Column:
    """'yyyy-MM-dd H' with the hour unpadded, e.g. '2024-03-05 7'; NULL if either is.

    Sort buckets by (day, hour), never by this text.
    """
    return F.concat(day.cast("string"), F.lit(" "), hour.cast("string"))


def day_hour_of(wall: Column) -> Column:
    """The unpadded day-hour key of a wall-clock time."""
    return day_hour_key(day_of(wall), hour_of(wall))
