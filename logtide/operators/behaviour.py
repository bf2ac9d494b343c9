"""How clients behave over time: returning visitors, request bursts, visits at the same moment, late arrival of their lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import timefmt

SECONDS_PER_HOUR = 3600


def _timed(cleansed: DataFrame) -> DataFrame:
    return cleansed.where(F.col("client_ip").isNotNull() & F.col("datetime").isNotNull())


def client_retention_by_first_day(cleansed: DataFrame) -> DataFrame:
    """Per first day of a client and days since: how many of those clients came, and their share.

    A client has one row per active day before anything is ordered by client.
    """
    day = timefmt.day_of(F.col("datetime"))
    active = _timed(cleansed).select("client_ip", day.alias("day")).distinct()
    first = F.min("day").over(Window.partitionBy("client_ip"))
    came = active.withColumn("first_day", first).groupBy("first_day", F.datediff("day", "first_day").alias("days_later"))
    all_of_day = F.max("n_clients").over(Window.partitionBy("first_day"))  # on day 0 everybody came
    return came.agg(F.count(F.lit(1)).alias("n_clients")).withColumn("share", F.col("n_clients") / all_of_day)


def client_peak_minute(cleansed: DataFrame, seconds: int = 60) -> DataFrame:
    """Per client, the most requests within ``seconds`` from one of them on, and the earliest such start.

    Requests are first counted per second.  A window of up to an hour never
    reaches beyond the next one, so each (client, hour) is looked at alone,
    with the first seconds of the next hour added: a client with a third of
    the log is spread over all tasks.
    """
    per_second = (
        _timed(cleansed)
        .groupBy("client_ip", "datetime")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("t", timefmt.wall_clock_epoch_seconds(F.col("datetime")))
    )
    hour = F.floor(F.col("t") / SECONDS_PER_HOUR)
    early = F.pmod("t", F.lit(SECONDS_PER_HOUR)) < seconds - 1
    seen_from = F.when(early, F.array(hour, hour - 1)).otherwise(F.array(hour))
    following = Window.partitionBy("client_ip", "from_hour").orderBy("t").rangeBetween(0, seconds - 1)
    return (
        per_second.withColumn("from_hour", F.explode(seen_from))
        .withColumn("requests", F.sum("n").over(following))
        .where(F.col("from_hour") == hour)
        .groupBy("client_ip")
        .agg(F.max(F.struct("requests", (-F.col("t")).alias("earlier"))).alias("peak"))
        .select(
            "client_ip",
            F.col("peak.requests").alias("peak_requests"),
            timefmt.wall_clock_from_epoch(-F.col("peak.earlier")).alias("peak_start"),
        )
    )


def peak_concurrent_visits(visits: DataFrame) -> DataFrame:
    """Per day, the most visits open at one moment and the earliest such moment.

    ``visits`` has session_start and session_end, both part of the visit.  A
    visit counts on every day it touches, from midnight if it was open then.
    Openings and closings are summed per second first, so a day is at most
    86,400 rows however many visits it has.
    """
    day_seconds = timefmt.SECONDS_PER_DAY
    spans = visits.select(
        timefmt.wall_clock_epoch_seconds(F.col("session_start")).alias("first"),
        (timefmt.wall_clock_epoch_seconds(F.col("session_end")) + 1).alias("closed"),
    )
    days = F.sequence(F.floor(F.col("first") / day_seconds), F.floor((F.col("closed") - 1) / day_seconds))
    by_day = spans.select("first", "closed", F.explode(days).alias("d"))
    opening = F.struct(F.greatest("first", F.col("d") * day_seconds).alias("t"), F.lit(1).alias("change"))
    closing = F.struct(F.col("closed").alias("t"), F.lit(-1).alias("change"))
    changes = (
        by_day.select("d", F.explode(F.array(opening, closing)).alias("e"))
        .where(F.col("e.t") < (F.col("d") + 1) * day_seconds)
        .groupBy("d", F.col("e.t").alias("t"))
        .agg(F.sum("e.change").alias("change"))
    )
    so_far = Window.partitionBy("d").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    return (
        changes.withColumn("open", F.sum("change").over(so_far))
        .groupBy("d")
        .agg(F.max(F.struct("open", (-F.col("t")).alias("earlier"))).alias("peak"))
        .select(
            timefmt.day_of(timefmt.wall_clock_from_epoch(F.col("d") * day_seconds)).alias("day"),
            F.col("peak.open").alias("peak_visits"),
            timefmt.wall_clock_from_epoch(-F.col("peak.earlier")).alias("peak_at"),
        )
    )


def daily_arrival_completeness(survivors: DataFrame) -> DataFrame:
    """Per day of logging and days waited: lines that arrived then, lines known by then, and their share.

    ``survivors`` has the logged ``datetime`` and the ``arrived_at`` of each
    request's first line.  Lines without a valid time and offset are left out.
    """
    log_date = timefmt.utc_day(timefmt.log_time_utc(F.col("datetime")))
    waited = F.datediff(timefmt.utc_day(F.col("arrived_at")), log_date)
    arrivals = (
        survivors.select(log_date.alias("log_date"), waited.alias("days_waited"))
        .where(F.col("log_date").isNotNull())
        .groupBy("log_date", "days_waited")
        .agg(F.count(F.lit(1)).alias("n_new"))
    )
    of_day = Window.partitionBy("log_date")
    known = F.sum("n_new").over(of_day.orderBy("days_waited").rowsBetween(Window.unboundedPreceding, 0))
    return arrivals.withColumn("n_known", known).withColumn("share_known", F.col("n_known") / F.sum("n_new").over(of_day))
