"""Regular and lasting patterns in traffic: calling intervals of clients, and shifts in the level of daily counts."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logtide.functions import timefmt

LONGEST_PERIOD = 1440
BEST_PERIOD = T.StructType([T.StructField("period_minutes", T.IntegerType()), T.StructField("n_hits", T.LongType())])
#: Square of the limit that the largest cumulative deviation must pass, in ten thousandths: 1.22 squared.
SHIFT_LIMIT = 14884
EPOCH = dt.date(1970, 1, 1)


def best_period(minutes: np.ndarray, longest: int = LONGEST_PERIOD) -> tuple[int, int]:
    """The lag from 2 to ``longest`` at which most ``minutes`` have a partner, the smallest on ties, and those partners.

    ``minutes`` is sorted without repeats, so the k-th next minute is at least
    k away and the loop ends after ``longest`` steps.
    """
    hits = np.zeros(longest + 1, dtype=np.int64)
    for step in range(1, min(len(minutes), longest + 1)):
        lags = minutes[step:] - minutes[:-step]
        lags = lags[lags <= longest]
        if not len(lags):
            break
        hits += np.bincount(lags, minlength=longest + 1)
    period = int(hits[2:].argmax()) + 2
    return period, int(hits[period])


@F.pandas_udf(BEST_PERIOD)
def periods(active: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([best_period(np.sort(minutes)) for minutes in active], columns=["period_minutes", "n_hits"])


def periodic_clients(cleansed: DataFrame, least_minutes: int = 10) -> DataFrame:
    """Each client's most regular calling interval in minutes, and how many of its active minutes follow it.

    A client's rows are reduced to its distinct active minutes before the
    shuffle, so its group is bounded by the minutes that the log spans.
    Clients with fewer than ``least_minutes`` of them, or no two minutes that
    lie 2 to 1440 apart, are left out.
    """
    minute = F.floor(timefmt.wall_clock_epoch_seconds(F.col("datetime")) / 60)
    active = (
        cleansed.where(F.col("client_ip").isNotNull() & F.col("datetime").isNotNull())
        .select("client_ip", minute.alias("minute"))
        .distinct()
        .groupBy("client_ip")
        .agg(F.collect_list("minute").alias("minutes"))
        .where(F.size("minutes") >= least_minutes)
    )
    return (
        active.select("client_ip", F.size("minutes").cast("bigint").alias("active_minutes"), periods("minutes").alias("best"))
        .where(F.col("best.n_hits") > 0)
        .select(
            "client_ip", "best.period_minutes", "active_minutes", "best.n_hits",
            (F.col("best.n_hits") / (F.col("active_minutes") - 1)).alias("regularity"),
        )
    )


def level_stretches(counts: list[int]) -> list[tuple[int, int]]:
    """First and last position of each stretch of ``counts`` without a lasting shift.

    A stretch is split where the running sum strays furthest from its mean
    course, if that is further than chance explains.  Sums are whole numbers,
    so ties and the limit are decided exactly.
    """
    final, open_stretches = [], [(0, len(counts))]
    while open_stretches:
        first, end = open_stretches.pop()
        part, days = counts[first:end], end - first
        total, strayed, cut, so_far = sum(part), 0, 0, 0
        for k, count in enumerate(part[:-1], 1):
            so_far += count
            if abs(days * so_far - k * total) > strayed:
                strayed, cut = abs(days * so_far - k * total), k
        spread = days * sum(count * count for count in part) - total * total
        if 10_000 * strayed * strayed > SHIFT_LIMIT * days * spread:
            open_stretches += [(first + cut, end), (first, first + cut)]
        else:
            final.append((first, end - 1))
    return final


def traffic_level_shifts(cleansed: DataFrame) -> DataFrame:
    """Stretches of days with a steady number of requests, for all traffic (client_ip NULL) and for each client.

    Every series runs from the table's first to its last day, days without
    requests counting 0.  Requests are counted per client and day before
    anything is gathered, so a series is as long as the log has days.
    """
    daily = (
        cleansed.where(F.col("datetime").isNotNull())
        .groupBy("client_ip", F.datediff(timefmt.day_of(F.col("datetime")), F.lit(EPOCH)).alias("day"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    span = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first_day, days = span.first or 0, (span.last or 0) - (span.first or 0) + 1

    @F.pandas_udf("array<struct<first_day date, last_day date, n_requests bigint, mean_per_day double>>")
    def stretches(active: pd.Series) -> pd.Series:
        def of_series(entries) -> list[dict]:
            counts = [0] * days
            for entry in entries:
                counts[entry["day"] - first_day] = int(entry["n"])
            found = []
            for first, last in level_stretches(counts):
                n = sum(counts[first : last + 1])
                dates = [EPOCH + dt.timedelta(first_day + at) for at in (first, last)]
                found.append({"first_day": dates[0], "last_day": dates[1], "n_requests": n, "mean_per_day": n / (last - first + 1)})
            return found

        return active.map(of_series)

    overall = daily.groupBy("day").agg(F.sum("n").alias("n")).withColumn("client_ip", F.lit(None).cast("string"))
    series = daily.where(F.col("client_ip").isNotNull()).unionByName(overall)
    return (
        series.groupBy("client_ip")
        .agg(F.collect_list(F.struct("day", "n")).alias("active"))
        .select("client_ip", F.inline(stretches("active")))
    )
