"""Request counts per hour, day, client, status, agent and other keys.

All counts are plain aggregations: Spark aggregates each task's rows before
the shuffle, so a hot hour or client reaches the final step as one partial
row per task.  Every count includes repeated rows; NULL keys form a group of
their own; hours without requests have no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtide.functions import timefmt
from logtide.operators.buckets import COUNTED_METHODS


def method_counts() -> list[Column]:
    """count_of_records and the exact, case-sensitive GET, POST and HEAD counts."""
    return [F.count(F.lit(1)).alias("count_of_records")] + [
        F.count_if(F.col("method") == m).alias(col) for m, col in COUNTED_METHODS.items()
    ]


def _with_day_hour(cleansed: DataFrame) -> Column:
    return timefmt.day_hour_of(F.col("datetime")).alias("day_hour")


def hourly_per_device(cleansed: DataFrame) -> DataFrame:
    """Per (day_hour, client_ip): all, GET, POST and HEAD requests."""
    return (
        cleansed.select(_with_day_hour(cleansed), "client_ip", "method")
        .groupBy("day_hour", "client_ip")
        .agg(*method_counts())
    )


def hourly_across_devices(cleansed: DataFrame) -> DataFrame:
    """Per day_hour: no_of_clients and the four counts of ``hourly_per_device``.

    ``no_of_clients`` counts rows with a client, not distinct clients: a
    client with five requests adds five (the published definition).
    """
    counts = method_counts()
    return (
        cleansed.select(_with_day_hour(cleansed), "client_ip", "method")
        .groupBy("day_hour")
        .agg(F.count("client_ip").alias("no_of_clients"), *counts)
    )


def across_clients(per_device: DataFrame) -> DataFrame:
    """``hourly_across_devices`` summed from the rows of ``hourly_per_device``."""
    records = F.col("count_of_records")
    of_clients = F.coalesce(F.sum(F.when(F.col("client_ip").isNotNull(), records)), F.lit(0))
    counts = ["count_of_records", *COUNTED_METHODS.values()]
    return per_device.groupBy("day_hour").agg(of_clients.alias("no_of_clients"), *[F.sum(c).alias(c) for c in counts])


def daily_per_device(cleansed: DataFrame) -> DataFrame:
    """Per (day, client_ip): all, GET, POST and HEAD requests."""
    return (
        cleansed.select(timefmt.day_of(F.col("datetime")).alias("day"), "client_ip", "method")
        .groupBy("day", "client_ip")
        .agg(*method_counts())
    )


def daily_across_devices(cleansed: DataFrame) -> DataFrame:
    """Per day: the non-distinct client count and the four request counts."""
    return (
        cleansed.select(timefmt.day_of(F.col("datetime")).alias("day"), "client_ip", "method")
        .groupBy("day")
        .agg(F.count("client_ip").alias("no_of_clients"), *method_counts())
    )


def hourly_status_counts(cleansed: DataFrame) -> DataFrame:
    """Per (day_hour, status_code): requests."""
    return (
        cleansed.select(_with_day_hour(cleansed), "status_code")
        .groupBy("day_hour", "status_code")
        .agg(F.count(F.lit(1)).alias("count_of_records"))
    )


def _sized() -> Column:
    """size_in_kb when it is neither NULL nor NaN, else NULL."""
    size = F.col("size_in_kb")
    return F.when(~F.isnan(size), size)


def hourly_bytes(cleansed: DataFrame) -> DataFrame:
    """Per day_hour: total KB over sized rows (NULL if none), their number, all rows."""
    return (
        cleansed.select(_with_day_hour(cleansed), _sized().alias("kb"))
        .groupBy("day_hour")
        .agg(
            F.sum("kb").alias("total_kb"),
            F.count("kb").alias("sized_records"),
            F.count(F.lit(1)).alias("count_of_records"),
        )
    )


def referer_presence_by_hour(cleansed: DataFrame) -> DataFrame:
    """Per day_hour: rows flagged 'Y', rows flagged 'N', and all rows."""
    flag = F.col("referer_present")
    return (
        cleansed.select(_with_day_hour(cleansed), "referer_present")
        .groupBy("day_hour")
        .agg(
            F.count_if(flag == "Y").alias("referer_y"),
            F.count_if(flag == "N").alias("referer_n"),
            F.count(F.lit(1)).alias("count_of_records"),
        )
    )


def distinct_clients_per_hour(cleansed: DataFrame) -> DataFrame:
    """Per day_hour: distinct non-NULL clients (exact text) and all rows.

    Planned as two aggregations: first per (day_hour, client_ip), then per
    hour, so no task ever holds an hour's set of clients.
    """
    per_client = (
        cleansed.select(_with_day_hour(cleansed), "client_ip")
        .groupBy("day_hour", "client_ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_client.groupBy("day_hour").agg(
        F.count("client_ip").alias("n_clients"), F.sum("n").cast("long").alias("count_of_records")
    )


def approx_distinct_clients_per_hour(cleansed: DataFrame, lg_k: int = 14) -> DataFrame:
    """Per day_hour: estimate of distinct clients from a sketch, and all rows exactly.

    A sketch with 2**14 registers is exact or nearly so for small hours and
    has a standard error under 1% for large ones, far inside the 5% bound.
    Clients are sketched by hash: a sketch of texts would leave out the empty one.
    Each task keeps one sketch of bounded size per hour, whatever the traffic;
    an hour without clients gives 0.
    """
    client = F.when(F.col("client_ip").isNotNull(), F.xxhash64("client_ip"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(client, lg_k))
    return (
        cleansed.select(_with_day_hour(cleansed), "client_ip")
        .groupBy("day_hour")
        .agg(
            F.coalesce(estimate, F.lit(0)).cast("double").alias("n_clients_est"),
            F.count(F.lit(1)).alias("count_of_records"),
        )
    )


def size_percentiles_per_hour(cleansed: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day_hour: approximate median and 95th percentile of sized rows, and their number.

    The percentile is the value at rank ceil(p * n) of the sorted sizes, up to
    a rank error of n / ``accuracy``; each task keeps a bounded quantile
    summary per hour, so the hour's sizes are never gathered.
    """
    kb = F.col("kb")
    return (
        cleansed.select(_with_day_hour(cleansed), _sized().alias("kb"))
        .groupBy("day_hour")
        .agg(
            F.percentile_approx(kb, [0.5, 0.95], accuracy).alias("_p"),
            F.count(kb).alias("sized_records"),
        )
        .select(
            "day_hour",
            F.col("_p").getItem(0).alias("median_kb"),
            F.col("_p").getItem(1).alias("p95_kb"),
            "sized_records",
        )
    )


def error_rate_per_hour(cleansed: DataFrame) -> DataFrame:
    """Per day_hour: all rows, 4xx rows, 5xx rows and their share of all rows."""
    status = F.col("status_code")
    return (
        cleansed.select(_with_day_hour(cleansed), "status_code")
        .groupBy("day_hour")
        .agg(
            F.count(F.lit(1)).alias("count_of_records"),
            F.count_if(status.between(400, 499)).alias("n_4xx"),
            F.count_if(status.between(500, 599)).alias("n_5xx"),
        )
        .withColumn(
            "error_share",
            (F.col("n_4xx") + F.col("n_5xx")).cast("double") / F.col("count_of_records"),
        )
    )


def method_mix_per_client(cleansed: DataFrame) -> DataFrame:
    """Per client_ip over the whole log: the four counts and all other methods."""
    return (
        cleansed.select("client_ip", "method")
        .groupBy("client_ip")
        .agg(*method_counts())
        .withColumn(
            "no_other",
            F.col("count_of_records") - F.col("no_get") - F.col("no_post") - F.col("no_head"),
        )
    )


def agent_request_counts(cleansed: DataFrame) -> DataFrame:
    """Per user_agent (exact text, NULL one group): requests and distinct clients."""
    per_client = (
        cleansed.select("user_agent", "client_ip")
        .groupBy("user_agent", "client_ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return per_client.groupBy("user_agent").agg(
        F.sum("n").cast("long").alias("n_requests"), F.count("client_ip").alias("n_clients")
    )


def daily_bytes_per_client(cleansed: DataFrame) -> DataFrame:
    """Per (day, client_ip) with both known: rows, total and largest sized KB."""
    return (
        cleansed.where(F.col("datetime").isNotNull() & F.col("client_ip").isNotNull())
        .select(timefmt.day_of(F.col("datetime")).alias("day"), "client_ip", _sized().alias("kb"))
        .groupBy("day", "client_ip")
        .agg(
            F.count(F.lit(1)).alias("count_of_records"),
            F.sum("kb").alias("total_kb"),
            F.max("kb").alias("max_kb"),
        )
    )


# Substrings, in lower case, by which automated agents identify themselves, and a phone brand that holds one.
NOT_AUTOMATED = "cubot"
AUTOMATED_AGENT_MARKERS = ("bot", "crawl", "spider", "fetch", "wget", "curl", "python-", "indexer")


def automated_agent(agent: Column) -> Column:
    """True when the user agent names itself a bot, crawler, spider or scripted client."""
    named = F.replace(F.lower(agent), F.lit(NOT_AUTOMATED), F.lit(""))
    return named.rlike("|".join(m.replace("-", "\\-") for m in AUTOMATED_AGENT_MARKERS))


def bot_share_per_hour(cleansed: DataFrame) -> DataFrame:
    """Per day_hour: all rows, rows from self-declared automated agents, and their share."""
    return (
        cleansed.select(_with_day_hour(cleansed), automated_agent(F.col("user_agent")).alias("bot"))
        .groupBy("day_hour")
        .agg(F.count(F.lit(1)).alias("count_of_records"), F.count_if(F.col("bot")).alias("n_automated"))
        .withColumn("automated_share", F.col("n_automated") / F.col("count_of_records"))
    )


def status_class(status: Column) -> Column:
    """'2xx' ... '5xx' for statuses 200-599, 'other' for the rest, NULL for NULL."""
    return F.when(status.between(200, 599), F.concat((status / 100).cast("int").cast("string"), F.lit("xx"))).when(
        status.isNotNull(), F.lit("other")
    )


def status_classes_per_day(cleansed: DataFrame) -> DataFrame:
    """Per (day, status class): requests.  NULL day and NULL status form groups of their own."""
    return (
        cleansed.select(
            timefmt.day_of(F.col("datetime")).alias("day"), status_class(F.col("status_code")).alias("status_class")
        )
        .groupBy("day", "status_class")
        .agg(F.count(F.lit(1)).alias("count_of_records"))
    )


def client_activity_span(cleansed: DataFrame) -> DataFrame:
    """Per client: first and last timed request, requests, and the days it was active."""
    wall = F.col("datetime")
    per_day = (
        cleansed.where(F.col("client_ip").isNotNull() & wall.isNotNull())
        .groupBy("client_ip", timefmt.day_of(wall).alias("day"))
        .agg(F.min(wall).alias("first"), F.max(wall).alias("last"), F.count(F.lit(1)).alias("n"))
    )
    return per_day.groupBy("client_ip").agg(
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
        F.sum("n").cast("long").alias("n_requests"),
        F.count(F.lit(1)).alias("active_days"),
    )
