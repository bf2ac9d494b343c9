"""Top-k reports and traffic shares.

Top-k per day filters ``row_number() <= k`` over a window partitioned by
day.  Spark plans that as a window group limit on both sides of the shuffle,
so each task sends at most k rows per day and a busy day never gathers all
of its clients in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logtide.functions import timefmt


def _top_per_day(counts: DataFrame, item: str, k: int) -> DataFrame:
    ranking = Window.partitionBy("day").orderBy(F.col("n_requests").desc(), F.col(item).asc())
    return counts.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k)


def top_clients_per_day(cleansed: DataFrame, k: int = 10) -> DataFrame:
    """The k clients with most rows per day, ranked by count, ties by address (code points)."""
    counts = (
        cleansed.where(F.col("datetime").isNotNull() & F.col("client_ip").isNotNull())
        .select(timefmt.day_of(F.col("datetime")).alias("day"), "client_ip")
        .groupBy("day", "client_ip")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )
    return _top_per_day(counts, "client_ip", k).select("day", "rank", "client_ip", "n_requests")


def top_requests_per_day(cleansed: DataFrame, k: int = 10) -> DataFrame:
    """The k most requested targets per day, with the distinct clients asking for each."""
    per_client = (
        cleansed.where(F.col("datetime").isNotNull() & F.col("request").isNotNull())
        .select(timefmt.day_of(F.col("datetime")).alias("day"), "request", "client_ip")
        .groupBy("day", "request", "client_ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = per_client.groupBy("day", "request").agg(
        F.sum("n").cast("long").alias("n_requests"), F.count("client_ip").alias("n_clients")
    )
    return _top_per_day(counts, "request", k).select(
        "day", "rank", "request", "n_requests", "n_clients"
    )


def busiest_hours(cleansed: DataFrame, k: int = 10) -> DataFrame:
    """The k (day, hour) buckets with most rows; ties go to the earlier hour."""
    wall = F.col("datetime")
    counts = (
        cleansed.where(wall.isNotNull())
        .select(timefmt.day_of(wall).alias("day"), timefmt.hour_of(wall).alias("hour"))
        .groupBy("day", "hour")
        .agg(F.count(F.lit(1)).alias("count_of_records"))
    )
    order = [F.col("count_of_records").desc(), F.col("day").asc(), F.col("hour").asc()]
    top = counts.orderBy(*order).limit(k)
    # Numbering k rows needs no partitioning.
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "day",
        "hour",
        timefmt.day_hour_key(F.col("day"), F.col("hour")).alias("day_hour"),
        "count_of_records",
    )


def client_hour_share(cleansed: DataFrame) -> DataFrame:
    """Per (day_hour, client_ip) with both known: the client's rows and share of the hour.

    The hour's total counts rows without a client too.  Totals come from the
    per-client aggregate (one row per hour) and are joined back on day_hour;
    adaptive execution broadcasts them when small and splits a skewed hour
    otherwise.
    """
    per_client = (
        cleansed.select(timefmt.day_hour_of(F.col("datetime")).alias("day_hour"), "client_ip")
        .where(F.col("day_hour").isNotNull())
        .groupBy("day_hour", "client_ip")
        .agg(F.count(F.lit(1)).alias("n_requests"))
    )
    totals = per_client.groupBy("day_hour").agg(F.sum("n_requests").alias("hour_total"))
    return (
        per_client.where(F.col("client_ip").isNotNull())
        .join(totals, "day_hour")
        .select(
            "day_hour",
            "client_ip",
            "n_requests",
            (F.col("n_requests") / F.col("hour_total")).alias("share"),
        )
    )


def heavy_hitter_clients(cleansed: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Clients holding at least ``threshold`` of all rows (rows without a client count in the total).

    The total is a scalar subquery over the per-client counts, evaluated once
    and used as a constant.
    """
    per_client = cleansed.groupBy("client_ip").agg(F.count(F.lit(1)).alias("n_requests"))
    total = per_client.agg(F.sum("n_requests")).scalar()
    return (
        per_client.where(F.col("client_ip").isNotNull())
        .select("client_ip", "n_requests", (F.col("n_requests") / total).alias("share"))
        .where(F.col("share") >= threshold)
    )


# Scheme, optional user info, then the host of an absolute URL.
_URL_HOST = r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]+)"


def referer_host(referer: Column) -> Column:
    """Lower-case host of an absolute referer URL; NULL for 'NA', NULL or a relative referer."""
    return F.nullif(F.lower(F.regexp_extract(referer, _URL_HOST, 1)), F.lit(""))


def top_referer_hosts_per_day(cleansed: DataFrame, k: int = 10) -> DataFrame:
    """The k hosts that referred most requests per day, with the distinct clients they sent."""
    per_client = (
        cleansed.where(F.col("datetime").isNotNull())
        .select(
            timefmt.day_of(F.col("datetime")).alias("day"),
            referer_host(F.col("referer")).alias("referer_host"),
            "client_ip",
        )
        .where(F.col("referer_host").isNotNull())
        .groupBy("day", "referer_host", "client_ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = per_client.groupBy("day", "referer_host").agg(
        F.sum("n").cast("long").alias("n_requests"), F.count("client_ip").alias("n_clients")
    )
    return _top_per_day(counts, "referer_host", k).select(
        "day", "rank", "referer_host", "n_requests", "n_clients"
    )


def top_error_targets_per_day(cleansed: DataFrame, k: int = 10) -> DataFrame:
    """The k targets with most 4xx/5xx responses per day: broken links and probes.

    n_requests counts the failing rows, n_clients the distinct clients behind
    them; ties go to the target in code-point order.
    """
    failing = F.col("status_code").between(400, 599)
    per_client = (
        cleansed.where(F.col("datetime").isNotNull() & F.col("request").isNotNull() & failing)
        .select(timefmt.day_of(F.col("datetime")).alias("day"), "request", "client_ip")
        .groupBy("day", "request", "client_ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    counts = per_client.groupBy("day", "request").agg(
        F.sum("n").cast("long").alias("n_requests"), F.count("client_ip").alias("n_clients")
    )
    return _top_per_day(counts, "request", k).select(
        "day", "rank", "request", "n_requests", "n_clients"
    )
