"""Laws that hold whatever the data: idempotence, sums, partition independence, error bounds."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from logtide.operators import amplify, counts, parse, quality
from logtide.plans import load_test, reports
from logtide.sources.tables import read_table


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_dedup_is_idempotent(spark, odd_dir):
    parsed = parse.parse_access_log(read_table(spark, odd_dir, "access_lines"), keep=["received_at"])
    once = parse.dedup_requests(parsed)
    again = parse.dedup_requests(
        once.join(parsed.select("row_id", "received_at"), "row_id").select(*parsed.columns)
    )
    assert _rows(once) == _rows(again.select(*once.columns))


def test_per_device_sums_to_across(spark, odd_dir):
    cleansed = read_table(spark, odd_dir, "cleansed_records")
    per = counts.hourly_per_device(cleansed).groupBy("day_hour").agg(
        *[F.sum(c).cast("long").alias(c) for c in ("count_of_records", "no_get", "no_post", "no_head")]
    )
    across = counts.hourly_across_devices(cleansed).drop("no_of_clients")
    assert _rows(per) == _rows(across.select(*per.columns))


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    cleansed = read_table(spark, odd_dir, "cleansed_records")
    one = counts.hourly_per_device(cleansed.coalesce(1))
    many = counts.hourly_per_device(cleansed.repartition(7))
    assert _rows(one) == _rows(many)


def test_amplifier_repeats_at_any_partitioning(spark, small_dir):
    seed = parse.parse_access_log(read_table(spark, small_dir, "seed_lines"), id_col="line_no")
    first = amplify.amplify(seed.coalesce(1), copies=4, seed=7)
    second = amplify.amplify(seed.repartition(5), copies=4, seed=7)
    assert _rows(first) == _rows(second)
    assert first.count() == 4 * seed.count()


def test_amplifier_rules(spark, small_dir):
    seed = parse.parse_access_log(read_table(spark, small_dir, "seed_lines"), id_col="line_no")
    out = amplify.amplify(seed, copies=3, seed=42).join(
        seed.select(*[F.col(c).alias("s_" + c) for c in seed.columns]), F.col("row_id") == F.col("s_row_id")
    )
    late = out.where(F.col("row_id") > 300)
    assert late.where(
        (F.col("client_ip") != F.col("s_client_ip")) | (F.col("datetime") != F.col("s_datetime"))
        | (F.col("method") != F.col("s_method"))
    ).count() == 0
    hours = out.where((F.col("datetime") != F.col("s_datetime")) & (F.col("row_id") % 11 != 0))
    assert all(0 <= int(r.datetime[12:14]) <= 11 for r in hours.collect())
    days = out.where((F.col("row_id") <= 300) & (F.col("row_id") % 11 == 0) & (F.col("s_datetime") != ""))
    assert all(10 <= int(r.datetime[0:2]) <= 31 for r in days.collect())
    moved = out.where(F.col("client_ip") != F.col("s_client_ip"))
    assert all(
        r.client_ip.rsplit(".", 1)[0] == r.s_client_ip.rsplit(".", 1)[0] and 0 <= int(r.client_ip.rsplit(".", 1)[1]) <= 254
        for r in moved.collect()
    )
    replicate = load_test.amplify_replicate(spark, small_dir)
    assert replicate.count() == 3 * seed.count()


def test_distinct_estimate_within_bound(spark, odd_dir):
    exact = {r.day_hour: r.n_clients for r in reports.distinct_clients_per_hour(spark, odd_dir).collect()}
    for r in reports.approx_distinct_clients_per_hour(spark, odd_dir).collect():
        assert abs(r.n_clients_est - exact[r.day_hour]) <= 0.05 * exact[r.day_hour]


def test_percentiles_within_bound(spark, odd_dir):
    cleansed = read_table(spark, odd_dir, "cleansed_records")
    sizes = {}
    for r in cleansed.select("datetime", "size_in_kb").collect():
        if r.size_in_kb is None or math.isnan(r.size_in_kb):
            continue
        key = None if r.datetime is None else f"{r.datetime.date()} {r.datetime.hour}"
        sizes.setdefault(key, []).append(r.size_in_kb)
    for r in reports.size_percentiles_per_hour(spark, odd_dir).collect():
        values = sorted(sizes.get(r.day_hour, []))
        assert r.sized_records == len(values)
        if not values:
            assert r.median_kb is None and r.p95_kb is None
            continue
        for p, got in ((0.5, r.median_kb), (0.95, r.p95_kb)):
            want = values[math.ceil(p * len(values)) - 1]
            assert abs(got - want) <= 0.05 * abs(want)


def test_top_clients_are_ranked(spark, small_dir):
    top = reports.top_clients_per_day(spark, small_dir).collect()
    by_day = {}
    for r in top:
        by_day.setdefault(r.day, []).append(r)
    for rows in by_day.values():
        rows.sort(key=lambda r: r.rank)
        assert [r.rank for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 10
        keys = [(-r.n_requests, r.client_ip) for r in rows]
        assert keys == sorted(keys)


def test_reports_ignore_the_session_time_zone(spark, small_dir):
    # The small log spans 10 March 2024, when 02:00-03:00 does not exist in New York.
    queries = (reports.hourly_grid_filled, reports.hour_bucket, reports.client_sessions)
    before = spark.conf.get("spark.sql.session.timeZone")
    results = {}
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results[zone] = [
                _rows(q(spark, small_dir).select([F.col(c).cast("string") for c in q(spark, small_dir).columns]))
                for q in queries
            ]
        finally:
            spark.conf.set("spark.sql.session.timeZone", before)
    assert results["UTC"] == results["America/New_York"]


def _python_hour(text):
    """Brute-force hour key of a logged time: 'yyyy-MM-dd H', or None if invalid."""
    import datetime as dt
    import re

    if text is None:
        return None
    prefix = text.strip().split(" ")[0]
    if not re.fullmatch(r"[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}", prefix):
        return None
    try:
        t = dt.datetime.strptime(prefix, "%d/%b/%Y:%H:%M:%S")
    except ValueError:
        return None
    return f"{t:%Y-%m-%d} {t.hour}"


def test_amplified_hourly_counts_brute_force(spark, small_dir):
    rows = load_test.amplify_log_job(spark, small_dir).collect()
    keys = {(r.client_ip, r.datetime, r.method) for r in rows}
    want = {}
    for client, when, method in keys:
        hour = _python_hour(when) if client != "" else None
        want[hour] = want.get(hour, 0) + 1
    got = {r.day_hour: r.count_of_records for r in load_test.amplified_hourly_counts(spark, small_dir).collect()}
    assert got == want


def test_arrival_key_orders_and_returns_any_row(spark):
    rows = [(t, i) for t in ("0001-01-01 00:00:00", "1969-12-31 23:59:59.999999", "2024-01-01 00:00:00", "9999-12-31 00:00:00") for i in (-(2**63), -1, 0, 7, 2**63 - 1)]
    times = spark.createDataFrame(rows, "t string, row_id long").selectExpr("cast(t as timestamp) AS received_at", "row_id")
    keyed = times.select("row_id", quality.arrival_key().alias("key")).orderBy("key").select("row_id", quality.arrived_row("key").alias("back"))
    assert [tuple(row) for row in keyed.collect()] == [(i, i) for _, i in rows]


def test_duplicate_reports_do_not_sort_rows(spark):
    lines = spark.createDataFrame([], "file_name string, line_id long, line_no long, received_at timestamp, value string")
    for report in (quality.redelivered_lines(lines), quality.duplicate_groups(parse.parse_access_log(lines, keep=["received_at"]))):
        plan = report._jdf.queryExecution().sparkPlan().toString()
        assert "HashAggregate" in plan and "SortAggregate" not in plan
