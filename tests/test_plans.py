"""Physical plans: no Python evaluation, pushed-down scans, bounded top-k shuffles."""

from __future__ import annotations

import pytest

from logtide.operators import parse
from logtide.plans import audits, reports
from logtide.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [reports.hourly_per_device, reports.client_sessions, reports.top_clients_per_day,
     audits.late_arrival_report, audits.duplicate_groups],
)
def test_no_python_evaluation(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(reports.hourly_across_devices(spark, small_dir))
    assert "ReadSchema: struct<client_ip:string,datetime:timestamp_ntz,method:string>" in plan


def test_top_k_limits_rows_before_shuffle(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(reports.top_clients_per_day(spark, small_dir))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("WindowGroupLimit") == 2


def test_dedup_aggregates_before_shuffle(spark, small_dir):
    parsed = parse.parse_access_log(read_table(spark, small_dir, "access_lines"), keep=["received_at"])
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(parse.dedup_requests(parsed))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "partial_min" in plan
    assert "SinglePartition" not in plan


def test_filters_run_after_the_parse(spark, small_dir):
    plan = _plan(audits.bad_time_report(spark, small_dir))
    assert plan.count("regexp_replace") == 1
