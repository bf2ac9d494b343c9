"""Small hand-written inputs with the rows that each operator must give."""

from __future__ import annotations

import datetime as dt
import hmac
import random

from logtide.operators import amplify, behaviour, counts, parse, quality, rankings
from logtide.plans import audits, layers
from logtide.sources.tables import is_stored
from logtide.streaming.incremental import HourlyMerge, received_on
from logtide.workspace import fresh_workspace

REQUESTS = "client_ip string, datetime timestamp_ntz, method string"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-03-{text}")


def line(client: str, when: str, method: str = "GET") -> str:
    """A made-up log line; ``when`` is ``dd/Mar/2024:HH:MM:SS +ZZZZ``."""
    return f'{client} - - [{when}] "{method} /a HTTP/1.1" 200 10 "-" "x"'


def test_distinct_estimates_stay_within_five_percent(spark):
    draw = random.Random(1)
    start, sizes, rows = dt.datetime(2024, 1, 1), {}, []
    for hour in range(2000):
        sizes[hour] = draw.randint(10, 31)
        rows += [(f"10.{draw.getrandbits(8)}.{hour}.{i}", start + dt.timedelta(hours=hour), "GET") for i in range(sizes[hour])]
    rows += [(None, start - dt.timedelta(hours=1), "GET")]
    got = counts.approx_distinct_clients_per_hour(spark.createDataFrame(rows, REQUESTS)).collect()
    assert len(got) == 2001
    assert all(abs(row.n_clients_est - row.count_of_records) <= 0.05 * row.count_of_records for row in got if row.day_hour != "2023-12-31 23")
    assert [row.n_clients_est for row in got if row.day_hour == "2023-12-31 23"] == [0]


def test_late_lines_by_their_own_offset(spark):
    received = dt.datetime(2024, 3, 5, 12, 0, 0, tzinfo=dt.timezone.utc)
    logged = ["05/Mar/2024:12:59:59 +0200", "05/Mar/2024:13:00:00 +0200", "05/Mar/2024:03:00:00 -0800", "05/Mar/2024:02:00:00 -0800", "31/Feb/2024:02:00:00 +0000"]
    rows = [(i, line("a", when), received) for i, when in enumerate(logged)]
    parsed = parse.parse_access_log(spark.createDataFrame(rows, "line_id long, value string, received_at timestamp"), keep=["received_at"])
    late = quality.late_arrivals(parsed, 3600).collect()
    assert sorted(row[0] for row in late) == [0, 3]


def test_duplicate_keys_name_their_first_line(spark, tmp_path):
    start = dt.datetime(2024, 3, 5, tzinfo=dt.timezone.utc)
    when = "05/Mar/2024:01:02:03 +0000"
    values = [line("a", when), line("a", when), line("a", when, "POST"), "junk", "junk"]
    rows = [(i, "f", i, value, start - dt.timedelta(seconds=i)) for i, value in enumerate(values)]
    write = spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string, received_at timestamp").write
    write.parquet(f"{tmp_path}/access_lines.parquet")
    got = audits.duplicate_groups(spark, str(tmp_path)).collect()
    assert [(row.client_ip, row.method, row.n_lines) for row in got] == [("a", "GET", 2)]
    assert 1 in tuple(got[0])  # the second line was received first


def test_copies_of_the_seed(spark):
    rows = [(i, *["x"] * 8) for i in range(5)]
    seed = spark.createDataFrame(rows, "row_id long, client_ip string, datetime string, method string, request string, status_code string, size string, referer string, user_agent string")
    assert amplify.replicate(seed, 0).count() == 0
    for copies in (1, 101, 1001):
        got = amplify.replicate(seed, copies, tasks=3)
        assert got.distinct().count() == got.count() == 5 * copies
        assert got.selectExpr("min(copy)", "max(copy)").first() == (0, copies - 1)


def test_referer_hosts_and_agents(spark):
    hosts = ["http://[2001:db8::1]:80/x", "https://u@Example.com:8080/", "NA"]
    table = spark.createDataFrame([(h,) for h in hosts], "r string")
    assert [row[0] for row in table.select(rankings.referer_host(table.r)).collect()] == ["[2001:db8::1]", "example.com", None]
    agents = spark.createDataFrame([("Mozilla (Linux; CUBOT NOTE)",), ("ExampleBot/1",)], "a string")
    assert [row[0] for row in agents.select(counts.automated_agent(agents.a)).collect()] == [False, True]


def stream_lines(spark, hours):
    """One made-up request an hour, received as it happens."""
    start = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    rows = [(h, "f", h, line(f"c{h % 3}", f"{1 + h // 24:02d}/Mar/2024:{h % 24:02d}:00:00 +0000"), start + dt.timedelta(hours=h)) for h in hours]
    return spark.createDataFrame(rows, "line_id long, file_name string, line_no long, value string, received_at timestamp")


def test_a_day_applied_at_noon_is_completed_in_the_evening(spark, tmp_path):
    noon, evening = stream_lines(spark, range(12)), stream_lines(spark, range(24))
    merge = HourlyMerge(spark, str(tmp_path / "state"))
    merge.apply_pending(noon)
    assert merge.current().count() == 12
    merge = HourlyMerge(spark, str(tmp_path / "state"))
    assert merge.apply_pending(evening).count() == 24
    assert merge.current().selectExpr("sum(count_of_records)").first()[0] == 24
    assert not merge.apply_day(evening, dt.date(2024, 3, 1))


def test_a_pending_day_reads_no_lines_of_other_days(spark, tmp_path, monkeypatch):
    read = []
    apply_day = HourlyMerge.apply_day
    monkeypatch.setattr(HourlyMerge, "apply_day", lambda merge, lines, day: read.append((day.day, lines.count())) or apply_day(merge, lines, day))
    assert HourlyMerge(spark, str(tmp_path / "state")).apply_pending(stream_lines(spark, range(60))).count() == 60
    assert read == [(1, 24), (2, 24), (3, 12)]
    assert not list((tmp_path / "state" / "pending").iterdir())


def test_days_applied_out_of_order_survive_reopening(spark, tmp_path):
    lines = stream_lines(spark, range(72))
    merge = HourlyMerge(spark, str(tmp_path / "state"))
    for day in (2, 3, 1):
        assert merge.apply_day(lines, dt.date(2024, 3, day))
    reopened = HourlyMerge(spark, str(tmp_path / "state"))
    assert reopened.current().count() == 72


def test_a_day_is_read_by_a_range_of_instants(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/access_lines.parquet")
    spark.conf.set("spark.sql.maxMetadataStringLength", 2000)
    plan = received_on(lines, dt.date(2024, 3, 5))._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(received_at,2024-03-05" in plan and "LessThan(received_at,2024-03-06" in plan


def test_layer_jobs_store_their_profiles(spark):
    ws = fresh_workspace(spark, "profiles")
    out = layers.run_raw_layer(stream_lines(spark, range(5)), ws.path("raw"), ws.table("raw"))
    assert out.side["profile"].first().asDict()["user_agent"] == 0
    cleansed = spark.createDataFrame([(1, "a", None, "GET", "/", 200, 1.0, None, "x", "Y")],
        "row_id long, client_ip string, datetime timestamp_ntz, method string, request string, status_code int, size_in_kb double, referer string, user_agent string, referer_present string")
    out = layers.run_aggregate_layer(cleansed, ws.path("per"), ws.path("across"), ws.table("per"), ws.table("across"))
    profile = out.null_profile.first().asDict()
    assert (profile["datetime"], profile["client_ip"], profile["no_post"]) == (1, 0, 1)
    assert tuple(out.across_devices.table.first()) == (None, 1, 1, 1, 0, 0)
    assert is_stored(spark, ws.path("per_profile"))


def test_most_visits_open_at_once(spark):
    visits = [("04 09:00:00", "04 10:00:00"), ("04 10:00:00", "04 10:00:00"), ("04 10:00:01", "04 11:00:00"), ("04 23:00:00", "06 01:00:00"), ("05 12:00:00", "05 12:00:00"), ("06 01:00:01", "06 02:00:00")]
    table = spark.createDataFrame([(at(a), at(b)) for a, b in visits], "session_start timestamp_ntz, session_end timestamp_ntz")
    got = behaviour.peak_concurrent_visits(table).collect()
    assert sorted((row.day.day, row.peak_visits, row.peak_at) for row in got) == [
        (4, 2, at("04 10:00:00")),
        (5, 2, at("05 12:00:00")),
        (6, 1, at("06 00:00:00")),
    ]


def test_arrivals_by_days_waited(spark):
    received = dt.datetime(2024, 3, 5, 1, tzinfo=dt.timezone.utc)
    logged = ["04/Mar/2024:23:00:00 +0000", "05/Mar/2024:01:00:00 +0200", "05/Mar/2024:01:00:00 +0000", "nonsense"]
    rows = [(when, received) for when in logged] + [(logged[0], received + dt.timedelta(days=2)), (logged[0], received - dt.timedelta(days=2))]
    got = behaviour.daily_arrival_completeness(spark.createDataFrame(rows, "datetime string, arrived_at timestamp")).collect()
    assert sorted((row.log_date.day, *tuple(row)[1:]) for row in got) == [(4, -1, 1, 1, 0.25), (4, 1, 2, 3, 0.75), (4, 3, 1, 4, 1.0), (5, 0, 1, 1, 1.0)]
