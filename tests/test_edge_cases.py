"""Hand-written lines with known results for every raw, cleansed and aggregate step."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from logtide.operators import clean, counts, parse
from logtide.plans.layers import raw_rows

# Made-up log lines covering a duplicate key, trailing text, missing values,
# a three-digit hour, a line that does not parse and an authenticated user.
LINES = [
    '192.0.2.1 - - [05/Mar/2024:07:08:09 +0200] "GET /a-b/c.html?x=1&y=a+b%20c HTTP/1.1" 200 128 "-" "Agent/1"',
    '192.0.2.1 - - [05/Mar/2024:07:08:09 +0200] "GET /other HTTP/1.1" 200 999 "-" "Agent/1"',
    '192.0.2.1 - - [05/Mar/2024:07:08:09 +0200] "POST /f HTTP/1.1" 201 2048 "https://example.com/" "Agent/1" "-"',
    '192.0.2.2 - - [05/Mar/2024:07:59:59 +0200] "HEAD / HTTP/1.1" 304 - "-" "-"',
    '192.0.2.2 - - [05/Mar/2024:10:00:00 +0200] "PUT /u HTTP/1.1" 200 0 "-" "Agent/2 (a, b)"',
    '192.0.2.3 - - [05/Mar/2024:011:00:00 +0200] "GET /h HTTP/1.1" 200 1024 "-" "Agent/3"',
    "not a log line",
    '192.0.2.4 - alice [05/Mar/2024:07:00:00 +0200] "GET /p HTTP/1.1" 200 10 "-" "Agent/4"',
]


@pytest.fixture(scope="module")
def lines(spark):
    received = dt.datetime(2024, 3, 5, 12, 0, 0)
    rows = [(i + 1, "web-1/access.log", i + 1, v, received) for i, v in enumerate(LINES)]
    return spark.createDataFrame(
        rows, "line_id long, file_name string, line_no long, value string, received_at timestamp"
    )


@pytest.fixture(scope="module")
def cleansed(lines):
    return clean.cleansed_layer(raw_rows(lines))


def test_parse_fields(lines):
    parsed = {r.row_id: r for r in parse.parse_access_log(lines).collect()}
    first = parsed[1]
    assert (first.client_ip, first.datetime, first.method) == ("192.0.2.1", "05/Mar/2024:07:08:09 +0200", "GET")
    assert (first.request, first.status_code, first.size) == ("/a-b/c.html?x=1&y=a+b%20c", "200", "128")
    assert (first.referer, first.user_agent) == ("-", "Agent/1")
    assert parsed[3].user_agent == "Agent/1"
    assert parsed[5].user_agent == "Agent/2 (a, b)"
    for unparsed in (7, 8):
        assert all(parsed[unparsed][f] == "" for f in parsed[unparsed].__fields__[1:])


def test_cleansed_rows(cleansed):
    got = {r.row_id: tuple(r) for r in cleansed.collect()}
    t = dt.datetime(2024, 3, 5, 7, 8, 9)
    assert got == {
        1: (1, "192.0.2.1", t, "GET", "/ab/chtmlx1ya+b20c", 200, 0.13, "NA", "Agent/1", "N"),
        3: (3, "192.0.2.1", t, "POST", "/f", 201, 2.0, "https://example.com/", "Agent/1", "Y"),
        4: (4, "192.0.2.2", dt.datetime(2024, 3, 5, 7, 59, 59), "HEAD", "/", 304, None, "NA", "NA", "N"),
        5: (5, "192.0.2.2", dt.datetime(2024, 3, 5, 10, 0, 0), "PUT", "/u", 200, 0.0, "NA", "Agent/2 (a, b)", "N"),
        6: (6, "192.0.2.3", None, "GET", "/h", 200, 1.0, "NA", "Agent/3", "N"),
        7: (7, None, None, None, None, None, None, None, None, "Y"),
    }


def test_hourly_per_device(cleansed):
    got = sorted(
        (tuple(r) for r in counts.hourly_per_device(cleansed).collect()), key=lambda r: (str(r[0]), str(r[1]))
    )
    assert got == sorted(
        [
            ("2024-03-05 7", "192.0.2.1", 2, 1, 1, 0),
            ("2024-03-05 7", "192.0.2.2", 1, 0, 0, 1),
            ("2024-03-05 10", "192.0.2.2", 1, 0, 0, 0),
            (None, "192.0.2.3", 1, 1, 0, 0),
            (None, None, 1, 0, 0, 0),
        ],
        key=lambda r: (str(r[0]), str(r[1])),
    )


def test_hourly_across_devices(cleansed):
    got = {r.day_hour: tuple(r)[1:] for r in counts.hourly_across_devices(cleansed).collect()}
    # Two distinct clients in hour 7, but the client column counts rows.
    assert got == {"2024-03-05 7": (3, 3, 1, 1, 1), "2024-03-05 10": (1, 1, 0, 0, 0), None: (1, 2, 1, 0, 0)}


def test_scrub_keeps_slash_and_plus(spark):
    df = spark.createDataFrame([("/a-b/c.html?x=1&y=a+b%20c",), ("-",), ("",)], "request string")
    assert [r.request for r in clean.scrub_request(df).collect()] == ["/ab/chtmlx1ya+b20c", "", ""]


def test_bytes_to_kb_rounds_half_up(spark):
    df = spark.createDataFrame([("128",), ("1024",), ("0",), ("-",), ("",), ("12x",)], "size string")
    assert [r.size_in_kb for r in clean.bytes_to_kb(df).collect()] == [0.13, 1.0, 0.0, None, None, None]


def test_mark_missing_only_whole_dash(spark):
    df = spark.createDataFrame([("-",), (" -",), ("--",), ("a-b",), ("",), (None,)], "f string")
    assert [r.f for r in clean.mark_missing(df).collect()] == ["NA", " -", "--", "a-b", "", None]


def test_normalize_types(spark):
    df = spark.createDataFrame(
        [
            (1, " 200\t", "1.2E3"),
            (2, "2OO", "NaN"),
            (3, "-", "NA"),
            (4, "999", "-0.5"),
            (5, "", ""),
            (6, "1.0", "1.5d"),
            (7, "99999999999", "Infinity"),
        ],
        "row_id long, status_code string, size_in_kb string",
    )
    got = [(r.status_code, r.size_in_kb) for r in clean.normalize_fields(df).orderBy("row_id").collect()]
    assert got[0] == (200, 1200.0)
    assert got[1][0] is None and got[1][1] != got[1][1]
    assert got[2:] == [(None, None), (999, -0.5), (None, None), (None, None), (None, float("inf"))]


def test_log_time_rules(spark):
    texts = [
        "05/Mar/2024:07:08:09 +0200",
        "31/Feb/2024:00:00:00 +0000",
        "05/Mar/2024:011:00:00 +0000",
        "05/Mar/24:07:08:09 +0000",
        "2024-03-05 07:08:09",
        "NA",
        "05/Mar/2024:24:00:00",
        "10/Mar/2024:02:30:00 -0500",
    ]
    df = spark.createDataFrame([(t,) for t in texts], "datetime string")
    got = [r.datetime for r in clean.parse_log_time(df).collect()]
    assert got == [
        dt.datetime(2024, 3, 5, 7, 8, 9), None, None, None, None, None, None,
        dt.datetime(2024, 3, 10, 2, 30, 0),
    ]


def test_wall_clock_ignores_session_zone(spark):
    # 02:30 on 10 Mar 2024 does not exist in New York; the wall clock must stay.
    df = spark.createDataFrame([("10/Mar/2024:02:30:00 -0500",)], "datetime string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        shifted = clean.parse_log_time(df).select(F.col("datetime").cast("string")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert shifted == "2024-03-10 02:30:00"


def test_null_referer_is_flagged_present(spark):
    df = spark.createDataFrame([("NA",), (None,), ("na",), ("https://x",)], "referer string")
    assert [r.referer_present for r in clean.flag_referer(df).collect()] == ["N", "Y", "Y", "Y"]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_same_rows_with_ansi_on_and_off(spark, lines, ansi):
    before = spark.conf.get("spark.sql.ansi.enabled")
    try:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        rows = sorted(tuple(r) for r in counts.hourly_across_devices(
            clean.cleansed_layer(raw_rows(lines))
        ).fillna("NULL", ["day_hour"]).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    assert rows == sorted([("2024-03-05 7", 3, 3, 1, 1, 1), ("2024-03-05 10", 1, 1, 0, 0, 0), ("NULL", 1, 2, 1, 0, 0)])
