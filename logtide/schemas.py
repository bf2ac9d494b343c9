"""Declared schemas of every layer, so that no layer's types depend on the data."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight text fields an access-log line is split into, in layer order.
PARSED_FIELDS = (
    "client_ip",
    "datetime",
    "method",
    "request",
    "status_code",
    "size",
    "referer",
    "user_agent",
)

# The key that decides which requests are duplicates of each other.
DEDUP_KEY = ("client_ip", "datetime", "method")

LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

PARSED = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in PARSED_FIELDS]
)

RAW = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("method", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("status_code", T.StringType()),
        T.StructField("size_in_kb", T.DoubleType()),
        T.StructField("referer", T.StringType()),
        T.StructField("user_agent", T.StringType()),
    ]
)

# The raw layer as the next job receives it: every field, the size too, as text.
RAW_TEXT = T.StructType(
    [T.StructField("row_id", T.LongType())]
    + [
        T.StructField(name, T.StringType())
        for name in (
            "client_ip",
            "datetime",
            "method",
            "request",
            "status_code",
            "size_in_kb",
            "referer",
            "user_agent",
        )
    ]
)

CLEANSED = T.StructType(
    [
        T.StructField("row_id", T.LongType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("datetime", T.TimestampNTZType()),
        T.StructField("method", T.StringType()),
        T.StructField("request", T.StringType()),
        T.StructField("status_code", T.IntegerType()),
        T.StructField("size_in_kb", T.DoubleType()),
        T.StructField("referer", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("referer_present", T.StringType()),
    ]
)

CURATED = T.StructType([f for f in CLEANSED.fields if f.name != "referer"])

CURATED_COLUMNS = tuple(f.name for f in CURATED.fields)

PER_DEVICE = T.StructType(
    [
        T.StructField("day_hour", T.StringType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("count_of_records", T.LongType()),
        T.StructField("no_get", T.LongType()),
        T.StructField("no_post", T.LongType()),
        T.StructField("no_head", T.LongType()),
    ]
)

ACROSS_DEVICES = T.StructType(
    [
        T.StructField("day_hour", T.StringType()),
        T.StructField("no_of_clients", T.LongType()),
        T.StructField("count_of_records", T.LongType()),
        T.StructField("no_get", T.LongType()),
        T.StructField("no_post", T.LongType()),
        T.StructField("no_head", T.LongType()),
    ]
)

AMPLIFIED = T.StructType(
    [T.StructField("copy", T.IntegerType())] + list(PARSED.fields)
)

# Column names of earlier published exports, for consumers that still expect them.
LEGACY_NAMES = {
    "client_ip": "client/ip",
    "size_in_kb": "size_in_KB",
    "referer_present": "referer_present(Y/N)",
}
