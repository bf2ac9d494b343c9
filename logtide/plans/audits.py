"""Field-level steps and quality reports over log lines and raw records.

Each function takes the session and the tables folder and returns the rows;
the quarantine reports also publish their rows as a catalog table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.functions import numbers, text, timefmt
from logtide.functions.numbers import DECIMAL_TEXT, FLOAT_TEXT, INTEGER_TEXT
from logtide.functions.parsing import FIELD_GROUPS, LOG_PATTERN
from logtide.functions.text import SCRUB_CHARS
from logtide.operators import behaviour, clean, parse, quality
from logtide.schemas import DEDUP_KEY
from logtide.sources.catalog import replace_table
from logtide.sources.tables import read_lines, read_table
from logtide.workspace import fresh_workspace


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_lines(spark, tables_dir)


def _parsed(spark: SparkSession, tables_dir: str, keep=()) -> DataFrame:
    return parse.parse_access_log(_lines(spark, tables_dir), keep=keep)


def _raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "raw_records")


def parse_access_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _parsed(spark, tables_dir)


def dedup_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse.dedup_requests(_parsed(spark, tables_dir, keep=["received_at"]))


def scrub_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.scrub_request(_parsed(spark, tables_dir)).select("row_id", "request")


def bytes_to_kb(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.bytes_to_kb(_parsed(spark, tables_dir)).select("row_id", "size_in_kb")


def mark_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.mark_missing(_parsed(spark, tables_dir))


def normalize_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.normalize_fields(_raw_records(spark, tables_dir))


def parse_log_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    logged = text.blank_to_null(F.col("datetime"))
    return _raw_records(spark, tables_dir).select(
        "row_id", logged.alias("log_text"), timefmt.parse_log_time(logged).alias("datetime")
    )


def flag_referer(spark: SparkSession, tables_dir: str) -> DataFrame:
    records = _raw_records(spark, tables_dir).select(
        "row_id", text.blank_to_null(F.col("referer")).alias("referer")
    )
    return clean.flag_referer(records)


def unparsed_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that do not fit the layout, as given, published to a quarantine table."""
    ws = fresh_workspace(spark, "unparsed_quarantine")
    bad = parse.unparsed_lines(_lines(spark, tables_dir)).select(
        "line_id", "file_name", "line_no", "value"
    )
    return replace_table(bad, ws.table("unparsed_log_lines"))


def bad_time_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bad_time_report(_parsed(spark, tables_dir))


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_groups(_parsed(spark, tables_dir, keep=["received_at"]))


def redelivered_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.redelivered_lines(_lines(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals(_parsed(spark, tables_dir, keep=["received_at"]))


def raw_record_type_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells that fail their type, published to a quarantine table."""
    ws = fresh_workspace(spark, "type_rejects")
    rejects = quality.raw_record_type_rejects(_raw_records(spark, tables_dir))
    return replace_table(rejects, ws.table("raw_record_rejects"))


def daily_arrival_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each day's traffic had arrived after how many days."""
    parsed = _parsed(spark, tables_dir, keep=["received_at"]).withColumn("arrived_at", F.col("received_at"))
    return behaviour.daily_arrival_completeness(parse.dedup_requests(parsed))


def layer_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines survive each step from text to the curated layer, in one pass.

    Each dedup survivor carries the number of lines it stands for, so the
    line counts and the layer counts come from the same aggregation.  Fields
    that are only counted as missing go through the dedup as flags.
    """
    parsed = _parsed(spark, tables_dir, keep=["received_at"]).select(
        "received_at",
        "row_id",
        *DEDUP_KEY,
        numbers.bytes_to_kb(F.col("size")).isNull().alias("no_size"),
        F.col("referer").isin("-", "NA").alias("no_referer"),
        F.col("user_agent").isin("-", "NA").alias("no_agent"),
    )
    survivors = parse.dedup_requests(parsed, group_size_col="_lines")
    wall = timefmt.parse_log_time(text.blank_to_null(F.col("datetime")))
    return survivors.agg(
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.sum(F.when(~parse.is_parsed(), F.col("_lines"))), F.lit(0))
        .cast("long")
        .alias("n_unparsed"),
        F.count(F.lit(1)).alias("n_after_dedup"),
        F.count_if(wall.isNull()).alias("n_null_time"),
        F.count_if("no_size").alias("n_null_size"),
        F.count_if("no_referer").alias("n_referer_na"),
        F.count_if("no_agent").alias("n_agent_na"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the queries above, over tables registered as views
# under their own names.  Placeholders in __CAPS__ are filled from the shared
# patterns, so both engines use the same layout rules.
# ---------------------------------------------------------------------------

def _fill(sql: str) -> str:
    return (
        sql.replace("__LOG_RE__", LOG_PATTERN)
        .replace("__INT_RE__", INTEGER_TEXT[1:-1])
        .replace("__FLOAT_RE__", FLOAT_TEXT[1:-1])
        .replace("__DEC_RE__", DECIMAL_TEXT[1:-1])
        .replace("__SCRUB_CLASS__", "[" + SCRUB_CHARS.replace("-", "") + "-]")
        .replace("__TIME_RE__", "[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}")
    )


def strip_sql(col: str) -> str:
    """DuckDB text of a cell stripped of characters <= U+0020, empty as NULL."""
    return f"nullif(regexp_replace({col}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), '')"


def wall_clock_sql(col: str) -> str:
    """DuckDB wall-clock time of a stripped logged time text, NULL unless valid."""
    prefix = f"split_part({col}, ' ', 1)"
    return (
        f"CASE WHEN regexp_full_match({prefix}, '__TIME_RE__') "
        f"THEN try_strptime({prefix}, '%d/%b/%Y:%H:%M:%S') END"
    )


PARSED_LINES_SQL = _fill(
    "SELECT line_id AS row_id, received_at, file_name, line_no, value, "
    + ", ".join(
        f"regexp_extract(value, '__LOG_RE__', {g}) AS {name}" for name, g in FIELD_GROUPS.items()
    )
    + " FROM access_lines"
)

PARSE_ACCESS_LOG_SQL = (
    "SELECT row_id, client_ip, datetime, method, request, status_code, size, referer, user_agent "
    f"FROM ({PARSED_LINES_SQL})"
)

DEDUP_REQUESTS_SQL = (
    "SELECT row_id, client_ip, datetime, method, request, status_code, size, referer, user_agent "
    "FROM (SELECT *, row_number() OVER (PARTITION BY client_ip, datetime, method "
    f"ORDER BY received_at, row_id) AS rn FROM ({PARSED_LINES_SQL})) WHERE rn = 1"
)

SCRUB_REQUEST_SQL = _fill(
    "SELECT row_id, regexp_replace(request, '__SCRUB_CLASS__', '', 'g') AS request "
    f"FROM ({PARSED_LINES_SQL})"
)

_KB_SQL = _fill(
    "CASE WHEN regexp_full_match(size, '__DEC_RE__') THEN round(CAST(size AS DOUBLE) / 1024, 2) END"
)

BYTES_TO_KB_SQL = f"SELECT row_id, {_KB_SQL} AS size_in_kb FROM ({PARSED_LINES_SQL})"

MARK_MISSING_SQL = "SELECT row_id, " + ", ".join(
    f"CASE WHEN {c} = '-' THEN 'NA' ELSE {c} END AS {c}" for c in FIELD_GROUPS
) + f" FROM ({PARSED_LINES_SQL})"

# The raw layer: first line per key, scrubbed target, size in KB, then 'NA' markers.
RAW_LAYER_SQL = _fill(
    "SELECT row_id, "
    "CASE WHEN client_ip = '-' THEN 'NA' ELSE client_ip END AS client_ip, "
    "CASE WHEN datetime = '-' THEN 'NA' ELSE datetime END AS datetime, "
    "CASE WHEN method = '-' THEN 'NA' ELSE method END AS method, "
    "CASE WHEN request = '-' THEN 'NA' ELSE request END AS request, "
    "CASE WHEN status_code = '-' THEN 'NA' ELSE status_code END AS status_code, "
    "size_in_kb, "
    "CASE WHEN referer = '-' THEN 'NA' ELSE referer END AS referer, "
    "CASE WHEN user_agent = '-' THEN 'NA' ELSE user_agent END AS user_agent "
    "FROM (SELECT row_id, client_ip, datetime, method, "
    "regexp_replace(request, '__SCRUB_CLASS__', '', 'g') AS request, status_code, "
    f"{_KB_SQL} AS size_in_kb, referer, user_agent FROM ({DEDUP_REQUESTS_SQL}))"
)


def cleansed_sql(source: str, size_is_text: bool = True) -> str:
    """DuckDB cleansed conversion of raw-layer rows in ``source`` (a table or subquery)."""
    size = strip_sql("size_in_kb") if size_is_text else "size_in_kb"
    size_expr = (
        f"CASE WHEN regexp_full_match({size}, '__FLOAT_RE__') THEN TRY_CAST({size} AS DOUBLE) END"
        if size_is_text
        else "CAST(size_in_kb AS DOUBLE)"
    )
    status = strip_sql("status_code")
    return _fill(
        f"SELECT row_id, {strip_sql('client_ip')} AS client_ip, "
        f"{wall_clock_sql(strip_sql('datetime'))} AS datetime, "
        f"{strip_sql('method')} AS method, {strip_sql('request')} AS request, "
        f"CASE WHEN regexp_full_match({status}, '__INT_RE__') THEN TRY_CAST({status} AS INTEGER) END "
        f"AS status_code, {size_expr} AS size_in_kb, "
        f"{strip_sql('referer')} AS referer, {strip_sql('user_agent')} AS user_agent, "
        f"CASE WHEN {strip_sql('referer')} = 'NA' THEN 'N' ELSE 'Y' END AS referer_present "
        f"FROM {source}"
    )


NORMALIZE_FIELDS_SQL = _fill(
    f"SELECT row_id, {strip_sql('client_ip')} AS client_ip, {strip_sql('datetime')} AS datetime, "
    f"{strip_sql('method')} AS method, {strip_sql('request')} AS request, "
    f"CASE WHEN regexp_full_match({strip_sql('status_code')}, '__INT_RE__') "
    f"THEN TRY_CAST({strip_sql('status_code')} AS INTEGER) END AS status_code, "
    f"CASE WHEN regexp_full_match({strip_sql('size_in_kb')}, '__FLOAT_RE__') "
    f"THEN TRY_CAST({strip_sql('size_in_kb')} AS DOUBLE) END AS size_in_kb, "
    f"{strip_sql('referer')} AS referer, {strip_sql('user_agent')} AS user_agent FROM raw_records"
)

PARSE_LOG_TIME_SQL = _fill(
    f"SELECT row_id, {strip_sql('datetime')} AS log_text, "
    f"{wall_clock_sql(strip_sql('datetime'))} AS datetime FROM raw_records"
)

FLAG_REFERER_SQL = (
    f"SELECT row_id, {strip_sql('referer')} AS referer, "
    f"CASE WHEN {strip_sql('referer')} = 'NA' THEN 'N' ELSE 'Y' END AS referer_present "
    "FROM raw_records"
)

UNPARSED_LINE_QUARANTINE_SQL = _fill(
    "SELECT line_id, file_name, line_no, value FROM access_lines "
    "WHERE NOT coalesce(regexp_matches(value, '__LOG_RE__'), false)"
)

BAD_TIME_REPORT_SQL = _fill(
    "SELECT row_id AS line_id, client_ip, datetime "
    f"FROM ({PARSED_LINES_SQL}) WHERE client_ip <> '' "
    f"AND ({wall_clock_sql(strip_sql('datetime'))}) IS NULL"
)

DUPLICATE_GROUPS_SQL = (
    "SELECT client_ip, datetime, method, count(*) AS n_lines, "
    "count(DISTINCT request) AS n_targets, "
    "arg_min(row_id, (received_at, row_id)) AS kept_line_id "
    f"FROM ({PARSED_LINES_SQL}) WHERE client_ip <> '' "
    "GROUP BY client_ip, datetime, method HAVING count(*) >= 2"
)

REDELIVERED_LINES_SQL = (
    "SELECT file_name, line_no, count(*) AS n_copies, "
    "arg_min(line_id, (received_at, line_id)) AS first_line_id, "
    "count(DISTINCT value) = 1 AS same_text "
    "FROM access_lines GROUP BY file_name, line_no HAVING count(*) >= 2"
)

LATE_ARRIVAL_REPORT_SQL = _fill(
    "SELECT line_id, client_ip, log_time_utc, received_at, lag_seconds FROM ("
    "SELECT row_id AS line_id, client_ip, received_at, t AS log_time_utc, "
    "(epoch_us(received_at) - epoch_us(t)) / 1000000.0 AS lag_seconds FROM ("
    "SELECT *, CASE WHEN regexp_full_match(" + strip_sql("datetime") + ", "
    "'__TIME_RE__ [+-][0-9]{4}') THEN try_strptime(" + strip_sql("datetime") + ", "
    f"'%d/%b/%Y:%H:%M:%S %z') END AS t FROM ({PARSED_LINES_SQL}))) WHERE lag_seconds > 3600"
)

RAW_RECORD_TYPE_REJECTS_SQL = _fill(
    "SELECT row_id, column_name, bad_value FROM ("
    f"SELECT row_id, 'status_code' AS column_name, {strip_sql('status_code')} AS bad_value, "
    f"CASE WHEN regexp_full_match({strip_sql('status_code')}, '__INT_RE__') "
    f"THEN TRY_CAST({strip_sql('status_code')} AS INTEGER) END AS converted FROM raw_records "
    "UNION ALL "
    f"SELECT row_id, 'size_in_kb', {strip_sql('size_in_kb')}, "
    f"CASE WHEN regexp_full_match({strip_sql('size_in_kb')}, '__FLOAT_RE__') "
    f"THEN TRY_CAST({strip_sql('size_in_kb')} AS DOUBLE) END FROM raw_records "
    "UNION ALL "
    f"SELECT row_id, 'datetime', {strip_sql('datetime')}, "
    f"CAST({wall_clock_sql(strip_sql('datetime'))} AS VARCHAR) FROM raw_records"
    ") WHERE bad_value IS NOT NULL AND bad_value <> 'NA' AND converted IS NULL"
)

LAYER_FUNNEL_COUNTS_SQL = (
    "SELECT (SELECT count(*) FROM access_lines) AS n_lines, "
    f"(SELECT count(*) FROM ({PARSED_LINES_SQL}) WHERE client_ip = '') AS n_unparsed, "
    "count(*) AS n_after_dedup, "
    f"count(*) FILTER (WHERE ({wall_clock_sql(strip_sql('datetime'))}) IS NULL) AS n_null_time, "
    "count(*) FILTER (WHERE size_in_kb IS NULL) AS n_null_size, "
    "count(*) FILTER (WHERE referer = 'NA') AS n_referer_na, "
    "count(*) FILTER (WHERE user_agent = 'NA') AS n_agent_na "
    f"FROM ({RAW_LAYER_SQL})"
)
LAYER_FUNNEL_COUNTS_SQL = _fill(LAYER_FUNNEL_COUNTS_SQL)
