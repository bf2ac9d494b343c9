"""Reports over the cleansed layer, each a function of (session, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.operators import behaviour, buckets, counts, profiles, quality, rankings, timeline
from logtide.sources.tables import read_table


def _cleansed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "cleansed_records")


def hourly_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.hourly_per_device(_cleansed(spark, tables_dir))


def hourly_across_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.hourly_across_devices(_cleansed(spark, tables_dir))


def daily_across_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.daily_across_devices(_cleansed(spark, tables_dir))


def daily_per_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.daily_per_device(_cleansed(spark, tables_dir))


def hourly_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.hourly_status_counts(_cleansed(spark, tables_dir))


def hourly_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.hourly_bytes(_cleansed(spark, tables_dir))


def referer_presence_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.referer_presence_by_hour(_cleansed(spark, tables_dir))


def distinct_clients_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.distinct_clients_per_hour(_cleansed(spark, tables_dir))


def approx_distinct_clients_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.approx_distinct_clients_per_hour(_cleansed(spark, tables_dir))


def size_percentiles_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.size_percentiles_per_hour(_cleansed(spark, tables_dir))


def error_rate_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.error_rate_per_hour(_cleansed(spark, tables_dir))


def method_mix_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.method_mix_per_client(_cleansed(spark, tables_dir))


def agent_request_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.agent_request_counts(_cleansed(spark, tables_dir))


def daily_bytes_per_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.daily_bytes_per_client(_cleansed(spark, tables_dir))


def top_clients_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_clients_per_day(_cleansed(spark, tables_dir))


def top_requests_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_requests_per_day(_cleansed(spark, tables_dir))


def busiest_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.busiest_hours(_cleansed(spark, tables_dir))


def client_hour_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.client_hour_share(_cleansed(spark, tables_dir))


def heavy_hitter_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.heavy_hitter_clients(_cleansed(spark, tables_dir))


def hourly_grid_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.hourly_grid_filled(_cleansed(spark, tables_dir))


def traffic_anomaly_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.traffic_anomaly_hours(timeline.hourly_grid_filled(_cleansed(spark, tables_dir)))


def client_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return timeline.client_sessions(_cleansed(spark, tables_dir))


def client_retention_by_first_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.client_retention_by_first_day(_cleansed(spark, tables_dir))


def client_peak_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.client_peak_minute(_cleansed(spark, tables_dir))


def peak_concurrent_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return behaviour.peak_concurrent_visits(client_sessions(spark, tables_dir))


def method_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buckets.method_markers(_cleansed(spark, tables_dir)).select(
        "row_id", "method", "no_get", "no_post", "no_head"
    )


def hour_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return buckets.hour_bucket(_cleansed(spark, tables_dir)).select("row_id", "day", "hour", "day_hour")


def profile_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_derived_nulls(_cleansed(spark, tables_dir))


def profile_null_nan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.profile_null_nan(read_table(spark, tables_dir, "raw_records"))


def aggregate_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.aggregate_reconciliation(_cleansed(spark, tables_dir))


def top_referer_hosts_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_referer_hosts_per_day(_cleansed(spark, tables_dir))


def bot_share_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.bot_share_per_hour(_cleansed(spark, tables_dir))


def status_classes_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.status_classes_per_day(_cleansed(spark, tables_dir))


def top_error_targets_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rankings.top_error_targets_per_day(_cleansed(spark, tables_dir))


def client_activity_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return counts.client_activity_span(_cleansed(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports above, over the cleansed table as a
# view.  Approximate reports (distinct estimate, percentiles) have none.
# ---------------------------------------------------------------------------

_DAY_HOUR = "CAST(CAST(datetime AS DATE) AS VARCHAR) || ' ' || CAST(hour(datetime) AS VARCHAR)"

_METHOD_COUNTS = (
    "count(*) AS count_of_records, "
    "count(*) FILTER (WHERE method = 'GET') AS no_get, "
    "count(*) FILTER (WHERE method = 'POST') AS no_post, "
    "count(*) FILTER (WHERE method = 'HEAD') AS no_head"
)


def hourly_per_device_sql(source: str) -> str:
    """Per (day_hour, client_ip) counts of the cleansed rows in ``source``."""
    return (
        f"SELECT {_DAY_HOUR} AS day_hour, client_ip, {_METHOD_COUNTS} "
        f"FROM {source} GROUP BY ALL"
    )


def hourly_across_devices_sql(source: str) -> str:
    """Per day_hour counts, with the non-distinct client count, of the rows in ``source``."""
    return (
        f"SELECT {_DAY_HOUR} AS day_hour, count(client_ip) AS no_of_clients, {_METHOD_COUNTS} "
        f"FROM {source} GROUP BY ALL"
    )


HOURLY_PER_DEVICE_SQL = hourly_per_device_sql("cleansed_records")

HOURLY_ACROSS_DEVICES_SQL = hourly_across_devices_sql("cleansed_records")

DAILY_ACROSS_DEVICES_SQL = (
    "SELECT CAST(datetime AS DATE) AS day, count(client_ip) AS no_of_clients, "
    f"{_METHOD_COUNTS} FROM cleansed_records GROUP BY ALL"
)

DAILY_PER_DEVICE_SQL = (
    f"SELECT CAST(datetime AS DATE) AS day, client_ip, {_METHOD_COUNTS} "
    "FROM cleansed_records GROUP BY ALL"
)

HOURLY_STATUS_COUNTS_SQL = (
    f"SELECT {_DAY_HOUR} AS day_hour, status_code, count(*) AS count_of_records "
    "FROM cleansed_records GROUP BY ALL"
)

HOURLY_BYTES_SQL = (
    f"SELECT {_DAY_HOUR} AS day_hour, "
    "sum(size_in_kb) FILTER (WHERE NOT isnan(size_in_kb)) AS total_kb, "
    "count(size_in_kb) FILTER (WHERE NOT isnan(size_in_kb)) AS sized_records, "
    "count(*) AS count_of_records FROM cleansed_records GROUP BY ALL"
)

REFERER_PRESENCE_BY_HOUR_SQL = (
    f"SELECT {_DAY_HOUR} AS day_hour, "
    "count(*) FILTER (WHERE referer_present = 'Y') AS referer_y, "
    "count(*) FILTER (WHERE referer_present = 'N') AS referer_n, "
    "count(*) AS count_of_records FROM cleansed_records GROUP BY ALL"
)

DISTINCT_CLIENTS_PER_HOUR_SQL = (
    f"SELECT {_DAY_HOUR} AS day_hour, count(DISTINCT client_ip) AS n_clients, "
    "count(*) AS count_of_records FROM cleansed_records GROUP BY ALL"
)

ERROR_RATE_PER_HOUR_SQL = (
    "SELECT day_hour, count_of_records, n_4xx, n_5xx, "
    "CAST(n_4xx + n_5xx AS DOUBLE) / count_of_records AS error_share FROM ("
    f"SELECT {_DAY_HOUR} AS day_hour, count(*) AS count_of_records, "
    "count(*) FILTER (WHERE status_code BETWEEN 400 AND 499) AS n_4xx, "
    "count(*) FILTER (WHERE status_code BETWEEN 500 AND 599) AS n_5xx "
    "FROM cleansed_records GROUP BY ALL)"
)

METHOD_MIX_PER_CLIENT_SQL = (
    "SELECT *, count_of_records - no_get - no_post - no_head AS no_other FROM ("
    f"SELECT client_ip, {_METHOD_COUNTS} FROM cleansed_records GROUP BY ALL)"
)

AGENT_REQUEST_COUNTS_SQL = (
    "SELECT user_agent, count(*) AS n_requests, count(DISTINCT client_ip) AS n_clients "
    "FROM cleansed_records GROUP BY ALL"
)

DAILY_BYTES_PER_CLIENT_SQL = (
    "SELECT CAST(datetime AS DATE) AS day, client_ip, count(*) AS count_of_records, "
    "sum(size_in_kb) FILTER (WHERE NOT isnan(size_in_kb)) AS total_kb, "
    "max(size_in_kb) FILTER (WHERE NOT isnan(size_in_kb)) AS max_kb "
    "FROM cleansed_records WHERE datetime IS NOT NULL AND client_ip IS NOT NULL GROUP BY ALL"
)

TOP_CLIENTS_PER_DAY_SQL = (
    "SELECT day, CAST(rank AS INTEGER) AS rank, client_ip, n_requests FROM ("
    "SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, client_ip) AS rank "
    "FROM (SELECT CAST(datetime AS DATE) AS day, client_ip, count(*) AS n_requests "
    "FROM cleansed_records WHERE datetime IS NOT NULL AND client_ip IS NOT NULL GROUP BY ALL)) "
    "WHERE rank <= 10"
)

TOP_REQUESTS_PER_DAY_SQL = (
    "SELECT day, CAST(rank AS INTEGER) AS rank, request, n_requests, n_clients FROM ("
    "SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, request) AS rank "
    "FROM (SELECT CAST(datetime AS DATE) AS day, request, count(*) AS n_requests, "
    "count(DISTINCT client_ip) AS n_clients FROM cleansed_records "
    "WHERE datetime IS NOT NULL AND request IS NOT NULL GROUP BY ALL)) WHERE rank <= 10"
)

BUSIEST_HOURS_SQL = (
    "SELECT CAST(row_number() OVER (ORDER BY count_of_records DESC, day, hour) AS INTEGER) AS rank, "
    "day, hour, CAST(day AS VARCHAR) || ' ' || CAST(hour AS VARCHAR) AS day_hour, count_of_records "
    "FROM (SELECT CAST(datetime AS DATE) AS day, CAST(hour(datetime) AS INTEGER) AS hour, "
    "count(*) AS count_of_records FROM cleansed_records WHERE datetime IS NOT NULL GROUP BY ALL) "
    "ORDER BY count_of_records DESC, day, hour LIMIT 10"
)

_GRID_SQL = (
    "SELECT CAST(slot AS DATE) AS day, CAST(hour(slot) AS INTEGER) AS hour, "
    "CAST(CAST(slot AS DATE) AS VARCHAR) || ' ' || CAST(hour(slot) AS VARCHAR) AS day_hour, "
    "coalesce(c.count_of_records, 0) AS count_of_records, coalesce(c.no_get, 0) AS no_get, "
    "coalesce(c.no_post, 0) AS no_post, coalesce(c.no_head, 0) AS no_head "
    "FROM (SELECT unnest(generate_series(min(s), max(s), INTERVAL 1 HOUR)) AS slot "
    "FROM (SELECT date_trunc('hour', datetime) AS s FROM cleansed_records WHERE datetime IS NOT NULL)) g "
    "LEFT JOIN (SELECT date_trunc('hour', datetime) AS s, " + _METHOD_COUNTS + " "
    "FROM cleansed_records WHERE datetime IS NOT NULL GROUP BY ALL) c ON g.slot = c.s"
)

HOURLY_GRID_FILLED_SQL = _GRID_SQL

TRAFFIC_ANOMALY_HOURS_SQL = (
    "SELECT day, hour, count_of_records, mean_count, "
    "(count_of_records - mean_count) / std_count AS z FROM ("
    "SELECT g.*, avg(count_of_records) OVER (PARTITION BY hour) AS mean_count, "
    f"stddev_pop(count_of_records) OVER (PARTITION BY hour) AS std_count FROM ({_GRID_SQL}) g) "
    "WHERE std_count > 0 AND abs(count_of_records - mean_count) > 3 * std_count"
)

CLIENT_HOUR_SHARE_SQL = (
    "SELECT day_hour, client_ip, n_requests, n_requests / hour_total AS share FROM ("
    "SELECT day_hour, client_ip, n_requests, sum(n_requests) OVER (PARTITION BY day_hour) AS hour_total "
    f"FROM (SELECT {_DAY_HOUR} AS day_hour, client_ip, count(*) AS n_requests "
    "FROM cleansed_records WHERE datetime IS NOT NULL GROUP BY ALL)) WHERE client_ip IS NOT NULL"
)

HEAVY_HITTER_CLIENTS_SQL = (
    "SELECT client_ip, n_requests, n_requests / (SELECT count(*) FROM cleansed_records) AS share "
    "FROM (SELECT client_ip, count(*) AS n_requests FROM cleansed_records "
    "WHERE client_ip IS NOT NULL GROUP BY ALL) "
    "WHERE n_requests / (SELECT count(*) FROM cleansed_records) >= 0.01"
)

CLIENT_SESSIONS_SQL = (
    "SELECT client_ip, min(datetime) AS session_start, max(datetime) AS session_end, "
    "count(*) AS n_requests, "
    "CAST(epoch(max(datetime)) - epoch(min(datetime)) AS BIGINT) AS duration_seconds FROM ("
    "SELECT *, sum(starts) OVER (PARTITION BY client_ip ORDER BY datetime "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_no FROM ("
    "SELECT client_ip, datetime, CASE WHEN lag(datetime) OVER w IS NULL "
    "OR epoch(datetime) - epoch(lag(datetime) OVER w) > 1800 THEN 1 ELSE 0 END AS starts "
    "FROM cleansed_records WHERE client_ip IS NOT NULL AND datetime IS NOT NULL "
    "WINDOW w AS (PARTITION BY client_ip ORDER BY datetime))) GROUP BY client_ip, session_no"
)

METHOD_MARKERS_SQL = (
    "SELECT row_id, method, CASE WHEN method = 'GET' THEN 'GET' END AS no_get, "
    "CASE WHEN method = 'POST' THEN 'POST' END AS no_post, "
    "CASE WHEN method = 'HEAD' THEN 'HEAD' END AS no_head FROM cleansed_records"
)

HOUR_BUCKET_SQL = (
    "SELECT row_id, CAST(datetime AS DATE) AS day, CAST(hour(datetime) AS INTEGER) AS hour, "
    f"{_DAY_HOUR} AS day_hour FROM cleansed_records"
)

_PROFILED = (
    "row_id", "client_ip", "datetime", "method", "request", "status_code", "size_in_kb",
    "referer", "user_agent", "referer_present", "no_get", "no_post", "no_head", "day", "hour",
    "day_hour",
)

PROFILE_NULL_SQL = (
    "SELECT "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS {c}" for c in _PROFILED)
    + " FROM (SELECT c.*, CASE WHEN method = 'GET' THEN 'GET' END AS no_get, "
    "CASE WHEN method = 'POST' THEN 'POST' END AS no_post, "
    "CASE WHEN method = 'HEAD' THEN 'HEAD' END AS no_head, CAST(datetime AS DATE) AS day, "
    f"hour(datetime) AS hour, {_DAY_HOUR} AS day_hour FROM cleansed_records c)"
)

_TIMED = "(SELECT client_ip, datetime FROM cleansed_records WHERE client_ip IS NOT NULL AND datetime IS NOT NULL)"

CLIENT_RETENTION_BY_FIRST_DAY_SQL = (
    "WITH f AS (SELECT client_ip, CAST(min(datetime) AS DATE) AS first_day FROM "
    f"{_TIMED} GROUP BY 1), c AS (SELECT first_day, CAST(CAST(datetime AS DATE) - first_day AS INTEGER) AS days_later, "
    f"count(DISTINCT client_ip) AS n_clients FROM {_TIMED} JOIN f USING (client_ip) GROUP BY 1, 2) "
    "SELECT *, n_clients / (SELECT count(*) FROM f WHERE f.first_day = c.first_day) AS share FROM c"
)

CLIENT_PEAK_MINUTE_SQL = (
    "SELECT client_ip, max(n) AS peak_requests, arg_min(datetime, (-n, datetime)) AS peak_start FROM ("
    "SELECT client_ip, datetime, count(*) OVER (PARTITION BY client_ip ORDER BY datetime "
    f"RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS n FROM {_TIMED}) GROUP BY 1"
)

_RAW_TEXT_COLUMNS = (
    "client_ip", "datetime", "method", "request", "status_code", "size_in_kb", "referer",
    "user_agent",
)

PROFILE_NULL_NAN_SQL = (
    "SELECT count(*) FILTER (WHERE row_id IS NULL) AS row_id, "
    + ", ".join(
        f"count(*) FILTER (WHERE {c} IS NULL OR lower(regexp_replace({c}, "
        f"'^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) = 'nan') AS {c}"
        for c in _RAW_TEXT_COLUMNS
    )
    + " FROM raw_records"
)

AGGREGATE_RECONCILIATION_SQL = (
    "SELECT a.day_hour, coalesce(p.per_device_records, 0) AS per_device_records, "
    "a.count_of_records AS across_records, coalesce(p.per_device_methods, 0) AS per_device_methods, "
    "a.no_get + a.no_post + a.no_head AS across_methods, "
    "coalesce(p.per_device_records, 0) = a.count_of_records "
    "AND coalesce(p.per_device_methods, 0) = a.no_get + a.no_post + a.no_head AS matches "
    f"FROM ({HOURLY_ACROSS_DEVICES_SQL}) a LEFT JOIN ("
    "SELECT day_hour, sum(count_of_records) AS per_device_records, "
    "sum(no_get + no_post + no_head) AS per_device_methods "
    f"FROM ({HOURLY_PER_DEVICE_SQL}) GROUP BY ALL) p ON a.day_hour IS NOT DISTINCT FROM p.day_hour"
)

TOP_REFERER_HOSTS_PER_DAY_SQL = (
    "SELECT day, CAST(rank AS INTEGER) AS rank, referer_host, n_requests, n_clients FROM ("
    "SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, referer_host) AS rank "
    "FROM (SELECT day, referer_host, count(*) AS n_requests, count(DISTINCT client_ip) AS n_clients "
    "FROM (SELECT CAST(datetime AS DATE) AS day, client_ip, nullif(lower(regexp_extract(referer, "
    "'^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?(\\[[^\\]/?#]*\\]|[^/?#:]+)', 1)), '') AS referer_host "
    "FROM cleansed_records WHERE datetime IS NOT NULL) WHERE referer_host IS NOT NULL GROUP BY ALL)) "
    "WHERE rank <= 10"
)

BOT_SHARE_PER_HOUR_SQL = (
    "SELECT day_hour, count_of_records, n_automated, n_automated / count_of_records AS automated_share "
    f"FROM (SELECT {_DAY_HOUR} AS day_hour, count(*) AS count_of_records, "
    "count(*) FILTER (WHERE regexp_matches(replace(lower(user_agent), 'cubot', ''), "
    "'bot|crawl|spider|fetch|wget|curl|python\\-|indexer')) AS n_automated "
    "FROM cleansed_records GROUP BY ALL)"
)

STATUS_CLASSES_PER_DAY_SQL = (
    "SELECT CAST(datetime AS DATE) AS day, CASE WHEN status_code BETWEEN 200 AND 599 "
    "THEN CAST(status_code // 100 AS VARCHAR) || 'xx' WHEN status_code IS NOT NULL THEN 'other' END "
    "AS status_class, count(*) AS count_of_records FROM cleansed_records GROUP BY ALL"
)

TOP_ERROR_TARGETS_PER_DAY_SQL = (
    "SELECT day, CAST(rank AS INTEGER) AS rank, request, n_requests, n_clients FROM ("
    "SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_requests DESC, request) AS rank "
    "FROM (SELECT CAST(datetime AS DATE) AS day, request, count(*) AS n_requests, "
    "count(DISTINCT client_ip) AS n_clients FROM cleansed_records "
    "WHERE datetime IS NOT NULL AND request IS NOT NULL AND status_code BETWEEN 400 AND 599 "
    "GROUP BY ALL)) WHERE rank <= 10"
)

CLIENT_ACTIVITY_SPAN_SQL = (
    "SELECT client_ip, min(datetime) AS first_seen, max(datetime) AS last_seen, "
    "count(*) AS n_requests, count(DISTINCT CAST(datetime AS DATE)) AS active_days "
    "FROM cleansed_records WHERE client_ip IS NOT NULL AND datetime IS NOT NULL GROUP BY ALL"
)
