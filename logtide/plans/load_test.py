"""Load-test jobs: inflate the sample log and run the layers on the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logtide.functions.parsing import FIELD_GROUPS, LOG_PATTERN
from logtide.operators import amplify
from logtide.operators.clean import cleansed_layer
from logtide.operators.counts import hourly_across_devices
from logtide.operators.parse import parse_access_log
from logtide.plans.layers import raw_rows
from logtide.sources.catalog import replace_table
from logtide.sources.tables import read_table
from logtide.sources.text_log import read_text_log, write_text_log
from logtide.workspace import fresh_workspace

COPIES = 3
SEED = 42

# Survivor order for lines read back from text files: file, then position.
FILE_ORDER = ("file_path", "block_start", "row_id")


def _seed_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample log parsed, with row_id = its line number."""
    return parse_access_log(read_table(spark, tables_dir, "seed_lines"), id_col="line_no")


def amplify_replicate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amplify.replicate(_seed_rows(spark, tables_dir), COPIES)


def amplify_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amplify.amplify_method(_seed_rows(spark, tables_dir), COPIES, SEED)


def amplify_client(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amplify.amplify_client(_seed_rows(spark, tables_dir), COPIES, SEED)


def amplify_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return amplify.amplify_day(_seed_rows(spark, tables_dir), COPIES, SEED)


def run_amplify_log(
    seed_lines: DataFrame, log_folder: str, table: str, copies: int = COPIES, seed: int = SEED,
    replace: bool = True,
) -> DataFrame:
    """Amplify ``seed_lines`` (line_no, value), store the rows in ``table``, append them as text.

    Returns the stored rows.  The text log gets one line per row, rendered
    with protocol HTTP/1.1; unparsed sample lines are written as they were.
    """
    parsed = parse_access_log(seed_lines, id_col="line_no")
    stored = replace_table(amplify.amplify(parsed, copies, seed), table, replace)
    originals = seed_lines.select(seed_lines["line_no"].alias("row_id"), "value")
    write_text_log(amplify.render_lines(stored, originals).select("value"), log_folder)
    return stored


def amplify_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The amplified sample log: rows stored as a table and appended to a text log folder."""
    ws = fresh_workspace(spark, "amplify_log")
    return run_amplify_log(
        read_table(spark, tables_dir, "seed_lines"), ws.path("amplified_log"), ws.table("amplified_log")
    )


def amplified_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load test: amplify the sample log to text, read it back, run the layers, count per hour."""
    ws = fresh_workspace(spark, "amplified_hourly")
    folder = ws.path("amplified_log")
    run_amplify_log(read_table(spark, tables_dir, "seed_lines"), folder, ws.table("amplified_log"))
    raw = replace_table(
        raw_rows(read_text_log(spark, folder), id_col="row_id", order_by=FILE_ORDER),
        ws.table("raw_log_details"),
    )
    return hourly_across_devices(cleansed_layer(raw))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the amplifier, over the sample log as a view.
# Draws are the first 32 bits of the MD5 of 'seed:copy:row:rule', as in
# ``uniform_draw``.
# ---------------------------------------------------------------------------

_SEED_PARSED = (
    "SELECT line_no AS row_id, "
    + ", ".join(
        f"regexp_extract(value, '{LOG_PATTERN}', {g}) AS {name}" for name, g in FIELD_GROUPS.items()
    )
    + " FROM seed_lines"
)

_REPLICATED = (
    f"SELECT CAST(c.copy AS INTEGER) AS copy, p.* FROM ({_SEED_PARSED}) p, "
    f"(SELECT unnest(range(0, {COPIES})) AS copy) c"
)


def _draw_sql(rule: str, k: int) -> str:
    key = f"concat_ws(':', {SEED}, copy, row_id, '{rule}')"
    return f"(CAST(('0x' || substr(md5({key}), 1, 8)) AS BIGINT) % {k})"


_TIMED = "regexp_full_match(split_part(datetime, ' ', 1), '[0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}')"
_IPV4 = "regexp_full_match(client_ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')"
_METHOD_RULE = "(row_id <= 300 AND row_id % 9 = 0)"
_CLIENT_RULE = "(row_id <= 300 AND row_id % 10 = 0)"
_DAY_RULE = "(row_id <= 300 AND row_id % 11 = 0)"


def _hour_sql(dt: str) -> str:
    return f"substr({dt}, 1, 12) || lpad(CAST({_draw_sql('hour', 12)} AS VARCHAR), 2, '0') || substr({dt}, 15)"


def _day_sql(dt: str) -> str:
    return f"lpad(CAST({_draw_sql('day', 22)} + 10 AS VARCHAR), 2, '0') || substr({dt}, 3)"


def _amplified_sql(method: bool, client: bool, day: bool) -> str:
    method_rule = _METHOD_RULE if method else "false"
    client_rule = _CLIENT_RULE if client else "false"
    day_rule = _DAY_RULE if day else "false"
    hour_dt = f"CASE WHEN ({method_rule} OR {client_rule}) AND {_TIMED} THEN {_hour_sql('datetime')} ELSE datetime END"
    new_dt = f"CASE WHEN {day_rule} AND {_TIMED} THEN {_day_sql('(' + hour_dt + ')')} ELSE ({hour_dt}) END"
    return (
        "SELECT copy, row_id, "
        f"CASE WHEN {client_rule} AND {_IPV4} THEN "
        "split_part(client_ip, '.', 1) || '.' || split_part(client_ip, '.', 2) || '.' || "
        f"split_part(client_ip, '.', 3) || '.' || CAST({_draw_sql('octet', 255)} AS VARCHAR) "
        "ELSE client_ip END AS client_ip, "
        f"{new_dt} AS datetime, "
        f"CASE WHEN {method_rule} AND method = 'GET' THEN 'POST' ELSE method END AS method, "
        "request, status_code, size, referer, user_agent "
        f"FROM ({_REPLICATED})"
    )


AMPLIFY_REPLICATE_SQL = _REPLICATED

AMPLIFY_METHOD_SQL = _amplified_sql(method=True, client=False, day=False)

AMPLIFY_CLIENT_SQL = _amplified_sql(method=False, client=True, day=False)

AMPLIFY_DAY_SQL = _amplified_sql(method=False, client=False, day=True)

AMPLIFY_LOG_JOB_SQL = _amplified_sql(method=True, client=True, day=True)
