"""A request table that can leave the company: no client addresses, no query strings."""

from __future__ import annotations

import hashlib
import secrets
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logtide.operators.clean import cleansed_layer, curate, raw_layer
from logtide.operators.parse import dedup_requests, parse_access_log
from logtide.sources.tables import read_lines
from logtide.workspace import fresh_workspace

HMAC_BLOCK = 64


def keyed_hash(text: Column, secret: str) -> Column:
    """HMAC-SHA-256 of ``text`` as hex digits; NULL for NULL.

    Without the secret nobody can tell which key an address has, even by
    trying all addresses.
    """
    key = secret.encode()
    if len(key) > HMAC_BLOCK:
        key = hashlib.sha256(key).digest()
    key = key.ljust(HMAC_BLOCK, b"\0")
    inner, outer = (F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, text.cast("binary")), 256))), 256)


def pseudonymized_requests(
    lines: DataFrame, secret: str, id_col: str = "line_id", order_by: Sequence[str] = ("received_at", "row_id")
) -> DataFrame:
    """The curated requests of ``lines``, with ``client_key`` for client_ip and targets cut before their query.

    ``id_col`` and ``order_by`` are as for the raw layer.
    """
    parsed = parse_access_log(lines, id_col=id_col, keep=[c for c in order_by if c != "row_id"])
    first = dedup_requests(parsed, order_by=order_by)
    plain = first.withColumn("request", F.substring_index("request", "?", 1))
    curated = curate(cleansed_layer(raw_layer(plain)))
    columns = [keyed_hash(F.col(c), secret).alias("client_key") if c == "client_ip" else F.col(c) for c in curated.columns]
    return curated.select(*columns)


def run_export(
    lines: DataFrame,
    folder: str,
    secret: str,
    id_col: str = "line_id",
    order_by: Sequence[str] = ("received_at", "row_id"),
    replace: bool = True,
) -> DataFrame:
    """Writes the export of ``lines`` as Parquet files and returns it as stored."""
    rows = pseudonymized_requests(lines, secret, id_col, order_by)
    rows.write.mode("overwrite" if replace else "errorifexists").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def pseudonymized_log_export(spark: SparkSession, tables_dir: str, secret: str | None = None) -> DataFrame:
    """Exports ``access_lines``.  Without a secret a new one is drawn, so that no two exports can be linked."""
    folder = fresh_workspace(spark, "export").path("requests")
    return run_export(read_lines(spark, tables_dir), folder, secret or secrets.token_hex(32))
