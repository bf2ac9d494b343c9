"""The standalone layer jobs chained through their CSV hand-over folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from logtide.__main__ import main
from logtide.functions.parsing import LOG_PATTERN


def _write_text_log(lines, folder):
    rows = lines.orderBy("file_name", "line_no", "line_id").collect()
    for r in rows:
        path = os.path.join(folder, r.file_name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a", encoding="utf-8", newline="") as f:
            f.write(r.value + "\n")


def test_stream_and_merge_entry_points(spark, small_dir):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ck = (os.path.join(root, n) for n in ("landing", "out", "ck"))
    lines = spark.read.parquet(f"{small_dir}/access_lines.parquet")
    lines.repartition(4).write.parquet(landing)
    assert main(["stream", "quarantine", "--landing", landing, "--out", out, "--checkpoint", ck]) == 0
    bad = lines.where(~F.coalesce(F.col("value").rlike(LOG_PATTERN), F.lit(False)))
    assert spark.read.parquet(f"{out}/quarantine").count() == bad.count()
    assert spark.read.parquet(f"{out}/good").count() == lines.count() - bad.count()
    state = os.path.join(root, "state")
    assert main(["incremental-merge", "--lines", f"{small_dir}/access_lines.parquet", "--state", state]) == 0
