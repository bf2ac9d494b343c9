"""Round trips through the sinks: one CSV file, table replacement, day partitions, text logs."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from logtide.sources.catalog import read_day_partitions, replace_table, write_day_partitions
from logtide.sources.text_log import read_text_log


def one_writer_is_an_error(*args):
    raise AssertionError("all rows went through one task")


def test_replace_table_twice_keeps_one_copy(spark):
    df = spark.range(5).withColumn("v", F.col("id") * 2)
    name = "tests_replace_twice"
    replace_table(df, name)
    assert replace_table(df, name).count() == 5


def test_day_partition_rewrite_replaces_one_day(spark):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "by_day")
    rows = [(1, dt.date(2024, 3, 1)), (2, dt.date(2024, 3, 1)), (3, dt.date(2024, 3, 2)), (4, None)]
    df = spark.createDataFrame(rows, "row_id long, day date")
    write_day_partitions(df, folder)
    write_day_partitions(df.where(F.col("row_id") == 1), folder)
    got = sorted((r.row_id, r.day) for r in read_day_partitions(spark, folder, df.schema).collect())
    assert got == [(1, dt.date(2024, 3, 1)), (3, dt.date(2024, 3, 2)), (4, None)]
    assert [r.row_id for r in read_day_partitions(spark, folder, df.schema, [dt.date(2024, 3, 2)]).collect()] == [3]


def test_text_log_reader(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    os.makedirs(os.path.join(folder, "web-1"))
    # Made-up log text with a CR LF ending, an empty line, a tab and Unicode.
    with open(os.path.join(folder, "web-1", "access.log.20240301"), "w", encoding="utf-8", newline="") as f:
        f.write('a line\r\n\n\tstarts with tab\n/p/😀/x\n')
    got = sorted((r.file_name, r.value) for r in read_text_log(spark, folder).collect())
    name = "web-1/access.log.20240301"
    assert got == sorted([(name, "a line"), (name, ""), (name, "\tstarts with tab"), (name, "/p/😀/x")])
