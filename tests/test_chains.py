"""Chained layers equal the file-by-file run; the incremental merge resumes after a stop."""

from __future__ import annotations

import os
import tempfile

from logtide.operators.clean import cleansed_layer
from logtide.operators.counts import hourly_across_devices
from logtide.plans import layers
from logtide.sources.tables import read_lines
from logtide.streaming.incremental import HourlyMerge


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_merge_resumes_and_ignores_reapplied_days(spark, odd_dir):
    state = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "state")
    lines = read_lines(spark, odd_dir)
    first = HourlyMerge(spark, state)
    days = sorted({r.d for r in lines.selectExpr("to_date(received_at) AS d").collect()})
    for day in days[:3]:
        assert first.apply_day(lines, day)
    assert not first.apply_day(lines, days[0])
    resumed = HourlyMerge(spark, state)
    assert [batch.day for batch in resumed.ledger()] == days[:3]
    result = resumed.apply_pending(lines)
    expected = hourly_across_devices(cleansed_layer(layers.raw_rows(lines)))
    assert _rows(result) == _rows(expected.select(*result.columns))
