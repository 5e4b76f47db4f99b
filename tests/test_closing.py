"""Closed weeks against their reference SQL, and closing in steps, after a stop and again."""

from __future__ import annotations

import dataclasses
import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from salesgrid.plans import closing
from salesgrid.plans.common import load_inputs
from tests.compare import assert_same, spark_rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(closing.weekly_close_with_adjustments(spark, data_dir), data_dir, closing.WEEKLY_CLOSE_WITH_ADJUSTMENTS_SQL)


def test_steps_close_each_week_once(spark, small_dir, tmp_out):
    inp = load_inputs(spark, small_dir)
    closed = []
    for now in (dt.datetime(2025, 3, 1, 12, tzinfo=dt.timezone.utc), dt.datetime(2025, 9, 1, tzinfo=dt.timezone.utc)):
        # Each run sees only what had arrived by then.
        arrived = dataclasses.replace(inp, lines=inp.lines.where(F.col("received_at") < F.lit(now)))
        assert closing.close_weeks(arrived, tmp_out, now) > 0
        assert closing.close_weeks(arrived, tmp_out, now) == 0
        closed.append(set(spark_rows(closing.read_closed_weeks(spark, tmp_out))))
        # A folder without an entry in the log is what a stopped run leaves.
        inp.weeks.write.parquet(f"{tmp_out}/weeks-stopped-{now:%m}")
    assert closed[0] < closed[1]
    assert_same(closing.books(inp, tmp_out), small_dir, closing.WEEKLY_CLOSE_WITH_ADJUSTMENTS_SQL)
    assert len(list(Path(tmp_out).glob("weeks-*"))) == 4
