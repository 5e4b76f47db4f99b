"""Product timelines against a day-by-day lookup, and the report that uses them."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from salesgrid.operators.history import history_faults, timeline
from salesgrid.plans import history as h
from tests.compare import assert_same

SCHEMA = "product_id string, division string, gender string, category string, valid_from date, valid_to date"
FIRST = dt.date(2025, 1, 1)
DAYS = [FIRST + dt.timedelta(i) for i in range(60)]


def on_day(rows, product, day):
    """The attributes that count for a product on a day, or None."""
    covering = [r for r in rows if r[0] == product and r[4] <= day and (r[5] is None or day <= r[5])]
    return max(covering, key=lambda r: r[4])[1:4] if covering else None


def test_timeline_keeps_every_day(spark):
    rng = random.Random(4)
    rows = {}
    for _ in range(300):
        start = rng.choice(DAYS[:50])
        end = rng.choice([None, start + dt.timedelta(rng.randrange(-2, 20))])
        row = (f"p{rng.randrange(70)}", rng.choice("AB"), None, rng.choice(["x", None]), start, end)
        rows.setdefault((row[0], start), row)
    rows = list(rows.values())
    clean = timeline(spark.createDataFrame(rows + rows[:40], SCHEMA)).select(*[f.split()[0] for f in SCHEMA.split(", ")])
    got = [tuple(r) for r in clean.collect()]
    for product in {r[0] for r in rows}:
        assert all(on_day(rows, product, day) == on_day(got, product, day) for day in DAYS + [dt.date(2099, 1, 1)])
        runs = sorted((r for r in got if r[0] == product), key=lambda r: r[4])
        for a, b in zip(runs, runs[1:]):
            assert a[5] < b[4]
            assert a[5] + dt.timedelta(1) < b[4] or a[1:4] != b[1:4]
    assert sorted(map(str, got)) == sorted(str(tuple(r)) for r in timeline(clean).select(*clean.columns).collect())


def test_faults_are_listed(spark):
    day = lambda i: FIRST + dt.timedelta(i)
    rows = [("p", "A", None, "x", day(0), day(9)), ("p", "A", None, "x", day(0), day(9)), ("p", "A", None, "y", day(5), day(12)),
            ("p", "A", None, "z", day(20), None), ("p", "A", None, "w", day(30), None), ("q", "A", None, "x", day(0), None)]
    got = {tuple(r) for r in history_faults(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {("p", "overlap", day(5), day(9)), ("p", "gap", day(13), day(19)), ("p", "overlap", day(30), None)}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_report_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(h.series_attribute_history_report(spark, data_dir), data_dir, h.SERIES_ATTRIBUTE_HISTORY_REPORT_SQL)
