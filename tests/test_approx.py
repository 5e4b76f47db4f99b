"""Estimates checked against exact DuckDB answers and their stated error bounds."""

from __future__ import annotations

import bisect
from collections import defaultdict

import pytest

from salesgrid.plans import approx as a
from tests.compare import duck

SERIES_WEEK = ["division", "gender", "category", "country", "channel", "year", "week"]


def _keyed(rows, n):
    return {tuple(r[:n]): r[n:] for r in rows}


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_distinct_products_within_bounds(spark, which, request):
    data_dir = request.getfixturevalue(which)
    got = _keyed(a.approx_distinct_products_per_series_week(spark, data_dir).collect(), 7)
    want = _keyed(duck(data_dir).execute(a.EXACT_DISTINCT_PRODUCTS_SQL).fetchall(), 7)
    assert got.keys() == want.keys()
    for k, (lines, exact) in want.items():
        g_lines, est = got[k]
        assert g_lines == lines and est <= lines
        assert abs(est - exact) <= max(2, 0.05 * exact) if exact <= 100 else \
            abs(est - exact) <= 0.05 * exact


def test_quantiles_are_group_values_near_their_rank(spark, small_dir):
    sorted_vals = defaultdict(list)
    for division, year, net, n, r in duck(small_dir).execute(a.EXACT_NET_SALES_RANKS_SQL).fetchall():
        sorted_vals[(division, year)].append(net)
    for v in sorted_vals.values():
        v.sort()
    rows = a.approx_net_sales_quantiles(spark, small_dir).collect()
    assert {(r.division, r.year) for r in rows} == set(sorted_vals)
    for r in rows:
        vals = sorted_vals[(r.division, r.year)]
        assert r.lines == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo, hi = bisect.bisect_left(vals, v), bisect.bisect_right(vals, v)
            assert lo < hi, "estimate is not a value of the group"
            target = q * len(vals)
            assert lo - 0.01 * len(vals) <= target <= hi + 0.01 * len(vals)


def test_heavy_hitters_are_exactly_the_frequent_products(spark, small_dir):
    got = {(r.year, r.product_id): (r.lines, r.share)
           for r in a.approx_heavy_hitter_products(spark, small_dir).collect()}
    exact = duck(small_dir).execute(a.EXACT_PRODUCT_SHARES_SQL).fetchall()
    must = {(y, p) for y, p, n, s in exact if s >= 0.001}
    may = {(y, p) for y, p, n, s in exact if s >= 0.0009}
    assert must <= set(got) <= may
    lines = {(y, p): n for y, p, n, s in exact}
    for k, (n, s) in got.items():
        assert abs(n - lines[k]) <= 0.01 * lines[k]


def test_distinct_stores_within_bounds(spark, odd_dir):
    got = _keyed(a.approx_distinct_stores_per_product_year(spark, odd_dir).collect(), 2)
    want = _keyed(duck(odd_dir).execute(a.EXACT_DISTINCT_STORES_SQL).fetchall(), 2)
    assert got.keys() == want.keys()
    for k, (lines, stores) in want.items():
        assert got[k][0] == lines and abs(got[k][1] - stores) <= max(2, 0.05 * stores)


def test_sample_estimate_is_unbiased_and_repeatable(spark, small_dir):
    est = a.sampled_country_weekly_estimate(spark, small_dir, fraction=0.5)
    first = sorted(est.collect())
    assert first == sorted(a.sampled_country_weekly_estimate(spark, small_dir, 0.5).collect())
    exact = duck(small_dir).execute(a.EXACT_COUNTRY_WEEKLY_SQL).fetchall()
    total_lines = sum(r[3] for r in exact)
    est_lines = sum(r.est_lines for r in first)
    # With half the lines kept, the total is off by far less than 10%.
    assert abs(est_lines - total_lines) <= 0.1 * total_lines
    full = a.sampled_country_weekly_estimate(spark, small_dir, fraction=1.0)
    assert sorted((r.country, r.year, r.week, r.est_lines) for r in full.collect()) == \
        sorted((c, y, w, float(n)) for c, y, w, n, _ in exact)
