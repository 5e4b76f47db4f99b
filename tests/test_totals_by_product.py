"""Totals with nearly as many groups as sales lines: how they are spread over tasks."""

from __future__ import annotations

import pytest

from salesgrid.plans import analytics, approx, facts, report
from salesgrid.plans.common import load_inputs


def hash_exchanges(df) -> int:
    """Shuffles by key in the plan of ``df``."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def dealt_finely(df) -> bool:
    """Whether ``df`` has small partitions that adaptive execution does not merge."""
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return f", {parts}), REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()


def test_sums_by_product_and_week_are_dealt_finely(spark, small_dir):
    assert dealt_finely(analytics.product_weekly_totals(spark, small_dir))


@pytest.mark.parametrize("query, shuffles", [
    (analytics.top_products_per_category, 2), (analytics.series_first_last_sale_week, 2), (approx.approx_heavy_hitter_products, 3)])
def test_lines_are_summed_by_the_groups_asked_for_before_a_shuffle(spark, small_dir, query, shuffles):
    """One shuffle for the sums, and one for what follows them; shares read the sums twice."""
    assert hash_exchanges(query(spark, small_dir)) <= shuffles


def test_sales_are_dealt_finely_to_find_copies(spark, small_dir):
    assert dealt_finely(report.first_copies(load_inputs(spark, small_dir).lines))
    assert dealt_finely(facts.conformed_sales_facts(spark, small_dir))
