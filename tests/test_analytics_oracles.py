"""Sparse analytical queries against their DuckDB reference SQL."""

from __future__ import annotations

import pytest

from salesgrid.plans import analytics as a
from tests.compare import assert_same

CASES = [
    (a.store_weekly_totals, a.STORE_WEEKLY_TOTALS_SQL),
    (a.store_daily_totals, a.STORE_DAILY_TOTALS_SQL),
    (a.product_weekly_totals, a.PRODUCT_WEEKLY_TOTALS_SQL),
    (a.top_series_per_week, a.TOP_SERIES_PER_WEEK_SQL),
    (a.top_stores_per_year, a.TOP_STORES_PER_YEAR_SQL),
    (a.top_products_per_category, a.TOP_PRODUCTS_PER_CATEGORY_SQL),
    (a.segment_rollup_yearly, a.SEGMENT_ROLLUP_YEARLY_SQL),
    (a.series_first_last_sale_week, a.SERIES_FIRST_LAST_SALE_WEEK_SQL),
    (a.channel_share_by_country_week, a.CHANNEL_SHARE_BY_COUNTRY_WEEK_SQL),
    (a.category_share_of_division, a.CATEGORY_SHARE_OF_DIVISION_SQL),
    (a.average_selling_price_weekly, a.AVERAGE_SELLING_PRICE_WEEKLY_SQL),
    (a.returns_weekly_summary, a.RETURNS_WEEKLY_SUMMARY_SQL),
    (a.season_week_totals, a.SEASON_WEEK_TOTALS_SQL),
    (a.weekday_sales_profile, a.WEEKDAY_SALES_PROFILE_SQL),
    (a.late_sales_by_week, a.LATE_SALES_BY_WEEK_SQL),
    (a.late_arrival_profile, a.LATE_ARRIVAL_PROFILE_SQL),
    (a.store_sales_share, a.STORE_SALES_SHARE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_small_tables(spark, small_dir, query, sql):
    assert_same(query(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_tables(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)
