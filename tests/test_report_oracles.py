"""Report queries against their DuckDB reference SQL on real and odd tables."""

from __future__ import annotations

import pytest

from salesgrid.plans import report
from tests.compare import assert_same

CASES = [
    (report.weekly_sales_report, report.WEEKLY_SALES_REPORT_SQL),
    (report.weekly_segment_totals, report.WEEKLY_SEGMENT_TOTALS_SQL),
    (report.weekly_report_sold_series, report.WEEKLY_REPORT_SOLD_SERIES_SQL),
    (report.weekly_report_year_weeks, report.WEEKLY_REPORT_YEAR_WEEKS_SQL),
    (report.weekly_report_single_country, report.WEEKLY_REPORT_SINGLE_COUNTRY_SQL),
    (report.weekly_report_deduplicated, report.WEEKLY_REPORT_DEDUPLICATED_SQL),
    (report.country_channel_weekly_totals, report.COUNTRY_CHANNEL_WEEKLY_TOTALS_SQL),
    (report.calendar_week_labels, report.CALENDAR_WEEK_LABELS_SQL),
    (report.first_week_length, report.FIRST_WEEK_LENGTH_SQL),
    (report.clean_sales_lines, report.CLEAN_SALES_LINES_SQL),
    (report.clean_store_table, report.CLEAN_STORE_TABLE_SQL),
    (report.clean_product_table, report.CLEAN_PRODUCT_TABLE_SQL),
    (report.enriched_sales, report.ENRICHED_SALES_SQL),
    (report.product_segment_catalog, report.PRODUCT_SEGMENT_CATALOG_SQL),
    (report.series_catalog, report.SERIES_CATALOG_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_small_tables(spark, small_dir, query, sql):
    assert_same(query(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_tables(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_calendar_alignment_matches_reference(spark, small_dir):
    assert_same(report.calendar_date_alignment(spark, small_dir), small_dir,
                report.CALENDAR_DATE_ALIGNMENT_SQL)
