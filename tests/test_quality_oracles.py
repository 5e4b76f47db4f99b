"""Data-quality queries against their DuckDB reference SQL, and their failure modes."""

from __future__ import annotations

import os

import pytest

from salesgrid.plans import quality as q
from tests.compare import assert_same

CASES = [
    (q.sales_quality_profile, q.SALES_QUALITY_PROFILE_SQL),
    (q.orphan_sales_lines, q.ORPHAN_SALES_LINES_SQL),
    (q.redelivered_sale_lines, q.REDELIVERED_SALE_LINES_SQL),
    (q.unparsable_measure_values, q.UNPARSABLE_MEASURE_VALUES_SQL),
    (q.dimension_key_conflicts, q.DIMENSION_KEY_CONFLICTS_SQL),
    (q.attribute_variant_groups, q.ATTRIBUTE_VARIANT_GROUPS_SQL),
    (q.series_key_collisions, q.SERIES_KEY_COLLISIONS_SQL),
    (q.calendar_integrity_check, q.CALENDAR_INTEGRITY_CHECK_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_small_tables(spark, small_dir, query, sql):
    assert_same(query(spark, small_dir), small_dir, sql)


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_on_odd_tables(spark, odd_dir, query, sql):
    assert_same(query(spark, odd_dir), odd_dir, sql)


def test_orphans_and_resolved_make_up_the_table(spark, small_dir):
    profile = {r.check: r.bad_rows for r in q.sales_quality_profile(spark, small_dir).collect()}
    assert q.orphan_sales_lines(spark, small_dir).count() + profile["resolved"] == profile["rows"]


def test_profile_limits_flag_the_run(spark, small_dir, tmp_out):
    flagged = q.write_quality_profile(spark, small_dir, os.path.join(tmp_out, "profile"),
                                      {"rows": 0.5, "store_unknown": 1.0})
    assert [r.check for r in flagged.collect()] == ["rows"]
    assert spark.read.parquet(os.path.join(tmp_out, "profile")).count() == len(q.PROFILE_CHECKS)


def test_broken_calendar_fails_the_run(spark, small_dir, tmp_out):
    cal = spark.read.parquet(os.path.join(small_dir, "calendar_days.parquet"))
    cal.where("date_key % 100 <> 7").write.parquet(os.path.join(tmp_out, "calendar_days.parquet"))
    with pytest.raises(Exception, match="gap-free"):
        q.calendar_integrity_check(spark, tmp_out).collect()
