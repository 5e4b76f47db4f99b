"""Reports in country folders and in releases, and folders that countries share."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from salesgrid.plans import releases as r
from salesgrid.plans.report import WEEKLY_SALES_REPORT_SQL
from tests.compare import assert_same

COLUMNS = ["division", "gender", "category", "country", "channel", "year", "week", "sales_units", "net_sales"]
COUNTRIES = [None, "", "~", "~x", "null", "a/b:c=d%e", "É\tcôte ", " Spain", "__HIVE_DEFAULT_PARTITION__", "."]


def report_of(spark, rows):
    df = spark.createDataFrame(rows, "division string, gender string, category string, country string, channel string, "
                                     "year int, week int, sales_units long, net_sales double")
    return df.select(F.concat_ws("-", "division", "country", "category", "gender", "channel", F.col("year").cast("string"))
                     .alias("unique_id"), *COLUMNS[:7], F.concat(F.lit("W"), "week").alias("week_label"), *COLUMNS[7:])


def test_a_failed_run_leaves_the_current_release(spark, tmp_out):
    first = report_of(spark, [("A", "M", "x", "SPAIN", "Store", 2025, 1, 5, 2.5)])
    assert r.current_release(spark, tmp_out) is None
    assert r.publish_release(spark, first, tmp_out, r.CUTOFFS[0]) == 1
    breaks = first.union(first).withColumn("sales_units", F.raise_error(F.lit("lost")).cast("long"))
    with pytest.raises(Exception, match="lost"):
        r.publish_release(spark, breaks, tmp_out, r.CUTOFFS[1])
    os.makedirs(f"{tmp_out}/release=2", exist_ok=True)
    with open(f"{tmp_out}/release=2/left-by-a-failed-run.json", "w") as left:
        left.write("{}")
    assert r.current_release(spark, tmp_out) == 1 and r.read_release(spark, tmp_out).count() == 1
    with pytest.raises(ValueError):
        r.read_release(spark, tmp_out, 2)
    assert r.publish_release(spark, first.union(first), tmp_out, r.CUTOFFS[1]) == 2
    assert r.publish_release(spark, first, tmp_out, r.CUTOFFS[1]) == 2
    assert r.read_release(spark, tmp_out).count() == 2 and r.read_release(spark, tmp_out, 1).count() == 1
    r.choose_release(spark, tmp_out, 1)
    assert r.current_release(spark, tmp_out) == 1 and r.read_release(spark, tmp_out).count() == 1
    assert [x.row_count for x in r.release_log(spark, tmp_out).orderBy("entry").collect()] == [1, 2, 1]
    assert [tuple(x)[0::6] for x in r.releases_by_country(spark, tmp_out).orderBy("release").collect()] == [(1, True), (2, False)]


def test_releases_hold_what_had_arrived(spark, small_dir):
    got = r.report_releases(spark, small_dir).collect()
    assert {(x.release, x.is_current) for x in got} == {(1, False), (2, True)}
    for release, cutoff in enumerate(("2026-02-01", "2026-03-01"), 1):
        sql = WEEKLY_SALES_REPORT_SQL.replace("FROM pos_sales", f"FROM pos_sales WHERE received_at <= TIMESTAMP '{cutoff}'")
        rows = spark.createDataFrame([(x.country, x.row_count, x.sales_units, x.net_sales) for x in got if x.release == release],
                                     "country string, n long, units long, net double")
        assert_same(rows, small_dir, f"SELECT country, count(*), sum(sales_units), sum(net_sales) FROM ({sql}) GROUP BY 1")


def test_releases_share_one_pass_over_the_lines(spark, small_dir, tmp_out, monkeypatch):
    reports = []
    monkeypatch.setattr(r, "publish_release", lambda spark, report, path, as_of: reports.append(report))
    r.publish_releases(spark, small_dir, tmp_out)
    assert len(reports) == 2
    assert not [file for report in reports for file in report.inputFiles() if "pos_sales" in file]
