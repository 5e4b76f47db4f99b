"""Positions under a global order, and the dense rows that they number."""

from __future__ import annotations

from pyspark.sql import functions as F

from salesgrid.operators.ranking import global_position
from salesgrid.plans.report import weekly_sales_report


def test_weekly_rows_are_made_after_the_last_shuffle(spark, small_dir, capsys):
    weekly_sales_report(spark, small_dir).explain()
    plan = capsys.readouterr().out
    assert 0 < plan.index("Generate explode") < plan.index("Exchange")


def test_positions_of_rows_dealt_by_their_leading_column(spark):
    rows = spark.range(5000).select(F.when(F.col("id") % 50 > 0, F.col("id") % 50).alias("g"), (F.col("id") * 7919 % 5000).alias("v"))
    order = [F.col("g").asc_nulls_first(), F.col("v").asc_nulls_first()]
    want = sorted(((x.g, x.v) for x in rows.collect()), key=lambda x: (x[0] or 0, x[1]))
    for df, dealt in ((rows, False), (rows.repartitionByRange(8, order[0]), True)):
        got = global_position(df, order, dealt=dealt).collect()
        assert [(x.g, x.v) for x in sorted(got, key=lambda x: x.position)] == want
        assert sorted(x.position for x in got) == list(range(1, 5001))
