"""Reports that follow products through changes of their attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.operators.grid import fill_zeros, finish_report, product_segments, report_grid, store_segments, year_weeks
from salesgrid.operators.history import history_faults, timeline, with_attributes_of_day
from salesgrid.operators.star import PRODUCT_ATTRS, SERIES_WEEK, clean_store, with_calendar
from salesgrid.operators.weeks import day_date
from salesgrid.plans.common import load_inputs
from salesgrid.plans.publish import write_report
from salesgrid.plans.sql_blocks import LINES_CTE, REPORT_SELECT, weeks_cte, with_ctes
from salesgrid.sources.tables import read_table


def product_history_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product history as one timeline per product, without overlaps, repeats and unclosed rows."""
    return timeline(read_table(spark, data_dir, "product_history")).select(
        "product_id", "valid_from", "valid_to", *PRODUCT_ATTRS)


def write_repaired_history(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the repaired history to ``path``/timeline and what was wrong with it to ``path``/faults."""
    history = read_table(spark, data_dir, "product_history")
    product_history_repair(spark, data_dir).write.mode("overwrite").parquet(f"{path}/timeline")
    history_faults(history).write.mode("overwrite").parquet(f"{path}/faults")


def series_attribute_history_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report with each product's attributes as of the sale day.

    A product that moved to another category changes its series on the day of the
    move, and earlier weeks keep their figures. Lines are summed by product, store
    and day before they meet the history.
    """
    inp = load_inputs(spark, data_dir)
    history = read_table(spark, data_dir, "product_history")

    def total(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in ("lines", "units", "net")])

    daily = total(with_calendar(inp.lines, inp.weeks).withColumn("lines", F.lit(1)),
                  "product_id", "store_id", "date_id", "year", "week")
    known = with_attributes_of_day(daily, timeline(history), day_date("date_id"))
    by_store = total(known, "store_id", *PRODUCT_ATTRS, "year", "week")
    sums = by_store.join(clean_store(inp.store), "store_id").select(*SERIES_WEEK, "lines", "units", "net")
    grid = report_grid(product_segments(history), store_segments(inp.store), year_weeks(inp.weeks))
    return finish_report(fill_zeros(sums, grid))


SERIES_ATTRIBUTE_HISTORY_REPORT_SQL = with_ctes(weeks_cte(), LINES_CTE, """
as_of AS (
  SELECT l.sale_line, l.store_id, l.units, l.net, w.year, w.week, h.division, h.gender, h.category
  FROM (SELECT *, row_number() OVER () AS sale_line FROM lines) l
  JOIN weeks w ON l.date_id = w.date_key
  JOIN product_history h ON l.product_id = h.product_id
   AND DATE '2000-01-01' + CAST(l.date_id - 1 AS INTEGER) BETWEEN h.valid_from AND coalesce(h.valid_to, DATE '9999-12-31')
  QUALIFY row_number() OVER (PARTITION BY l.sale_line ORDER BY h.valid_from DESC) = 1),
sparse AS (
  SELECT division, gender, category, trim(s.country, ' ') AS country, s.channel, year, week,
         count(*) AS lines, sum(units) AS units, sum(net) AS net
  FROM as_of a JOIN store_master s ON a.store_id = s.store_id GROUP BY ALL)""", """
grid AS (
  SELECT * FROM (SELECT DISTINCT division, gender, category FROM product_history)
  CROSS JOIN (SELECT DISTINCT trim(country, ' ') AS country, channel FROM store_master)
  CROSS JOIN (SELECT DISTINCT year, week FROM weeks))""") + REPORT_SELECT


def publish_attribute_history_report(spark: SparkSession, data_dir: str, path: str) -> None:
    """Publish the report as JSON, one folder per series, replacing what is at ``path``."""
    write_report(series_attribute_history_report(spark, data_dir), path)
