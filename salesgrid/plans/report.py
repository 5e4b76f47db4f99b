"""The weekly sales report and the views it is built from.

Every function here is a query of ``(spark, data_dir)`` returning a lazy
DataFrame; ``data_dir`` holds the input tables as ``<name>.parquet``. The
``*_SQL`` constants state in DuckDB SQL what the query returns, over views
named after the input tables; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions.text import strip_spaces
from salesgrid.operators.grid import (fill_weeks, finish_report, fill_zeros, product_segments,
                                      report_grid, sparse_totals_table, store_segments,
                                      weeks_by_year, year_weeks)
from salesgrid.operators.star import (SERIES, SERIES_WEEK, clean_product, clean_sales_table,
                                      clean_store, dealt_finely, enriched_sales_table, resolved_sums)
from salesgrid.operators.weeks import first_week_length as first_week_length_of
from salesgrid.plans.common import Inputs, load_inputs
from salesgrid.plans.sql_blocks import (ENRICHED_CTE, GRID_CTE, LINES_CTE, REPORT_CTES,
                                        REPORT_SELECT, SPARSE_CTE, measure, valid, weeks_cte,
                                        with_ctes)
from salesgrid.sources.tables import read_table


# ---------------------------------------------------------------- report core

def series_week_partials(inp: Inputs, lines: DataFrame | None = None) -> DataFrame:
    """Sums of resolved lines per series-week, ready for a final ``groupBy``."""
    return resolved_sums(lines if lines is not None else inp.lines, inp.weeks,
                         inp.product, inp.store, SERIES_WEEK)


def report_cells(inp: Inputs, partials: DataFrame, stores: DataFrame | None = None,
                 ranges: list[Column] | None = None) -> DataFrame:
    """``partials`` on every series and week of the report, before its columns are published.

    ``ranges`` deals series as in :func:`salesgrid.operators.grid.fill_weeks`.
    """
    series = report_grid(product_segments(inp.product), store_segments(stores if stores is not None else inp.store),
                         weeks_by_year(inp.weeks))
    return fill_weeks(partials, series, ranges)


def dense_report(inp: Inputs, lines: DataFrame | None = None,
                 stores: DataFrame | None = None) -> DataFrame:
    """The weekly report over ``lines`` (default: all typed sales lines).

    ``stores`` restricts the store side (for example to one country); the
    sales side is filtered by the same join, so only its lines are summed.
    """
    partials = resolved_sums(lines if lines is not None else inp.lines, inp.weeks,
                             inp.product, stores if stores is not None else inp.store, SERIES_WEEK)
    return finish_report(report_cells(inp, partials, stores))


def weekly_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units and net sales for every product segment, store segment and week.

    Weeks without sales hold zeros. Publishing it as JSON folders is
    :func:`salesgrid.plans.publish.run_weekly_report`.
    """
    return dense_report(load_inputs(spark, data_dir))


WEEKLY_SALES_REPORT_SQL = REPORT_CTES + REPORT_SELECT


def weekly_segment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sparse weekly sums per series: only series-weeks with resolved lines."""
    inp = load_inputs(spark, data_dir)
    totals = series_week_partials(inp)
    return sparse_totals_table(totals)


WEEKLY_SEGMENT_TOTALS_SQL = with_ctes(weeks_cte(), LINES_CTE, ENRICHED_CTE, SPARSE_CTE) + """
SELECT division, gender, category, country, channel, year, week, lines,
       CAST(units AS BIGINT) AS sales_units, CAST(net AS DOUBLE) AS net_sales FROM sparse"""


def weekly_report_sold_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled weekly rows only for series with a resolved line in their year.

    The grid is the sold series (from the sparse totals) times the weeks of
    their year, so it never materialises the unsold part of the full grid.
    """
    inp = load_inputs(spark, data_dir)
    partials = series_week_partials(inp)
    sold = partials.select(*SERIES).distinct()
    grid = sold.join(F.broadcast(year_weeks(inp.weeks)), "year")
    return finish_report(fill_zeros(partials, grid))


WEEKLY_REPORT_SOLD_SERIES_SQL = with_ctes(
    weeks_cte(), LINES_CTE, ENRICHED_CTE, SPARSE_CTE, """
grid AS (
  SELECT * FROM (SELECT DISTINCT division, gender, category, country, channel, year FROM sparse)
  JOIN (SELECT DISTINCT year, week FROM weeks) USING (year))""") + REPORT_SELECT


def weekly_report_year_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report with week numbers restarting in each calendar year."""
    return dense_report(load_inputs(spark, data_dir, restart_weeks_by=["year"]))


WEEKLY_REPORT_YEAR_WEEKS_SQL = with_ctes(
    weeks_cte("year"), LINES_CTE, ENRICHED_CTE, SPARSE_CTE, GRID_CTE) + REPORT_SELECT


def report_for_country(spark: SparkSession, data_dir: str, country: str | None) -> DataFrame:
    """Report rows of one country (compared after stripping U+0020 spaces).

    The filter is applied to the store table before any join, so sales of
    other countries' stores drop out at the store join and the grid only
    holds this country's series. ``None`` selects the null-country series.
    """
    inp = load_inputs(spark, data_dir)
    trimmed = strip_spaces("country")
    cond = trimmed.isNull() if country is None else trimmed == F.lit(country)
    return dense_report(inp, stores=inp.store.where(cond))


DEFAULT_COUNTRY = "GERMANY"


def weekly_report_single_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report restricted to one country (GERMANY by default)."""
    return report_for_country(spark, data_dir, DEFAULT_COUNTRY)


WEEKLY_REPORT_SINGLE_COUNTRY_SQL = (
    "SELECT * FROM (" + WEEKLY_SALES_REPORT_SQL + f") r WHERE country = '{DEFAULT_COUNTRY}'")


def weekly_report_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weekly report counting each sale id once.

    Copies of a sale id are removed with a grouped ``min_by`` on the sale
    id (one shuffle, one sort), keeping the earliest arrival.
    Lines that differ only in sale id are different sales and all count.
    """
    inp = load_inputs(spark, data_dir)
    # Only what the report sums by and adds up goes through the shuffle.
    lines = inp.lines.select("sale_id", "received_at", "store_id", "date_id", "product_id", "units", "net")
    return dense_report(inp, lines=first_copies(lines))


def first_copies(lines: DataFrame) -> DataFrame:
    """One line per sale id: its earliest arrival.

    Few lines are copies, so lines are dealt by sale id before they are sorted for the grouping.
    """
    cols = [c for c in lines.columns if c != "sale_id"]
    earliest = F.min_by(F.struct(*cols), "received_at")
    return dealt_finely(lines, "sale_id").groupBy("sale_id").agg(earliest.alias("_first")).select("sale_id", "_first.*")


WEEKLY_REPORT_DEDUPLICATED_SQL = with_ctes(
    weeks_cte(), f"""
lines AS (
  SELECT *, CAST({measure('sales_units')} AS BIGINT) AS units, {measure('net_sales')} AS net,
         {valid('sales_units')} AS units_valid, {valid('net_sales')} AS net_valid
  FROM (SELECT * FROM pos_sales QUALIFY row_number() OVER (PARTITION BY sale_id ORDER BY received_at) = 1))""",
    ENRICHED_CTE, SPARSE_CTE, GRID_CTE) + REPORT_SELECT


def country_channel_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly units and net sales per country and channel, zeros for empty weeks."""
    inp = load_inputs(spark, data_dir)
    keys = ["country", "channel", "year", "week"]
    partials = resolved_sums(inp.lines, inp.weeks, inp.product, inp.store, keys)
    grid = store_segments(inp.store).crossJoin(F.broadcast(year_weeks(inp.weeks)))
    filled = fill_zeros(partials, grid, keys)
    return filled.select(*keys, F.col("units").cast("bigint").alias("sales_units"),
                         F.col("net").cast("double").alias("net_sales"))


COUNTRY_CHANNEL_WEEKLY_TOTALS_SQL = with_ctes(weeks_cte(), LINES_CTE, ENRICHED_CTE, """
sparse AS (SELECT country, channel, year, week, sum(units) AS units, sum(net) AS net
           FROM enriched GROUP BY ALL),
grid AS (SELECT * FROM (SELECT DISTINCT trim(country, ' ') AS country, channel FROM store_master)
         CROSS JOIN (SELECT DISTINCT year, week FROM weeks))""") + """
SELECT g.country, g.channel, g.year, g.week, CAST(coalesce(s.units, 0) AS BIGINT) AS sales_units,
       CAST(coalesce(s.net, 0) AS DOUBLE) AS net_sales
FROM grid g LEFT JOIN sparse s ON g.country IS NOT DISTINCT FROM s.country
 AND g.channel IS NOT DISTINCT FROM s.channel AND g.year = s.year AND g.week = s.week"""


# ---------------------------------------------------------------- input views

def calendar_week_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day key with its year, padded season week, week number and label."""
    return load_inputs(spark, data_dir).weeks


CALENDAR_WEEK_LABELS_SQL = with_ctes(weeks_cte()) + """
SELECT date_key, year, day_of_month, season_week, week, 'W' || CAST(week AS VARCHAR) AS week_label
FROM weeks"""


def first_week_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earliest day key, its season week and the first week's length."""
    return first_week_length_of(read_table(spark, data_dir, "calendar_days"))


FIRST_WEEK_LENGTH_SQL = """
WITH f7 AS (SELECT * FROM calendar_days ORDER BY date_key LIMIT 7),
first AS (SELECT date_key, season_week FROM f7 ORDER BY date_key LIMIT 1)
SELECT first.date_key AS first_date_key, first.season_week AS first_season_week,
       CAST((SELECT count(*) FROM f7 WHERE f7.season_week = first.season_week) AS INTEGER)
         AS first_week_days
FROM first"""


def clean_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed sales lines with validity flags of both measures."""
    return clean_sales_table(read_table(spark, data_dir, "pos_sales"))


CLEAN_SALES_LINES_SQL = with_ctes(LINES_CTE) + """
SELECT sale_id, store_id, product_id, date_id, units AS sales_units,
       CAST(net AS DOUBLE) AS net_sales, units_valid, net_valid, received_at FROM lines"""


def clean_store_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store rows with the country stripped of surrounding U+0020 spaces."""
    return clean_store(read_table(spark, data_dir, "store_master"))


CLEAN_STORE_TABLE_SQL = "SELECT store_id, channel, trim(country, ' ') AS country FROM store_master"


def clean_product_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows exactly as the report uses them."""
    return clean_product(read_table(spark, data_dir, "product_master"))


CLEAN_PRODUCT_TABLE_SQL = "SELECT product_id, division, gender, category FROM product_master"


def enriched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolved sales lines with their week, product and store attributes."""
    inp = load_inputs(spark, data_dir)
    return enriched_sales_table(inp.lines, inp.weeks, inp.product, inp.store)


ENRICHED_SALES_SQL = with_ctes(weeks_cte(), LINES_CTE, ENRICHED_CTE) + """
SELECT sale_id, store_id, product_id, date_key, year, week, division, gender, category,
       country, channel, units AS sales_units, CAST(net AS DOUBLE) AS net_sales FROM enriched"""


def product_segment_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct product segments with their row and product counts."""
    product = read_table(spark, data_dir, "product_master")
    return product.groupBy("division", "gender", "category").agg(
        F.count(F.lit(1)).alias("product_rows"),
        F.count_distinct("product_id").alias("products"))


PRODUCT_SEGMENT_CATALOG_SQL = """
SELECT division, gender, category, count(*) AS product_rows, count(DISTINCT product_id) AS products
FROM product_master GROUP BY ALL"""


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report series with their key text and how many dimension rows feed each."""
    inp = load_inputs(spark, data_dir)
    products = inp.product.groupBy("division", "gender", "category").agg(
        F.count(F.lit(1)).alias("product_rows"))
    stores = clean_store(inp.store).groupBy("country", "channel").agg(
        F.count(F.lit(1)).alias("store_rows"))
    years = inp.weeks.groupBy("year").agg(F.count_distinct("week").alias("weeks"))
    from salesgrid.functions.text import series_key
    return (products.crossJoin(stores).crossJoin(F.broadcast(years))
            .select(series_key().alias("unique_id"), "division", "gender", "category",
                    "country", "channel", "year", "product_rows", "store_rows", "weeks"))


SERIES_CATALOG_SQL = with_ctes(weeks_cte()) + """
SELECT concat_ws('-', p.division, s.country, p.category, p.gender, s.channel, CAST(y.year AS VARCHAR))
         AS unique_id,
       p.division, p.gender, p.category, s.country, s.channel, y.year,
       p.product_rows, s.store_rows, y.weeks
FROM (SELECT division, gender, category, count(*) AS product_rows FROM product_master GROUP BY ALL) p
CROSS JOIN (SELECT trim(country, ' ') AS country, channel, count(*) AS store_rows
            FROM store_master GROUP BY ALL) s
CROSS JOIN (SELECT year, count(DISTINCT week) AS weeks FROM weeks GROUP BY year) y"""


# Date range of the spine paired with the calendar's day keys.
SPINE_START, SPINE_END = "2024-01-01", "2026-12-31"


def calendar_date_alignment(spark: SparkSession, data_dir: str,
                            start: str = SPINE_START, end: str = SPINE_END) -> DataFrame:
    """Pair calendar day keys with real dates by year, week within year and day of month.

    Calendar weeks restart each year; spine weeks are Sunday-start weeks of
    the year. Day keys with no partner, or several, show as missing or
    repeated. Both sides are one row per day, so the join is small.
    """
    from salesgrid.operators.weeks import align_calendar, date_spine
    calendar = read_table(spark, data_dir, "calendar_days")
    return align_calendar(calendar, date_spine(spark, start, end))


CALENDAR_DATE_ALIGNMENT_SQL = with_ctes(weeks_cte("year"), f"""
spine AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '{SPINE_START}', DATE '{SPINE_END}',
                                                      INTERVAL 1 DAY) t(d)),
spine_weeks AS (
  SELECT day, CAST(year(day) AS INTEGER) AS year,
         CAST((dayofyear(day) - 1 + dayofweek(make_date(year(day), 1, 1))) // 7 + 1 AS INTEGER)
           AS week,
         CAST(day(day) AS INTEGER) AS day_of_month, CAST(dayofweek(day) + 1 AS INTEGER) AS day_of_week
  FROM spine)""") + """
SELECT CAST(w.date_key AS BIGINT) AS date_key, s.day, s.year, s.week, s.day_of_month, s.day_of_week
FROM weeks w JOIN spine_weeks s
  ON w.year = s.year AND w.week = s.week AND w.day_of_month = s.day_of_month"""
