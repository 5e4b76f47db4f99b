"""Sparse analytical views of resolved sales: per store, product, segment and week.

Every query here aggregates sales lines, so each is built on
:func:`salesgrid.operators.star.resolved_sums` or on a join of lines to the
broadcast calendar, followed by small windows over the aggregated rows. The
``*_SQL`` constants state in DuckDB SQL what each query returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.functions.measures import MONEY, to_double
from salesgrid.operators.grid import fill_zeros, store_segments, year_weeks
from salesgrid.operators.ranking import global_position, running_total, top_k
from salesgrid.operators.star import (PRODUCT_ATTRS, STORE_ATTRS, clean_product, clean_store, dealt_finely,
                                      resolved_sums, with_calendar)
from salesgrid.operators.weeks import day_date
from salesgrid.plans.common import Inputs, load_inputs
from salesgrid.plans.report import series_week_partials
from salesgrid.plans.sql_blocks import ENRICHED_CTE, LINES_CTE, SPARSE_CTE, weeks_cte, with_ctes
from salesgrid.sources.tables import read_table

ENRICHED_CTES = with_ctes(weeks_cte(), LINES_CTE, ENRICHED_CTE)


def _published(df: DataFrame, keys: list[str], with_lines: bool = True) -> DataFrame:
    cols = list(keys)
    if with_lines:
        cols.append(F.col("lines").cast("bigint").alias("lines"))
    return df.select(*cols, F.col("units").cast("bigint").alias("sales_units"),
                     to_double("net").alias("net_sales"))


# ------------------------------------------------------------ store and product

def _totals_of_known(inp: Inputs, dimension: DataFrame, key: str, keys: list[str]) -> DataFrame:
    """Line counts and sums by ``keys``, for values of ``key`` that ``dimension`` holds.

    Totals per product and week are nearly as many as the lines, which are therefore
    dealt finely by them; others are summed before they are shuffled.
    """
    lines = (with_calendar(inp.lines, inp.weeks).join(dimension.select(key), key, "left_semi")
             .select(key, *keys, "units", "net"))
    if key == "product_id" and "week" in keys:
        lines = dealt_finely(lines, key, *keys)
    return lines.groupBy(key, *keys).agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(F.col("units") < 0, 1)).alias("returns"),
        F.sum("units").alias("units"), F.sum("net").alias("net"))


def store_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, returns, units and net sales per store and week, where it sold.

    A line counts once however often its store id repeats in the store
    table (a semi join against the distinct store ids).
    """
    inp = load_inputs(spark, data_dir)
    out = _totals_of_known(inp, inp.store, "store_id", ["year", "week"])
    return out.select("store_id", "year", "week", "lines", "returns",
                      F.col("units").cast("bigint").alias("sales_units"),
                      to_double("net").alias("net_sales"))


_CAL_LINES = with_ctes(weeks_cte(), LINES_CTE, """
cal_lines AS (SELECT l.*, w.year, w.week FROM lines l JOIN weeks w ON l.date_id = w.date_key)""")

STORE_WEEKLY_TOTALS_SQL = _CAL_LINES + """
SELECT store_id, year, week, count(*) AS lines, count(*) FILTER (WHERE units < 0) AS returns,
       CAST(sum(units) AS BIGINT) AS sales_units, CAST(sum(net) AS DOUBLE) AS net_sales
FROM cal_lines WHERE store_id IN (SELECT store_id FROM store_master)
GROUP BY ALL"""


def store_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and net sales per store and day, where it sold."""
    inp = load_inputs(spark, data_dir)
    out = _totals_of_known(inp, inp.store, "store_id", ["date_key", "year", "week"])
    return _published(out, ["store_id", F.col("date_key").cast("bigint").alias("date_key"),
                            "year", "week"])


STORE_DAILY_TOTALS_SQL = _CAL_LINES + """
SELECT store_id, date_id AS date_key, year, week, count(*) AS lines,
       CAST(sum(units) AS BIGINT) AS sales_units, CAST(sum(net) AS DOUBLE) AS net_sales
FROM cal_lines WHERE store_id IN (SELECT store_id FROM store_master)
GROUP BY ALL"""


def product_weekly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines, units and net sales per product id and week, where it sold."""
    inp = load_inputs(spark, data_dir)
    out = _totals_of_known(inp, inp.product, "product_id", ["year", "week"])
    return _published(out, ["product_id", "year", "week"])


PRODUCT_WEEKLY_TOTALS_SQL = _CAL_LINES + """
SELECT product_id, year, week, count(*) AS lines,
       CAST(sum(units) AS BIGINT) AS sales_units, CAST(sum(net) AS DOUBLE) AS net_sales
FROM cal_lines WHERE product_id IN (SELECT product_id FROM product_master)
GROUP BY ALL"""


# ------------------------------------------------------------------- rankings

def _series_order():
    return [F.col(c).asc_nulls_first() for c in PRODUCT_ATTRS + STORE_ATTRS]


def top_series_per_week(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` series with the highest net sales in each year and week."""
    inp = load_inputs(spark, data_dir)
    sparse = series_week_partials(inp)
    ranked = top_k(sparse, ["year", "week"], [F.col("net").desc()] + _series_order(), k)
    return ranked.select("year", "week", F.col("rank").cast("int").alias("rank"),
                         *PRODUCT_ATTRS, *STORE_ATTRS, to_double("net").alias("net_sales"),
                         F.col("units").cast("bigint").alias("sales_units"))


TOP_SERIES_PER_WEEK_SQL = with_ctes(weeks_cte(), LINES_CTE, ENRICHED_CTE, SPARSE_CTE) + """
SELECT * FROM (
  SELECT year, week, CAST(row_number() OVER (PARTITION BY year, week ORDER BY net DESC,
           division ASC NULLS FIRST, gender ASC NULLS FIRST, category ASC NULLS FIRST,
           country ASC NULLS FIRST, channel ASC NULLS FIRST) AS INTEGER) AS rank,
         division, gender, category, country, channel, CAST(net AS DOUBLE) AS net_sales,
         CAST(units AS BIGINT) AS sales_units
  FROM sparse) WHERE rank <= 10"""


# Limits of the classes A and B, as parts of a hundred of a year's net sales.
CLASS_LIMITS = {"A": 80, "B": 95}


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each year's products by net sales, with their cumulative share and class A, B or C.

    A product belongs to the class in which its better ones end, so the one that
    crosses a limit still has the better class. Products that sold nothing on
    balance are C and have no share. Limits are compared as exact decimals.
    """
    inp = load_inputs(spark, data_dir)
    sums = _totals_of_known(inp, inp.product, "product_id", ["year"])
    ranked = running_total(sums.select("year", "product_id", "net"), "year", [F.col("net").desc(), F.col("product_id")], "net")
    base = ranked.where("net > 0").groupBy("year").agg(F.sum("net").alias("base"))
    held = (F.col("running") - F.col("net")) * 100
    abc = F.when(~(F.col("net") > 0), "C")
    for name, limit in CLASS_LIMITS.items():
        abc = abc.when(held < F.col("base") * limit, name)
    return ranked.join(F.broadcast(base), "year", "left").select(  # a row a year
        "year", "product_id", F.col("rank").cast("bigint").alias("rank"), to_double("net").alias("net_sales"),
        F.when(F.col("net") > 0, to_double("running") / to_double("base")).alias("cumulative_share"),
        abc.otherwise("C").alias("abc_class"))


PRODUCT_ABC_CLASSES_SQL = _CAL_LINES + """,
sums AS (SELECT year, product_id, sum(net) AS net FROM cal_lines
         WHERE product_id IN (SELECT product_id FROM product_master) GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY net DESC, product_id) AS rank,
         sum(net) OVER (PARTITION BY year ORDER BY net DESC, product_id ROWS UNBOUNDED PRECEDING) AS running,
         sum(net) FILTER (WHERE net > 0) OVER (PARTITION BY year) AS base
  FROM sums)
SELECT year, product_id, rank, CAST(net AS DOUBLE) AS net_sales,
       CASE WHEN net > 0 THEN CAST(running AS DOUBLE) / CAST(base AS DOUBLE) END AS cumulative_share,
       CASE WHEN net <= 0 THEN 'C' WHEN (running - net) * 100 < base * 80 THEN 'A'
            WHEN (running - net) * 100 < base * 95 THEN 'B' ELSE 'C' END AS abc_class
FROM ranked"""


def top_stores_per_year(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` stores with the highest resolved net sales in each year."""
    inp = load_inputs(spark, data_dir)
    sums = resolved_sums(inp.lines, inp.weeks, inp.product, inp.store, ["year", "store_id"])
    ranked = top_k(sums, ["year"], [F.col("net").desc(), F.col("store_id").asc()], k)
    return ranked.select("year", F.col("rank").cast("int").alias("rank"), "store_id",
                         F.col("lines").cast("bigint").alias("lines"),
                         F.col("units").cast("bigint").alias("sales_units"),
                         to_double("net").alias("net_sales"))


TOP_STORES_PER_YEAR_SQL = ENRICHED_CTES + """
SELECT * FROM (
  SELECT year, CAST(row_number() OVER (PARTITION BY year ORDER BY sum(net) DESC, store_id ASC)
           AS INTEGER) AS rank,
         store_id, count(*) AS lines, CAST(sum(units) AS BIGINT) AS sales_units,
         CAST(sum(net) AS DOUBLE) AS net_sales
  FROM enriched GROUP BY year, store_id) WHERE rank <= 20"""


def top_products_per_category(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products by units per year, division and category."""
    inp = load_inputs(spark, data_dir)
    sums = resolved_sums(inp.lines, inp.weeks, inp.product, inp.store,
                         ["year", "division", "category", "product_id"])
    ranked = top_k(sums, ["year", "division", "category"],
                   [F.col("units").desc(), F.col("net").desc(), F.col("product_id").asc()], k)
    return ranked.select("year", "division", "category", F.col("rank").cast("int").alias("rank"),
                         "product_id", F.col("units").cast("bigint").alias("sales_units"),
                         to_double("net").alias("net_sales"))


TOP_PRODUCTS_PER_CATEGORY_SQL = ENRICHED_CTES + """
SELECT * FROM (
  SELECT year, division, category,
         CAST(row_number() OVER (PARTITION BY year, division, category
              ORDER BY sum(units) DESC, sum(net) DESC, product_id ASC) AS INTEGER) AS rank,
         product_id, CAST(sum(units) AS BIGINT) AS sales_units, CAST(sum(net) AS DOUBLE) AS net_sales
  FROM enriched GROUP BY year, division, category, product_id) WHERE rank <= 5"""


# ------------------------------------------------------------------- rollups

ROLLUP_LEVELS = [
    ["year"],
    ["year", "division"],
    ["year", "division", "gender"],
    ["year", "division", "gender", "category"],
    ["year", "division", "gender", "category", "country", "channel"],
]


def segment_rollup_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly totals at five levels from division down to the whole series.

    The finest level is summed from the sales once; the coarser levels are
    grouping sets over those (small) series rows, in one pass.
    """
    inp = load_inputs(spark, data_dir)
    attrs = ["division", "gender", "category", "country", "channel"]
    finest = resolved_sums(inp.lines, inp.weeks, inp.product, inp.store, ["year"] + attrs)
    sets = [[F.col(c) for c in level] for level in ROLLUP_LEVELS]
    rolled = finest.groupingSets(sets, *[F.col(c) for c in ["year"] + attrs]).agg(
        F.sum("lines").alias("lines"), F.sum("units").alias("units"), F.sum("net").alias("net"),
        F.grouping_id().alias("_gid"))
    # Number of grouped attributes: count the zero bits of the grouping id
    # (its low bits stand for the attributes, the last one lowest).
    level = sum(F.when(F.col("_gid").bitwiseAND(F.lit(1 << i)) == 0, 1).otherwise(0)
                for i in range(len(attrs)))
    return rolled.select(level.cast("int").alias("level"), "year", *attrs,
                         F.col("lines").cast("bigint").alias("lines"),
                         F.col("units").cast("bigint").alias("sales_units"),
                         to_double("net").alias("net_sales"))


SEGMENT_ROLLUP_YEARLY_SQL = ENRICHED_CTES + """
SELECT CAST((CASE WHEN grouping(division) = 0 THEN 1 ELSE 0 END)
          + (CASE WHEN grouping(gender) = 0 THEN 1 ELSE 0 END)
          + (CASE WHEN grouping(category) = 0 THEN 1 ELSE 0 END)
          + (CASE WHEN grouping(country) = 0 THEN 1 ELSE 0 END)
          + (CASE WHEN grouping(channel) = 0 THEN 1 ELSE 0 END) AS INTEGER) AS level,
       year, division, gender, category, country, channel, count(*) AS lines,
       CAST(sum(units) AS BIGINT) AS sales_units, CAST(sum(net) AS DOUBLE) AS net_sales
FROM enriched
GROUP BY GROUPING SETS ((year), (year, division), (year, division, gender),
                        (year, division, gender, category),
                        (year, division, gender, category, country, channel))"""


def series_first_last_sale_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last week and day with resolved sales of each series (all years).

    Resolved lines are reduced per series and week, then per series.
    """
    inp = load_inputs(spark, data_dir)
    attrs = PRODUCT_ATTRS + STORE_ATTRS
    per_week = (with_calendar(inp.lines, inp.weeks).join(clean_product(inp.product), "product_id")
                .join(clean_store(inp.store), "store_id").groupBy(*attrs, "week")
                .agg(F.min("date_key").alias("lo"), F.max("date_key").alias("hi")))
    out = per_week.groupBy(*attrs).agg(
        F.min("week").alias("first_week"), F.max("week").alias("last_week"),
        F.min("lo").alias("first_date_key"), F.max("hi").alias("last_date_key"),
        F.count(F.lit(1)).alias("active_weeks"))
    return out.select(*attrs, F.col("first_week").cast("int").alias("first_week"),
                      F.col("last_week").cast("int").alias("last_week"),
                      F.col("first_date_key").cast("bigint").alias("first_date_key"),
                      F.col("last_date_key").cast("bigint").alias("last_date_key"),
                      F.col("active_weeks").cast("bigint").alias("active_weeks"))


SERIES_FIRST_LAST_SALE_WEEK_SQL = ENRICHED_CTES + """
SELECT division, gender, category, country, channel, min(week) AS first_week,
       max(week) AS last_week, min(date_key) AS first_date_key, max(date_key) AS last_date_key,
       count(DISTINCT week) AS active_weeks
FROM enriched GROUP BY ALL"""


# -------------------------------------------------------------------- shares

def channel_share_by_country_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of its country's weekly net sales (zero-filled weeks)."""
    inp = load_inputs(spark, data_dir)
    keys = ["country", "channel", "year", "week"]
    partials = resolved_sums(inp.lines, inp.weeks, inp.product, inp.store, keys)
    grid = store_segments(inp.store).crossJoin(F.broadcast(year_weeks(inp.weeks)))
    filled = fill_zeros(partials, grid, keys)
    total = F.sum("net").over(Window.partitionBy("country", "year", "week"))
    out = filled.withColumn("_total", total)
    return out.select(*keys, to_double("net").alias("net_sales"),
                      to_double("_total").alias("country_net_sales"),
                      F.when(F.col("_total") != 0, to_double("net") / to_double("_total"))
                      .alias("share"))


CHANNEL_SHARE_BY_COUNTRY_WEEK_SQL = with_ctes(weeks_cte(), LINES_CTE, ENRICHED_CTE, """
sparse AS (SELECT country, channel, year, week, sum(net) AS net FROM enriched GROUP BY ALL),
grid AS (SELECT * FROM (SELECT DISTINCT trim(country, ' ') AS country, channel FROM store_master)
         CROSS JOIN (SELECT DISTINCT year, week FROM weeks)),
filled AS (
  SELECT g.country, g.channel, g.year, g.week, coalesce(s.net, 0) AS net
  FROM grid g LEFT JOIN sparse s ON g.country IS NOT DISTINCT FROM s.country
   AND g.channel IS NOT DISTINCT FROM s.channel AND g.year = s.year AND g.week = s.week),
totals AS (SELECT *, sum(net) OVER (PARTITION BY country, year, week) AS total FROM filled)""") + """
SELECT country, channel, year, week, CAST(net AS DOUBLE) AS net_sales,
       CAST(total AS DOUBLE) AS country_net_sales,
       CASE WHEN total <> 0 THEN CAST(net AS DOUBLE) / CAST(total AS DOUBLE) END AS share
FROM totals"""


def category_share_of_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly share of each category in its division's net sales, per country."""
    inp = load_inputs(spark, data_dir)
    keys = ["year", "country", "division", "category"]
    sums = resolved_sums(inp.lines, inp.weeks, inp.product, inp.store, keys,
                         sums={"net": F.col("net")})
    group = Window.partitionBy("year", "country", "division")
    ordered = group.orderBy(F.col("net").desc(), F.col("category").asc_nulls_first())
    out = sums.withColumn("_total", F.sum("net").over(group)) \
        .withColumn("rank", F.row_number().over(ordered))
    return out.select(*keys, to_double("net").alias("net_sales"),
                      to_double("_total").alias("division_net_sales"),
                      F.when(F.col("_total") != 0, to_double("net") / to_double("_total"))
                      .alias("share"),
                      F.col("rank").cast("int").alias("rank"))


CATEGORY_SHARE_OF_DIVISION_SQL = ENRICHED_CTES + """,
g AS (SELECT year, country, division, category, sum(net) AS net FROM enriched GROUP BY ALL),
t AS (SELECT *, sum(net) OVER (PARTITION BY year, country, division) AS total,
             row_number() OVER (PARTITION BY year, country, division
                                ORDER BY net DESC, category ASC NULLS FIRST) AS rk FROM g)
SELECT year, country, division, category, CAST(net AS DOUBLE) AS net_sales,
       CAST(total AS DOUBLE) AS division_net_sales,
       CASE WHEN total <> 0 THEN CAST(net AS DOUBLE) / CAST(total AS DOUBLE) END AS share,
       CAST(rk AS INTEGER) AS rank
FROM t"""


# ------------------------------------------------------- prices and returns

def average_selling_price_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net sales per unit for each product segment and week that sold."""
    inp = load_inputs(spark, data_dir)
    keys = PRODUCT_ATTRS + ["year", "week"]
    sums = resolved_sums(inp.lines, inp.weeks, inp.product, inp.store, keys,
                         sums={"units": F.col("units"), "net": F.col("net")})
    return sums.select(*keys, F.col("units").cast("bigint").alias("sales_units"),
                       to_double("net").alias("net_sales"),
                       F.when(F.col("units") != 0, to_double("net") / F.col("units").cast("double"))
                       .alias("avg_unit_price"))


AVERAGE_SELLING_PRICE_WEEKLY_SQL = ENRICHED_CTES + """
SELECT division, gender, category, year, week, CAST(sum(units) AS BIGINT) AS sales_units,
       CAST(sum(net) AS DOUBLE) AS net_sales,
       CASE WHEN sum(units) <> 0 THEN CAST(sum(net) AS DOUBLE) / CAST(sum(units) AS DOUBLE) END
         AS avg_unit_price
FROM enriched GROUP BY ALL"""


def returns_weekly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returned units and value per country, division and week, next to gross sales."""
    inp = load_inputs(spark, data_dir)
    keys = ["country", "division", "year", "week"]
    is_return = F.col("units") < 0
    zero = F.lit(0).cast(MONEY)
    sums = {
        "return_lines": F.when(is_return, 1).otherwise(0).cast("bigint"),
        "returned_units": F.when(is_return, -F.col("units")).otherwise(0).cast("bigint"),
        "returned_net": F.when(is_return, F.abs("net")).otherwise(zero),
        "gross_units": F.when(is_return, 0).otherwise(F.col("units")).cast("bigint"),
        "gross_net": F.when(is_return, zero).otherwise(F.col("net")),
    }
    out = resolved_sums(inp.lines, inp.weeks, inp.product, inp.store, keys, sums=sums)
    return out.select(*keys, F.col("return_lines").cast("bigint").alias("return_lines"),
                      F.col("returned_units").cast("bigint").alias("returned_units"),
                      to_double("returned_net").alias("returned_net_sales"),
                      F.col("gross_units").cast("bigint").alias("gross_units"),
                      to_double("gross_net").alias("gross_net_sales"),
                      F.when(F.col("gross_units") != 0,
                             F.col("returned_units") / F.col("gross_units")).alias("return_rate"))


RETURNS_WEEKLY_SUMMARY_SQL = ENRICHED_CTES + """
SELECT country, division, year, week, count(*) FILTER (WHERE units < 0) AS return_lines,
       CAST(coalesce(sum(-units) FILTER (WHERE units < 0), 0) AS BIGINT) AS returned_units,
       CAST(coalesce(sum(abs(net)) FILTER (WHERE units < 0), 0) AS DOUBLE) AS returned_net_sales,
       CAST(coalesce(sum(units) FILTER (WHERE units >= 0), 0) AS BIGINT) AS gross_units,
       CAST(coalesce(sum(net) FILTER (WHERE units >= 0), 0) AS DOUBLE) AS gross_net_sales,
       CASE WHEN coalesce(sum(units) FILTER (WHERE units >= 0), 0) <> 0
            THEN coalesce(sum(-units) FILTER (WHERE units < 0), 0)
                 / sum(units) FILTER (WHERE units >= 0) END AS return_rate
FROM enriched GROUP BY ALL"""


# ------------------------------------------------------------- calendar views

def season_week_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units, net sales and selling days per year, division and season week."""
    inp = load_inputs(spark, data_dir)
    per_day = resolved_sums(inp.lines, inp.weeks, inp.product, inp.store,
                            ["year", "division", "season_week", "date_key"],
                            sums={"units": F.col("units"), "net": F.col("net")})
    out = per_day.groupBy("year", "division", "season_week").agg(
        F.count(F.lit(1)).alias("days"), F.sum("units").alias("units"), F.sum("net").alias("net"))
    return out.select("year", "division", "season_week", F.col("days").cast("bigint").alias("days"),
                      F.col("units").cast("bigint").alias("sales_units"),
                      to_double("net").alias("net_sales"))


SEASON_WEEK_TOTALS_SQL = ENRICHED_CTES + """
SELECT year, division, season_week, count(DISTINCT date_key) AS days,
       CAST(sum(units) AS BIGINT) AS sales_units, CAST(sum(net) AS DOUBLE) AS net_sales
FROM enriched GROUP BY ALL"""


def weekday_sales_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average daily net sales per day of week (Sunday 1), country and channel."""
    inp = load_inputs(spark, data_dir)
    per_day = resolved_sums(inp.lines, inp.weeks, inp.product, inp.store,
                            ["country", "channel", "date_key"],
                            sums={"units": F.col("units"), "net": F.col("net")})
    dow = F.dayofweek(day_date("date_key")).alias("day_of_week")
    sums = per_day.groupBy("country", "channel", dow).agg(
        F.sum("units").alias("units"), F.sum("net").alias("net"))
    days = inp.calendar.groupBy(dow).agg(F.count(F.lit(1)).alias("days"))
    out = sums.join(F.broadcast(days), "day_of_week")
    return out.select("country", "channel", F.col("day_of_week").cast("int").alias("day_of_week"),
                      F.col("days").cast("bigint").alias("days"),
                      F.col("units").cast("bigint").alias("sales_units"),
                      to_double("net").alias("net_sales"),
                      (to_double("net") / F.col("days")).alias("avg_daily_net_sales"))


WEEKDAY_SALES_PROFILE_SQL = ENRICHED_CTES + """,
d AS (SELECT CAST(dayofweek(DATE '2000-01-01' + CAST(date_key - 1 AS INTEGER)) + 1 AS INTEGER) AS dow,
             count(*) AS days FROM calendar_days GROUP BY 1),
s AS (SELECT country, channel,
             CAST(dayofweek(DATE '2000-01-01' + CAST(date_key - 1 AS INTEGER)) + 1 AS INTEGER) AS dow,
             sum(units) AS units, sum(net) AS net FROM enriched GROUP BY ALL)
SELECT country, channel, s.dow AS day_of_week, d.days, CAST(units AS BIGINT) AS sales_units,
       CAST(net AS DOUBLE) AS net_sales, CAST(net AS DOUBLE) / d.days AS avg_daily_net_sales
FROM s JOIN d USING (dow)"""


# -------------------------------------------------------------- late arrivals

def delay_days(date_id: str = "date_id", received_at: str = "received_at"):
    """Whole days from the sale day to the UTC arrival day."""
    return F.datediff(F.date_from_unix_date((F.unix_micros(F.col(received_at)) / 86_400_000_000).cast("int")),
                      day_date(date_id)).cast("int")


def late_sales_by_week(spark: SparkSession, data_dir: str, late_after_days: int = 7) -> DataFrame:
    """Lines, and lines arriving over ``late_after_days`` days late, per report week."""
    inp = load_inputs(spark, data_dir)
    lines = with_calendar(inp.lines, inp.weeks).withColumn("_delay", delay_days())
    late = F.col("_delay") > late_after_days
    out = lines.groupBy("year", "week").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(late, 1)).alias("late_lines"),
        F.sum(F.when(late, F.col("net")).otherwise(F.lit(0).cast(MONEY))).alias("late_net"),
        F.max("_delay").alias("max_delay_days"))
    return out.select("year", "week", F.col("lines").cast("bigint").alias("lines"),
                      F.col("late_lines").cast("bigint").alias("late_lines"),
                      to_double("late_net").alias("late_net_sales"),
                      (F.col("late_lines") / F.col("lines")).alias("late_share"),
                      F.col("max_delay_days").cast("int").alias("max_delay_days"))


_DELAY_SQL = ("(CAST(received_at AS DATE) - (DATE '2000-01-01' + CAST(date_id - 1 AS INTEGER)))")

LATE_SALES_BY_WEEK_SQL = _CAL_LINES + f""",
d AS (SELECT *, {_DELAY_SQL} AS delay FROM cal_lines)
SELECT year, week, count(*) AS lines, count(*) FILTER (WHERE delay > 7) AS late_lines,
       CAST(coalesce(sum(net) FILTER (WHERE delay > 7), 0) AS DOUBLE) AS late_net_sales,
       count(*) FILTER (WHERE delay > 7) / count(*) AS late_share,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM d GROUP BY ALL"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per whole-day arrival delay, with shares and cumulative shares.

    The grouped result has one row per distinct delay, a few hundred at
    most, so the share windows run over that small result.
    """
    sales = read_table(spark, data_dir, "pos_sales")
    counts = sales.where(F.col("date_id").isNotNull()).groupBy(delay_days().alias("delay_days")) \
        .agg(F.count(F.lit(1)).alias("lines"))
    everything = Window.partitionBy()
    running = Window.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("lines").over(everything)
    return counts.select(
        F.col("delay_days").cast("int").alias("delay_days"),
        F.col("lines").cast("bigint").alias("lines"),
        (F.col("lines") / total).alias("share"),
        (F.sum("lines").over(running) / total).alias("cumulative_share"))


LATE_ARRIVAL_PROFILE_SQL = f"""
WITH c AS (SELECT CAST({_DELAY_SQL} AS INTEGER) AS delay_days, count(*) AS lines
           FROM pos_sales WHERE date_id IS NOT NULL GROUP BY 1)
SELECT delay_days, lines, lines / sum(lines) OVER () AS share,
       sum(lines) OVER (ORDER BY delay_days ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(lines) OVER () AS cumulative_share
FROM c"""


def store_sales_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines and net sales held by each raw store id, ranked by lines.

    Totals come from a one-row aggregate joined back by broadcast, and the
    rank from a distributed global sort, so no step gathers all stores in
    one task.
    """
    inp = load_inputs(spark, data_dir)
    per_store = inp.lines.groupBy("store_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net").alias("net"))
    totals = per_store.agg(F.sum("lines").alias("_all_lines"), F.sum("net").alias("_all_net"))
    joined = per_store.crossJoin(F.broadcast(totals))
    shares = joined.select(
        "store_id", F.col("lines").cast("bigint").alias("lines"),
        (F.col("lines") / F.col("_all_lines")).alias("line_share"),
        to_double("net").alias("net_sales"),
        F.when(F.col("_all_net") != 0, to_double("net") / to_double("_all_net")).alias("net_share"))
    ranked = global_position(shares, [F.col("lines").desc(), F.col("store_id").asc_nulls_last()],
                             "rank")
    return ranked.select("store_id", "lines", "line_share", "net_sales", "net_share", "rank")


STORE_SALES_SHARE_SQL = with_ctes(LINES_CTE) + """,
s AS (SELECT store_id, count(*) AS lines, sum(net) AS net FROM lines GROUP BY store_id)
SELECT store_id, lines, lines / sum(lines) OVER () AS line_share, CAST(net AS DOUBLE) AS net_sales,
       CASE WHEN sum(net) OVER () <> 0 THEN CAST(net AS DOUBLE) / CAST(sum(net) OVER () AS DOUBLE) END
         AS net_share,
       row_number() OVER (ORDER BY lines DESC, store_id ASC NULLS LAST) AS rank
FROM s"""
