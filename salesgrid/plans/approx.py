"""Approximate and sampled views of resolved sales, for fast answers at any volume.

Every estimate here is built from mergeable, bounded-memory aggregates
that Spark combines map-side: HyperLogLog sketches for distinct counts,
quantile sketches (``percentile_approx``) for ranks, and a seeded Bernoulli
sample for totals. Nothing collects the rows of a group in one place, so a
hot store or product costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions.measures import to_double
from salesgrid.operators.star import (SERIES_WEEK, STORE_ATTRS, clean_product, clean_store,
                                      dealt_finely, enrich, resolved_sums, with_calendar)
from salesgrid.plans.common import load_inputs
from salesgrid.plans.sql_blocks import ENRICHED_CTE, LINES_CTE, weeks_cte, with_ctes

HLL_LG_K = 14           # 2^14 registers: about 0.8% relative standard error
QUANTILE_ACCURACY = 10_000  # rank error at most 1/10000 of the group's lines
SAMPLE_SEED = 17


def approx_distinct_products_per_series_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct products per series-week, next to the exact line count.

    Lines are counted per store, product and week first, so the dimensions are
    joined to counts. Each store's products go into a HyperLogLog sketch, and the
    sketches are unioned per series-week. The estimate is capped by the exact
    line count.
    """
    inp = load_inputs(spark, data_dir)
    staged = (with_calendar(inp.lines, inp.weeks, ["year", "week"])
              .groupBy("store_id", "product_id", "year", "week").agg(F.count(F.lit(1)).alias("lines"))
              .join(clean_product(inp.product), "product_id"))
    keys = [c for c in SERIES_WEEK if c not in STORE_ATTRS]
    per_store = staged.groupBy("store_id", *keys).agg(
        F.sum("lines").alias("lines"),
        F.hll_sketch_agg("product_id", HLL_LG_K).alias("sketch"))
    joined = per_store.join(clean_store(inp.store), "store_id")
    per_series = joined.groupBy(*SERIES_WEEK).agg(
        F.sum("lines").alias("exact_lines"), F.hll_union_agg("sketch").alias("sketch"))
    estimate = F.hll_sketch_estimate("sketch").cast("double")
    return per_series.select(*SERIES_WEEK, F.col("exact_lines").cast("bigint").alias("exact_lines"),
                             F.least(estimate, F.col("exact_lines").cast("double"))
                             .alias("distinct_products"))


def approx_net_sales_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line net sales per division and year."""
    inp = load_inputs(spark, data_dir)
    rows = enrich(inp.lines.where("net_valid"), inp.weeks, inp.product, inp.store)
    q = F.percentile_approx(to_double("net"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("division", "year").agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
    return agg.select("division", "year", F.col("lines").cast("bigint").alias("lines"),
                      F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_heavy_hitter_products(spark: SparkSession, data_dir: str,
                                 min_share: float = 0.001) -> DataFrame:
    """Products holding at least ``min_share`` of a year's resolved lines.

    Counts are exact: resolved lines are counted per product and year with
    map-side partial aggregation, so every task holds at most one counter per
    key it sees (spilling if needed) and only counters move through the shuffle. The year totals
    come from the same counts.
    """
    inp = load_inputs(spark, data_dir)
    counts = resolved_sums(inp.lines, inp.weeks, inp.product, inp.store, ["year", "product_id"],
                           sums={"lines": F.lit(1).cast("bigint")})
    totals = counts.groupBy("year").agg(F.sum("lines").alias("_year_lines"))
    shares = counts.join(F.broadcast(totals), "year").select(
        "year", "product_id", F.col("lines").cast("double").alias("lines"),
        (F.col("lines") / F.col("_year_lines")).alias("share"))
    return shares.where(F.col("share") >= min_share)


def approx_distinct_stores_per_product_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct stores that sold each product in each year, with the exact line count.

    The store count is exact: lines are first reduced to one row per (product,
    year, store) with their count, and these rows are counted per product and year.
    They are nearly as many as the lines, which are therefore dealt finely by them.
    """
    inp = load_inputs(spark, data_dir)
    rows = (with_calendar(inp.lines, inp.weeks, ["year"]).join(clean_product(inp.product), "product_id")
            .join(clean_store(inp.store), "store_id").select("product_id", "year", "store_id"))
    per_store = (dealt_finely(rows, "product_id", "year", "store_id")
                 .groupBy("product_id", "year", "store_id").agg(F.count(F.lit(1)).alias("lines")))
    out = per_store.groupBy("product_id", "year").agg(F.sum("lines").alias("lines"), F.count(F.lit(1)).alias("stores"))
    return out.select("product_id", "year", F.col("lines").cast("bigint").alias("lines"),
                      F.col("stores").cast("double").alias("stores"))


def sampled_country_weekly_estimate(spark: SparkSession, data_dir: str,
                                    fraction: float = 0.01, seed: int = SAMPLE_SEED) -> DataFrame:
    """Weekly net sales and lines per country estimated from a seeded sample of lines.

    Each delivered line is kept on its own, also a copy of one sent before. A rerun
    over the same files draws the same. Lines are drawn before any join, so joins and
    sums see only the sample; the sums are scaled by ``1 / fraction``.
    """
    inp = load_inputs(spark, data_dir)
    sample = inp.lines.where(F.rand(seed) < fraction)
    sums = resolved_sums(sample, inp.weeks, inp.product, inp.store, ["country", "year", "week"])
    return sums.select("country", "year", "week",
                       (F.col("lines") / F.lit(fraction)).alias("est_lines"),
                       (to_double("net") / F.lit(fraction)).alias("est_net_sales"))


# Exact answers, used to check the estimates against their bounds.
ENRICHED_CTES = with_ctes(weeks_cte(), LINES_CTE, ENRICHED_CTE)

EXACT_DISTINCT_PRODUCTS_SQL = ENRICHED_CTES + """
SELECT division, gender, category, country, channel, year, week, count(*) AS exact_lines,
       count(DISTINCT product_id) AS distinct_products
FROM enriched GROUP BY ALL"""

EXACT_NET_SALES_RANKS_SQL = ENRICHED_CTES + """
SELECT division, year, CAST(net AS DOUBLE) AS net, count(*) OVER (PARTITION BY division, year) AS n,
       row_number() OVER (PARTITION BY division, year ORDER BY net) AS r
FROM enriched WHERE net_valid"""

EXACT_PRODUCT_SHARES_SQL = ENRICHED_CTES + """
SELECT year, product_id, count(*) AS lines,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM enriched GROUP BY year, product_id"""

EXACT_DISTINCT_STORES_SQL = ENRICHED_CTES + """
SELECT product_id, year, count(*) AS lines, count(DISTINCT store_id) AS stores
FROM enriched GROUP BY ALL"""

EXACT_COUNTRY_WEEKLY_SQL = ENRICHED_CTES + """
SELECT country, year, week, count(*) AS lines, CAST(sum(net) AS DOUBLE) AS net_sales
FROM enriched GROUP BY ALL"""
