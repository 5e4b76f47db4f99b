"""Joins of sales lines to the calendar, product and store dimensions.

Keys match by exact text: a store id with a trailing space or a product id
that lost its leading zeros resolves to nothing, and a null key never
matches. Dimension rows are not deduplicated, so a repeated product or store
row counts its matching sales once per row.

Join strategy. The calendar is one row per day (366 a year) and is always
broadcast. Product and store tables grow with the business; they are joined
without hints, so Spark broadcasts them only while their size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles, with
adaptive execution splitting skewed keys. Aggregating queries go through
:func:`resolved_sums`, which sums resolved lines by the columns asked for before it
shuffles them: the hot web store then contributes a row per group and task
instead of a tenth of all lines.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.functions.measures import (is_valid_count, is_valid_number, money_value, number_value, to_double,
                                          units_value)
from salesgrid.functions.text import strip_spaces

PRODUCT_ATTRS = ["division", "gender", "category"]
STORE_ATTRS = ["country", "channel"]
SERIES = ["division", "gender", "category", "country", "channel", "year"]
SERIES_WEEK = SERIES + ["week"]


def clean_store(store: DataFrame) -> DataFrame:
    """Store rows with the country stripped of U+0020 spaces; nothing else changes."""
    return store.select("store_id", "channel", strip_spaces("country").alias("country"))


def clean_product(product: DataFrame) -> DataFrame:
    """Product rows as the report uses them: copied, no trimming or case change."""
    return product.select("product_id", "division", "gender", "category")


def sales_lines(sales: DataFrame) -> DataFrame:
    """Typed sales lines.

    Adds ``units`` (bigint) and ``net`` (exact decimal) measure values, and
    ``units_valid`` / ``net_valid`` flags; keys and raw texts are kept.
    """
    return sales.select(
        "sale_id", "net_sales", "sales_units", "store_id", "date_id", "product_id", "received_at",
        units_value("sales_units").alias("units"),
        money_value("net_sales").alias("net"),
        is_valid_count("sales_units").alias("units_valid"),
        is_valid_number("net_sales").alias("net_valid"),
    )


def clean_sales_table(sales: DataFrame) -> DataFrame:
    """The published form of typed sales lines."""
    lines = sales_lines(sales)
    return lines.select(
        "sale_id", "store_id", "product_id", "date_id",
        F.col("units").alias("sales_units"),
        number_value("net_sales").alias("net_sales"),
        "units_valid", "net_valid", "received_at")


def calendar_side(weeks: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The broadcast calendar side of a join, keyed by ``date_id``."""
    columns = columns or ["year", "week"]
    return F.broadcast(weeks.select(F.col("date_key").alias("date_id"), *columns))


def with_calendar(lines: DataFrame, weeks: DataFrame, columns: list[str] | None = None,
                  keep_date_key: bool = True) -> DataFrame:
    """Lines that fall on a calendar day, with the day's week columns."""
    joined = lines.join(calendar_side(weeks, columns), "date_id")
    if keep_date_key:
        joined = joined.withColumn("date_key", F.col("date_id"))
    return joined


def enrich(lines: DataFrame, weeks: DataFrame, product: DataFrame, store: DataFrame) -> DataFrame:
    """Line-level resolved sales: one row per line and matching dimension rows."""
    joined = (with_calendar(lines, weeks)
              .join(clean_product(product), "product_id")
              .join(clean_store(store), "store_id"))
    return joined


def enriched_sales_table(lines: DataFrame, weeks: DataFrame, product: DataFrame,
                         store: DataFrame) -> DataFrame:
    """The published form of resolved sales lines."""
    return enrich(lines, weeks, product, store).select(
        "sale_id", "store_id", "product_id", "date_key", "year", "week",
        "division", "gender", "category", "country", "channel",
        F.col("units").alias("sales_units"), to_double("net").alias("net_sales"))


def base_sums() -> dict[str, Column]:
    """Line count, units and exact net sales: the report's additive measures."""
    return {"lines": F.lit(1).cast("bigint"), "units": F.col("units"), "net": F.col("net")}


def dealt_finely(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` into small partitions, for totals with nearly as many groups as rows.

    Such totals save hardly a row before a shuffle, but hold a whole input split of groups in
    memory. Here a task holds a few, because adaptive execution does not merge these
    partitions. There are four for each of the session's shuffle partitions, but no more
    than 200 if these are fewer: up to that number Spark writes rows straight to files.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(parts, min(4 * parts, 200)), *keys)


def resolved_sums(lines: DataFrame, weeks: DataFrame, product: DataFrame | None,
                  store: DataFrame | None, by: list[str],
                  sums: Mapping[str, Column] | None = None,
                  calendar_columns: list[str] | None = None) -> DataFrame:
    """Additive totals of resolved lines grouped by ``by``.

    ``sums`` maps output names to line-level expressions to add up; the
    default is ``lines``, ``units`` and ``net``. Lines meet the dimensions first:
    sums per product, store and week would be nearly as many as the lines. What is
    summed by ``by`` before the shuffle is far less. Pass
    ``product=None`` or ``store=None`` to skip that dimension (then a line
    counts once, whatever its repeats in the skipped table).
    """
    sums = dict(sums or base_sums())
    cal_cols = calendar_columns or [c for c in ("year", "week", "season_week", "day_of_month")
                                    if c in by]
    rows = (lines.join(calendar_side(weeks, cal_cols), "date_id")
            .withColumn("date_key", F.col("date_id"))
            .select("*", *[expression.alias(f"_{m}") for m, expression in sums.items()]))
    if product is not None:
        rows = rows.join(clean_product(product), "product_id")
    if store is not None:
        rows = rows.join(clean_store(store), "store_id")
    return rows.groupBy(*by).agg(*[F.sum(f"_{m}").alias(m) for m in sums])


def known_keys(df: DataFrame, key: str, alias: str) -> DataFrame:
    """Distinct non-null keys of a dimension, for semi and anti joins."""
    return df.select(F.col(key).alias(alias)).where(F.col(alias).isNotNull()).distinct()
