"""The cleaned star in one build: dimensions with one row per key, typed facts, quarantine, and a report from it.

Tables under the mart's folder:

- ``product``, ``store``: one row per id, with attributes in one spelling
- ``calendar``: one row per day, with its report week
- ``sales``: each sale of both feeds once, parted by ``status``: ``known``, or
  ``quarantined`` with the ``reason`` why it belongs to no store, product or day
- ``rejected_lines``: export lines that are no records, with the reason

A build replaces all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions.measures import MONEY, to_double
from salesgrid.functions.text import canonical_text
from salesgrid.operators.star import PRODUCT_ATTRS, SERIES_WEEK, STORE_ATTRS, dealt_finely
from salesgrid.operators.weeks import label_weeks
from salesgrid.plans.facts import each_sale_once, typed_facts
from salesgrid.session import scratch_path
from salesgrid.sources.exports import malformed_export_lines, parse_export_lines
from salesgrid.sources.tables import load_star, read_export_lines, read_table

INPUTS = ["pos_sales", "sales_export_lines", "product_master", "store_master", "calendar_days"]
UNKNOWN = "UNKNOWN"


def one_spelling(attribute: str) -> Column:
    """An attribute without differences of case, outer white space and Unicode form; ``UNKNOWN`` if nothing is left."""
    text = canonical_text(attribute)
    return F.when(text != "", text).otherwise(UNKNOWN)


def conformed_dimension(rows: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """One row per non-null ``key`` with the attributes that most of its rows give.

    Ties go to the smallest attributes, column by column.
    """
    given = (rows.where(F.col(key).isNotNull()).select(key, F.struct(*[one_spelling(a).alias(a) for a in attributes]).alias("given"))
             .groupBy(key, "given").agg(F.count(F.lit(1)).alias("rows")))
    return given.groupBy(key).agg(F.min_by("given", F.struct(-F.col("rows"), "given")).alias("given")).select(key, "given.*")


def require_inputs(spark: SparkSession, data_dir: str) -> None:
    """Raise an error that names the first input table that is missing or empty."""
    for name in INPUTS:
        if read_table(spark, data_dir, name).isEmpty():
            raise ValueError(f"input table {name} is empty")


def build_mart(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the mart's tables to ``path``, replacing those of an earlier build."""
    require_inputs(spark, data_dir)
    star, export_lines = load_star(spark, data_dir), read_export_lines(spark, data_dir)
    facts = typed_facts(each_sale_once(star.sales, parse_export_lines(export_lines)), star)
    known = ["store_known", "product_known", "date_known"]
    reason = F.concat_ws(", ", *[F.when(~F.col(k), F.lit(f"unknown {k.removesuffix('_known')}")) for k in known])
    facts = facts.select("*", F.when(reason != "", reason).alias("reason"),
                         F.when(reason != "", "quarantined").otherwise("known").alias("status")).drop(*known)
    tables = {
        "product": conformed_dimension(star.product, "product_id", PRODUCT_ATTRS),
        "store": conformed_dimension(star.store, "store_id", STORE_ATTRS),
        "calendar": label_weeks(star.calendar.dropDuplicates(["date_key"])),
        "rejected_lines": malformed_export_lines(export_lines),
    }
    for name, table in tables.items():
        table.write.mode("overwrite").parquet(f"{path}/{name}")
    facts.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("status").parquet(f"{path}/sales")


def mart_report(spark: SparkSession, path: str) -> DataFrame:
    """Lines, units and net sales per series and week, from the tables of a mart.

    Facts lie in no order of time, so a task that reads them meets nearly as many series and weeks as facts;
    they are dealt finely by these.
    """
    read = lambda name: spark.read.parquet(f"{path}/{name}")
    days = F.broadcast(read("calendar").select(F.col("date_key").alias("date_id"), "year", "week"))
    facts = read("sales").where("status = 'known'").select(
        "store_id", "product_id", "date_id", F.lit(1).alias("lines"), F.coalesce("sales_units", F.lit(0)).alias("sales_units"),
        F.coalesce(F.col("net_sales").cast(MONEY), F.lit(0).cast(MONEY)).alias("net"))
    rows = facts.join(days, "date_id").join(read("product"), "product_id").join(read("store"), "store_id")
    rows = dealt_finely(rows.select(*SERIES_WEEK, "lines", "sales_units", "net"), *SERIES_WEEK)
    return rows.groupBy(*SERIES_WEEK).agg(*[F.sum(m).alias(m) for m in ("lines", "sales_units", "net")]).select(
        *SERIES_WEEK, "lines", F.col("sales_units").cast("bigint").alias("sales_units"), to_double("net").alias("net_sales"))


def sales_mart_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart in a new folder and report from it."""
    path = scratch_path(spark, "mart")
    build_mart(spark, data_dir, path)
    return mart_report(spark, path)
