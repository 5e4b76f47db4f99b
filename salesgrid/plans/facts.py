"""One fact table from both sales feeds: each sale once, with repaired keys and typed measures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions.measures import is_valid_count, is_valid_number, number_value, units_value, without_thousands
from salesgrid.functions.text import strip_spaces
from salesgrid.operators.star import dealt_finely, known_keys
from salesgrid.sources.exports import parse_export_lines
from salesgrid.sources.tables import Star, load_star, read_export_lines

PRODUCT_ID_DIGITS = 14
_TAKEN = ["source", "store_id", "product_id", "date_id", "sales_units", "net_sales"]


def repaired_product_id(c: Column | str) -> Column:
    """The id without outer spaces, with the leading zeros that a number has lost."""
    text = strip_spaces(c)
    return F.when(text.rlike(f"^[0-9]{{1,{PRODUCT_ID_DIGITS - 1}}}\\z"), F.lpad(text, PRODUCT_ID_DIGITS, "0")).otherwise(text)


def each_sale_once(sales: DataFrame, records: DataFrame) -> DataFrame:
    """One row per sale id of point-of-sale lines and export records.

    A point-of-sale line wins over records; among these the first to arrive, then
    the first by file name and line. Rows without a sale id are left out.
    """
    nothing = lambda kind: F.lit(None).cast(kind)
    lines = sales.withColumns({"source": F.lit("pos"), "file_name": nothing("string"), "line_no": nothing("long")})
    both = lines.select("sale_id", "received_at", "file_name", "line_no", *_TAKEN).unionByName(
        records.withColumn("source", F.lit("export")).select("sale_id", "received_at", "file_name", "line_no", *_TAKEN))
    order = F.struct((F.col("source") == "export").alias("later"), "received_at", "file_name", "line_no")
    return (dealt_finely(both.where("sale_id IS NOT NULL"), "sale_id").groupBy("sale_id")
            .agg(F.min_by(F.struct(*_TAKEN), order).alias("sale")).select("sale_id", "sale.*"))


def typed_facts(sales: DataFrame, star: Star) -> DataFrame:
    """Sales with repaired keys and numbers, and whether each key is known to the dimensions.

    Thousands may be parted by commas. Text that is no number gives null, not 0.
    """
    units, net = without_thousands("sales_units"), without_thousands("net_sales")
    facts = sales.select(
        "sale_id", "source", strip_spaces("store_id").alias("store_id"),
        repaired_product_id("product_id").alias("product_id"), "date_id",
        F.when(is_valid_count(units), units_value(units)).alias("sales_units"),
        F.when(is_valid_number(net), number_value(net)).alias("net_sales"))
    for name, table, key, column in (("store_known", star.store, "store_id", "store_id"),
                                     ("product_known", star.product, "product_id", "product_id"),
                                     ("date_known", star.calendar, "date_key", "date_id")):
        known = known_keys(table, key, "_known")
        facts = (facts.join(known, F.col(column) == F.col("_known"), "left")
                 .withColumn(name, F.col("_known").isNotNull()).drop("_known"))
    return facts


def conformed_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales fact table of both feeds; sales with unknown keys stay, marked as such."""
    star = load_star(spark, data_dir)
    return typed_facts(each_sale_once(star.sales, parse_export_lines(read_export_lines(spark, data_dir))), star)


def write_sales_facts(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the facts to ``path``/facts, and export records without a sale id to ``path``/unnamed."""
    conformed_sales_facts(spark, data_dir).write.mode("overwrite").parquet(f"{path}/facts")
    (parse_export_lines(read_export_lines(spark, data_dir)).where("sale_id IS NULL")
     .write.mode("overwrite").parquet(f"{path}/unnamed"))
