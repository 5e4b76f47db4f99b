"""Attributes that change over time: one clean timeline per product, and lookups by day.

A history row covers the days from ``valid_from`` to ``valid_to``, both included; a
null ``valid_to`` means no end, and one before ``valid_from`` covers nothing. On a day
that several rows of a product cover, the one with the latest ``valid_from``
counts. Rows equal in product and ``valid_from`` are copies.

The timeline is worked out from the history alone, which is small next to the
sales. Its rows never overlap, so a line finds at most one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.operators.star import PRODUCT_ATTRS


def _stretches(history: DataFrame) -> DataFrame:
    """Each product's days from its first to its last, cut wherever a row begins or ends.

    ``day`` to ``until`` (null without an end) is a stretch, ``covering`` how many
    rows cover it, and ``attributes`` what counts there.
    """
    rows = (history.where("product_id IS NOT NULL AND (valid_to IS NULL OR valid_to >= valid_from)")
            .groupBy("product_id", "valid_from")
            .agg(F.first(F.struct("valid_to", *PRODUCT_ATTRS)).alias("row"))
            .select("product_id", "valid_from", "row.*"))
    cuts = (rows.select("product_id", F.explode(F.array("valid_from", F.date_add("valid_to", 1))).alias("day"))
            .where("day IS NOT NULL").distinct())
    in_order = Window.partitionBy("product_id").orderBy("day")
    stretches = cuts.withColumn("until", F.date_sub(F.lead("day").over(in_order), 1)).alias("s")
    covers = F.expr("""s.product_id = r.product_id AND r.valid_from <= s.day
                       AND (r.valid_to IS NULL OR r.valid_to >= s.day)""")
    return (stretches.join(rows.alias("r"), covers, "left").groupBy("s.product_id", "s.day", "s.until")
            .agg(F.count("r.valid_from").alias("covering"),
                 F.max_by(F.struct(*[F.col(f"r.{a}") for a in PRODUCT_ATTRS]), "r.valid_from").alias("attributes")))


def timeline(history: DataFrame) -> DataFrame:
    """One row per longest run of days on which a product keeps its attributes.

    Columns as in the history. Days without a covering row belong to no run, and
    nulls are attribute values of their own. A timeline is its own timeline.
    """
    in_order = Window.partitionBy("product_id").orderBy("day")
    before = lambda c: F.lag(c).over(in_order)
    goes_on = (before("attributes").eqNullSafe(F.col("attributes"))
               & (F.date_add(before("until"), 1) == F.col("day")))
    runs = (_stretches(history).where("covering > 0")
            .withColumn("new", F.when(goes_on, 0).otherwise(1))
            .withColumn("run", F.sum("new").over(in_order)))
    open_end = F.max(F.col("until").isNull())
    return (runs.groupBy("product_id", "run")
            .agg(F.min("day").alias("valid_from"), F.when(~open_end, F.max("until")).alias("valid_to"),
                 F.first("attributes").alias("attributes"))
            .select("product_id", "valid_from", "valid_to", "attributes.*"))


def history_faults(history: DataFrame) -> DataFrame:
    """Days of a product that several rows cover (``overlap``) or none between two others (``gap``).

    Columns: ``product_id``, ``fault``, ``first_day`` and ``last_day`` (null without an end).
    """
    return (_stretches(history).where("covering > 1 OR covering = 0 AND until IS NOT NULL")
            .select("product_id", F.when(F.col("covering") > 1, "overlap").otherwise("gap").alias("fault"),
                    F.col("day").alias("first_day"), F.col("until").alias("last_day")))


def with_attributes_of_day(rows: DataFrame, runs: DataFrame, day: Column, shares: int = 16) -> DataFrame:
    """``rows`` with their product's attributes as of ``day``, from a :func:`timeline`.

    Rows without a run are left out. Each product's rows are dealt into ``shares``
    that each meet a copy of its runs, so a product that sells most is not joined
    in one task. Join sums by product and day rather than lines.
    """
    dealt = rows.withColumn("_share", F.pmod(F.xxhash64(*rows.columns), F.lit(shares)).cast("int"))
    copies = runs.withColumnRenamed("product_id", "_product").withColumn(
        "_of", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    found = ((F.col("product_id") == F.col("_product")) & (F.col("_share") == F.col("_of")) & (day >= F.col("valid_from"))
             & (F.col("valid_to").isNull() | (day <= F.col("valid_to"))))
    return dealt.join(copies, found).drop("_share", "_of", "_product", "valid_from", "valid_to")
