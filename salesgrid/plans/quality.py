"""Data-quality views of the report inputs: defects, quarantines and key conflicts.

The report silently drops sales lines whose keys do not resolve, counts a
redelivered line twice, reads junk measure text as 0 and splits a series when
an attribute is spelled two ways. These queries make each of those visible.

Scale. The sales table is scanned once per query. Checks that only count
are aggregated before any join: lines are first summed per
``(store_id, product_id, date_id)`` with map-side partial aggregation, so
the joins to the dimension key sets see one row per key combination instead
of one per line, and the hot web store is spread over its products and days.
Row-level quarantines join each line to the distinct key set of each
dimension; those sets are small and broadcast while under Spark's broadcast
threshold, and otherwise adaptive execution splits the hot store's
partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.functions.measures import is_valid_number, units_value
from salesgrid.functions.text import canonical_text, series_key, strip_spaces
from salesgrid.operators.star import PRODUCT_ATTRS, known_keys
from salesgrid.sources.tables import read_table
from salesgrid.plans.sql_blocks import valid

SALES_COLUMNS = ["sale_id", "net_sales", "sales_units", "store_id", "date_id", "product_id",
                 "received_at"]
# Dimension attributes checked for spelling variants, in output order.
VARIANT_ATTRIBUTES = [("product_master", "division"), ("product_master", "gender"),
                      ("product_master", "category"), ("store_master", "channel"),
                      ("store_master", "country")]


def _key_flags(lines: DataFrame, spark: SparkSession, data_dir: str) -> DataFrame:
    """``lines`` with ``store_ok``, ``product_ok`` and ``date_ok`` flags (exact matches)."""
    stores = known_keys(read_table(spark, data_dir, "store_master"), "store_id", "_s")
    products = known_keys(read_table(spark, data_dir, "product_master"), "product_id", "_p")
    days = known_keys(read_table(spark, data_dir, "calendar_days"), "date_key", "_d")
    flagged = (lines
               .join(stores, lines["store_id"] == stores["_s"], "left")
               .join(products, lines["product_id"] == products["_p"], "left")
               .join(F.broadcast(days), lines["date_id"] == days["_d"], "left"))
    return flagged.select(*lines.columns,
                          F.col("_s").isNotNull().alias("store_ok"),
                          F.col("_p").isNotNull().alias("product_ok"),
                          F.col("_d").isNotNull().alias("date_ok"))


# ------------------------------------------------------------- quality profile

PROFILE_CHECKS = ["rows", "redelivered", "units_invalid", "net_invalid", "store_null",
                  "store_unknown", "product_null", "product_unknown", "date_null",
                  "date_unknown", "returns", "resolved"]


def sales_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many sales lines carry each kind of defect, and their share of all lines.

    Line counts are aggregated per key combination first (one shuffle of
    partial counts), then the combinations are flagged against the
    dimension keys. Redelivered copies are counted per sale id.
    """
    sales = read_table(spark, data_dir, "pos_sales")
    combos = sales.groupBy("store_id", "product_id", "date_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(~is_valid_number("sales_units"), 1)).alias("units_invalid"),
        F.count(F.when(~is_valid_number("net_sales"), 1)).alias("net_invalid"),
        F.count(F.when(units_value("sales_units") < 0, 1)).alias("returns"))
    flagged = _key_flags(combos, spark, data_dir)

    def rows_where(cond: Column) -> Column:
        return F.sum(F.when(cond, F.col("rows")).otherwise(0))

    counts = flagged.agg(
        F.sum("rows").alias("rows"),
        F.sum("units_invalid").alias("units_invalid"),
        F.sum("net_invalid").alias("net_invalid"),
        rows_where(F.col("store_id").isNull()).alias("store_null"),
        rows_where(F.col("store_id").isNotNull() & ~F.col("store_ok")).alias("store_unknown"),
        rows_where(F.col("product_id").isNull()).alias("product_null"),
        rows_where(F.col("product_id").isNotNull() & ~F.col("product_ok"))
        .alias("product_unknown"),
        rows_where(F.col("date_id").isNull()).alias("date_null"),
        rows_where(F.col("date_id").isNotNull() & ~F.col("date_ok")).alias("date_unknown"),
        F.sum("returns").alias("returns"),
        rows_where(F.col("store_ok") & F.col("product_ok") & F.col("date_ok")).alias("resolved"))
    redelivered = sales.groupBy("sale_id").agg(F.count(F.lit(1)).alias("n")).agg(
        F.sum(F.col("n") - 1).alias("redelivered"))
    wide = counts.crossJoin(redelivered)
    pairs = ", ".join(f"'{c}', CAST(coalesce({c}, 0) AS BIGINT)" for c in PROFILE_CHECKS)
    long = wide.select(F.expr(f"stack({len(PROFILE_CHECKS)}, {pairs}) AS (check, bad_rows)"),
                       F.col("rows").alias("_all"))
    return long.select("check", "bad_rows",
                       F.when(F.col("_all") > 0, F.col("bad_rows") / F.col("_all"))
                       .alias("share"))


def profile_over_limits(profile: DataFrame, limits: dict[str, float]) -> DataFrame:
    """Profile rows whose share passes its configured limit; empty when the run is clean."""
    limit_rows = profile.sparkSession.createDataFrame(
        list(limits.items()), "check string, max_share double")
    return profile.join(F.broadcast(limit_rows), "check").where(
        F.col("share") > F.col("max_share"))


def write_quality_profile(spark: SparkSession, data_dir: str, path: str,
                          limits: dict[str, float] | None = None) -> DataFrame:
    """Write this run's profile as a parquet table at ``path`` and flag it.

    Returns the checks over their limits (read from the written table, so
    the sales are scanned once); a caller fails or alerts on a non-empty
    result.
    """
    sales_quality_profile(spark, data_dir).write.mode("overwrite").parquet(path)
    written = spark.read.parquet(path)
    return profile_over_limits(written, limits or {})


# --------------------------------------------------------------- quarantines

def orphan_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales lines the report drops: a key that is null or matches no dimension row."""
    sales = read_table(spark, data_dir, "pos_sales")
    flagged = _key_flags(sales.select(*SALES_COLUMNS), spark, data_dir)
    return flagged.where(~(F.col("store_ok") & F.col("product_ok") & F.col("date_ok")))


def quarantine_orphan_lines(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the unresolvable sales lines to their own parquet table at ``path``."""
    orphan_sales_lines(spark, data_dir).write.mode("overwrite").parquet(path)


def redelivered_sale_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale ids delivered more than once, with their copy count and arrival span.

    Copies are identical when the smallest and the largest whole row of the
    sale id are equal (null-safe), which needs no distinct count.
    """
    sales = read_table(spark, data_dir, "pos_sales")
    row = F.struct(*SALES_COLUMNS)
    per_id = sales.groupBy("sale_id").agg(
        F.count(F.lit(1)).alias("copies"), F.min(row).alias("_lo"), F.max(row).alias("_hi"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"))
    return per_id.where(F.col("copies") > 1).select(
        "sale_id", F.col("copies").cast("bigint").alias("copies"),
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
        "first_received_at", "last_received_at")


def unparsable_measure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct measure texts that are not numbers, per measure, with their line counts."""
    sales = read_table(spark, data_dir, "pos_sales")
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("raw_text"),
                               is_valid_number(m).alias("ok"))
                      for m in ("net_sales", "sales_units")])
    texts = sales.select(F.inline(pairs)).where(~F.col("ok"))
    return texts.groupBy("measure", "raw_text").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"))


# -------------------------------------------------------------- dimensions

def _key_conflicts(df: DataFrame, dimension: str, key: str, attrs: list[str]) -> DataFrame:
    versions = df.groupBy(key, *attrs).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(key).agg(F.sum("_n").alias("rows"),
                                        F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("rows") > 1).select(
        F.lit(dimension).alias("dimension"), F.col(key).alias("id"),
        F.col("rows").cast("bigint").alias("rows"),
        F.col("versions").cast("bigint").alias("versions"),
        (F.col("versions") > 1).alias("conflict"))


def dimension_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and store ids on several dimension rows: plain repeats or conflicting attributes."""
    product = read_table(spark, data_dir, "product_master")
    store = read_table(spark, data_dir, "store_master")
    return _key_conflicts(product, "product", "product_id", PRODUCT_ATTRS).unionByName(
        _key_conflicts(store, "store", "store_id", ["channel", "country"]))


def attribute_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute values spelled differently that mean the same, which split series.

    Rows are counted per distinct raw value first; the canonical form (NFC,
    trimmed, upper case) is then computed once per distinct value.
    """
    out = None
    for table, attr in VARIANT_ATTRIBUTES:
        raw = (read_table(spark, data_dir, table).where(F.col(attr).isNotNull())
               .groupBy(F.col(attr).alias("raw")).agg(F.count(F.lit(1)).alias("_rows")))
        groups = raw.select(F.lit(attr).alias("attribute"),
                            canonical_text("raw").alias("canonical"), "_rows")
        out = groups if out is None else out.unionByName(groups)
    grouped = out.groupBy("attribute", "canonical").agg(
        F.count(F.lit(1)).cast("bigint").alias("variants"),
        F.sum("_rows").cast("bigint").alias("rows"))
    return grouped.where(F.col("variants") > 1)


def series_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Series keys shared by different series, whose output folders would merge.

    Nulls are skipped when the key is built and values may contain the
    separator, so different attribute tuples can give one key.
    """
    product = read_table(spark, data_dir, "product_master").select(*PRODUCT_ATTRS).distinct()
    store = read_table(spark, data_dir, "store_master").select(
        strip_spaces("country").alias("country"), "channel").distinct()
    years = read_table(spark, data_dir, "calendar_days").select("year").distinct()
    series = product.crossJoin(store).crossJoin(F.broadcast(years))
    keyed = series.select(series_key().alias("unique_id"), *PRODUCT_ATTRS, "country",
                          "channel", "year").distinct()
    counted = keyed.groupBy("unique_id").agg(F.count(F.lit(1)).cast("bigint").alias("series"))
    return counted.where(F.col("series") > 1)


def calendar_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of calendar checks; the run fails when day keys are not a gap-free run."""
    cal = read_table(spark, data_dir, "calendar_days")
    season_ok = F.col("season_week").isin([str(i) for i in range(1, 14)])
    stats = cal.agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("date_key").alias("distinct_keys"),
        F.min("date_key").alias("min_key"), F.max("date_key").alias("max_key"),
        F.count_distinct("year").alias("years"),
        F.count(F.when(~F.coalesce(season_ok, F.lit(False)), 1)).alias("season_week_bad"))
    missing = F.col("max_key") - F.col("min_key") + 1 - F.col("distinct_keys")
    stats = stats.withColumn("missing_keys", missing)
    ok = (F.col("missing_keys") == 0) & (F.col("rows") == F.col("distinct_keys"))
    fail = F.raise_error(F.lit("calendar_days is not a gap-free run of distinct day keys"))
    # As a filter, the check also runs where no column is asked for.
    return stats.where(F.when(ok, F.lit(True)).otherwise(fail.cast("boolean"))).select(
        *[F.col(c).cast("bigint").alias(c) for c in
          ["rows", "distinct_keys", "min_key", "max_key", "missing_keys", "years",
           "season_week_bad"]],
        F.lit(True).alias("contiguous"))


# ------------------------------------------------- DuckDB reference statements

_FLAGGED_SQL = """
flagged AS (
  SELECT p.*,
         p.store_id IN (SELECT store_id FROM store_master) IS TRUE AS store_ok,
         p.product_id IN (SELECT product_id FROM product_master) IS TRUE AS product_ok,
         p.date_id IN (SELECT date_key FROM calendar_days) IS TRUE AS date_ok
  FROM pos_sales p)"""

SALES_QUALITY_PROFILE_SQL = f"""
WITH {_FLAGGED_SQL},
c AS (
  SELECT count(*) AS rows,
         count(*) - count(DISTINCT sale_id) AS redelivered,
         count(*) FILTER (WHERE NOT {valid('sales_units')}) AS units_invalid,
         count(*) FILTER (WHERE NOT {valid('net_sales')}) AS net_invalid,
         count(*) FILTER (WHERE store_id IS NULL) AS store_null,
         count(*) FILTER (WHERE store_id IS NOT NULL AND NOT store_ok) AS store_unknown,
         count(*) FILTER (WHERE product_id IS NULL) AS product_null,
         count(*) FILTER (WHERE product_id IS NOT NULL AND NOT product_ok) AS product_unknown,
         count(*) FILTER (WHERE date_id IS NULL) AS date_null,
         count(*) FILTER (WHERE date_id IS NOT NULL AND NOT date_ok) AS date_unknown,
         count(*) FILTER (WHERE {valid('sales_units')}
                          AND TRY_CAST(trim(sales_units, ' ') AS DECIMAL(38,6)) < 0) AS returns,
         count(*) FILTER (WHERE store_ok AND product_ok AND date_ok) AS resolved
  FROM flagged)
SELECT "check", CAST(bad_rows AS BIGINT) AS bad_rows, bad_rows / (SELECT rows FROM c) AS share
FROM (UNPIVOT c ON {', '.join(PROFILE_CHECKS)} INTO NAME "check" VALUE bad_rows)"""

ORPHAN_SALES_LINES_SQL = f"""
WITH {_FLAGGED_SQL}
SELECT * FROM flagged WHERE NOT (store_ok AND product_ok AND date_ok)"""

REDELIVERED_SALE_LINES_SQL = """
SELECT sale_id, count(*) AS copies,
       count(DISTINCT (sale_id, net_sales, sales_units, store_id, date_id, product_id,
                       received_at)) = 1 AS identical,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM pos_sales GROUP BY sale_id HAVING count(*) > 1"""

UNPARSABLE_MEASURE_VALUES_SQL = f"""
SELECT 'net_sales' AS measure, net_sales AS raw_text, count(*) AS lines
FROM pos_sales WHERE NOT {valid('net_sales')} GROUP BY ALL
UNION ALL
SELECT 'sales_units', sales_units, count(*)
FROM pos_sales WHERE NOT {valid('sales_units')} GROUP BY ALL"""

DIMENSION_KEY_CONFLICTS_SQL = """
SELECT 'product' AS dimension, product_id AS id, count(*) AS rows,
       count(DISTINCT (division, gender, category)) AS versions,
       count(DISTINCT (division, gender, category)) > 1 AS conflict
FROM product_master GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'store', store_id, count(*), count(DISTINCT (channel, country)),
       count(DISTINCT (channel, country)) > 1
FROM store_master GROUP BY store_id HAVING count(*) > 1"""


def _canonical_sql(col: str) -> str:
    return f"upper(trim(nfc_normalize({col}), ' \t'))"


ATTRIBUTE_VARIANT_GROUPS_SQL = " UNION ALL ".join(
    f"""SELECT '{attr}' AS attribute, {_canonical_sql(attr)} AS canonical,
       count(DISTINCT {attr}) AS variants, count(*) AS rows
FROM {table} WHERE {attr} IS NOT NULL GROUP BY 2 HAVING count(DISTINCT {attr}) > 1"""
    for table, attr in VARIANT_ATTRIBUTES)

SERIES_KEY_COLLISIONS_SQL = """
WITH series AS (
  SELECT DISTINCT p.division, p.gender, p.category, s.country, s.channel, y.year
  FROM (SELECT DISTINCT division, gender, category FROM product_master) p
  CROSS JOIN (SELECT DISTINCT trim(country, ' ') AS country, channel FROM store_master) s
  CROSS JOIN (SELECT DISTINCT year FROM calendar_days) y)
SELECT concat_ws('-', division, country, category, gender, channel, CAST(year AS VARCHAR))
         AS unique_id, count(*) AS series
FROM series GROUP BY 1 HAVING count(*) > 1"""

CALENDAR_INTEGRITY_CHECK_SQL = """
SELECT count(*) AS rows, count(DISTINCT date_key) AS distinct_keys, min(date_key) AS min_key,
       max(date_key) AS max_key,
       max(date_key) - min(date_key) + 1 - count(DISTINCT date_key) AS missing_keys,
       count(DISTINCT year) AS years,
       count(*) FILTER (WHERE season_week NOT IN ('1','2','3','4','5','6','7','8','9','10','11',
                                                  '12','13')) AS season_week_bad,
       max(date_key) - min(date_key) + 1 = count(DISTINCT date_key)
         AND count(*) = count(DISTINCT date_key) AS contiguous
FROM calendar_days"""
