"""Learned views of the weekly sales: a demand forecast per series and store clusters.

Both train with Spark ML on features built by window functions and eager
aggregates, so training data never leaves the cluster: linear regression
solves its normal equations with one distributed pass, and k-means runs
its rounds as distributed aggregations over the store features.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.functions.measures import to_double
from salesgrid.operators.star import resolved_sums
from salesgrid.plans.common import load_inputs
from salesgrid.plans.series import ATTRS, dense_rows

HORIZONS = 4          # weeks ahead to forecast
LAGS = 4              # recent weeks used as features
LONG_WINDOW = 13      # weeks in the long trailing mean (one season)
CLUSTERS = 4
SEED = 7


# ------------------------------------------------------------------ forecast

def weekly_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per series (five attributes) and week; a week split by New Year is summed."""
    return dense_rows(spark, data_dir).select("series.*", "week", "sales_units").groupBy(*ATTRS, "week").agg(
        F.sum("sales_units").cast("double").alias("units"))


def forecast_features(units: DataFrame) -> DataFrame:
    """Per series and week: recent units, long mean, and the units ``h`` weeks later."""
    w = Window.partitionBy(*ATTRS).orderBy("week")
    cols = [F.lag("units", i).over(w).alias(f"lag_{i}") for i in range(1, LAGS)]
    long_mean = F.avg("units").over(w.rowsBetween(-(LONG_WINDOW - 1), 0)).alias("mean_long")
    targets = [F.lead("units", h).over(w).alias(f"target_{h}") for h in range(1, HORIZONS + 1)]
    return units.select(*ATTRS, "week", F.col("units").alias("lag_0"), *cols, long_mean, *targets,
                        F.row_number().over(w).alias("_n"))


FEATURES = [f"lag_{i}" for i in range(LAGS)] + ["mean_long"]


def demand_forecast(units: DataFrame, origin_week: int | None = None) -> DataFrame:
    """Forecast units for the ``HORIZONS`` weeks after ``origin_week`` (default: the last week).

    One linear model per horizon is trained on every series-week before the
    origin whose target week is at or before the origin, so nothing after
    the origin is seen.
    """
    feats = forecast_features(units)
    last = units.agg(F.max("week")).first()[0] if origin_week is None else origin_week
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        feats.where(F.col("_n") >= LAGS)).persist()
    origin = assembled.where(F.col("week") == last)
    out = None
    for h in range(1, HORIZONS + 1):
        train = assembled.where((F.col("week") + h <= last) & F.col(f"target_{h}").isNotNull())
        model = LinearRegression(featuresCol="features", labelCol=f"target_{h}", regParam=0.1,
                                 elasticNetParam=0.0, solver="normal").fit(train)
        pred = model.transform(origin).select(
            *ATTRS, F.col("week").alias("origin_week"), F.lit(h).alias("horizon"),
            (F.col("week") + h).alias("target_week"),
            F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_units"))
        out = pred if out is None else out.unionByName(pred)
    return out


def weekly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next weeks' units per series, learned from the weekly history of all series."""
    return demand_forecast(weekly_units(spark, data_dir))


# ---------------------------------------------------------------- clustering

def _values(df: DataFrame, column: str) -> list[str]:
    """The different values of an attribute, whatever their case and outer spaces."""
    value = F.upper(F.btrim(F.col(column)))
    return [r.value for r in df.select(value.alias("value")).distinct().where("value <> ''").orderBy("value").collect()]


def store_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per store: share of net sales by division, channel flags and mean weekly net sales."""
    inp = load_inputs(spark, data_dir)
    division = F.upper(F.btrim(F.col("division")))
    lines = inp.lines
    by_div = resolved_sums(lines, inp.weeks, inp.product.withColumn("division", division),
                           None, ["store_id", "division"])
    weeks = resolved_sums(lines, inp.weeks, None, None, ["store_id", "year", "week"]).groupBy(
        "store_id").agg(F.count(F.lit(1)).alias("weeks_sold"))
    # The values of two attributes of the dimensions, a handful each.
    divisions = _values(inp.product, "division")
    channels = _values(inp.store, "channel")
    pivot = by_div.groupBy("store_id").pivot("division", divisions).agg(F.sum("net"))
    total = by_div.groupBy("store_id").agg(F.sum("net").alias("_net"))
    stores = inp.store.groupBy("store_id").agg(
        F.upper(F.btrim(F.first("channel", ignorenulls=True))).alias("channel"))
    feats = stores.join(total, "store_id").join(pivot, "store_id", "left").join(weeks, "store_id")
    share = {d: F.when(F.col("_net") != 0, to_double(F.coalesce(F.col(f"`{d}`"), F.lit(0))) /
                       to_double("_net")).otherwise(0.0) for d in divisions}
    return feats.select(
        "store_id", "channel",
        *[share[d].alias(f"{d.lower()}_share".replace(".", "_")) for d in divisions],
        *[(F.col("channel") == c).cast("double").alias(f"is_{c.lower()}".replace(".", "_")) for c in channels],
        (to_double("_net") / F.col("weeks_sold")).alias("weekly_net_sales"))


def cluster_stores(features: DataFrame, k: int = CLUSTERS, seed: int = SEED) -> DataFrame:
    """Assign each store to one of ``k`` clusters of similar sales mix and size."""
    shares = [c for c in features.columns if c.endswith("_share")]
    inputs = shares + [c for c in features.columns if c.startswith("is_")]
    sized = features.withColumn("log_weekly_net", F.log1p(F.greatest("weekly_net_sales", F.lit(0))))
    raw = VectorAssembler(inputCols=inputs + ["log_weekly_net"], outputCol="raw",
                          handleInvalid="keep").transform(sized.fillna(0.0, inputs))
    scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True,
                            withStd=True).fit(raw).transform(raw)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "store_id", "channel", F.col("cluster").cast("int").alias("cluster"),
        *shares, "weekly_net_sales")


def store_profile_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores grouped into clusters by their sales mix across divisions and channel."""
    return cluster_stores(store_features(spark, data_dir))
