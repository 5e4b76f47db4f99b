"""The weekly report in complete, numbered releases.

Each release has a folder of its own, with Parquet files by country and year, and is entered in a log once it is
complete. The current release is the one named by the log's last entry, so readers
go from one to the next in a single step and never see a half-written one. A run
that stops while writing leaves no entry; the next run takes the same number and
replaces what was left. Choosing an earlier release again adds an entry for it
and computes nothing. One run at a time may publish.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from salesgrid.functions.measures import MONEY
from salesgrid.operators.grid import finish_report
from salesgrid.operators.star import SERIES_WEEK, resolved_sums
from salesgrid.plans.common import load_inputs
from salesgrid.plans.publish import read_report_by_country, write_report_by_country
from salesgrid.plans.report import report_cells
from salesgrid.session import scratch_path

LOG = "entry int, release int, as_of timestamp, row_count bigint, sales_units bigint, net_sales double"
CUTOFFS = (dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc), dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc))


def release_log(spark: SparkSession, path: str) -> DataFrame:
    """What was released at ``path`` and how many rows it has, an entry each time a release became current."""
    try:
        return spark.read.schema(LOG).parquet(f"{path}/log")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], LOG)
        raise


def _enter(spark: SparkSession, path: str, *values: object) -> None:
    # A single file, which appears in one step.
    spark.createDataFrame([values], LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")


def publish_release(spark: SparkSession, report: DataFrame, path: str, as_of: dt.datetime) -> int:
    """Publish ``report`` as the next release and return its number; nothing happens if ``as_of`` was released."""
    log = release_log(spark, path)
    same = log.where(F.col("as_of") == F.lit(as_of)).agg(F.max("release")).first()[0]
    if same:
        return same
    entry, release = (1 + (n or 0) for n in log.agg(F.max("entry"), F.max("release")).first())
    written = write_report_by_country(report, f"{path}/release={release}", compression="zstd", file_format="parquet")
    _enter(spark, path, entry, release, as_of, *written)
    return release


def choose_release(spark: SparkSession, path: str, release: int) -> None:
    """Make a complete release the current one again."""
    log = release_log(spark, path)
    known = log.where(F.col("release") == release).first()
    if known is None:
        raise ValueError(f"{path} has no complete release {release}")
    last = log.agg(F.max("entry")).first()[0]
    _enter(spark, path, last + 1, *known[1:])


def current_release(spark: SparkSession, path: str) -> int | None:
    """The number of the release that readers are meant to see."""
    return release_log(spark, path).agg(F.max_by("release", "entry")).first()[0]


def read_release(spark: SparkSession, path: str, release: int | None = None) -> DataFrame:
    """The report of a release, the current one by default."""
    release = release or current_release(spark, path)
    if release is None or release_log(spark, path).where(F.col("release") == release).isEmpty():
        raise ValueError(f"{path} has no complete release" + (f" {release}" if release else ""))
    folder = f"{path}/release={release}"
    records = read_report_by_country(spark, folder)  # releases were JSON at first, and stay readable
    rows = spark.read.schema(records.schema).option("pathGlobFilter", "*.parquet").parquet(folder)
    return rows.select(records.columns).unionByName(records)


def publish_releases(spark: SparkSession, data_dir: str, path: str, cutoffs: tuple[dt.datetime, ...] = CUTOFFS) -> None:
    """Release the weekly report as of each cutoff: over the lines that had arrived by then.

    Lines are read once for all releases. Their totals per series and week are kept
    apart by the first release that counts them, and each release adds up its own and earlier ones.
    """
    log = release_log(spark, path)
    new = [cutoff for cutoff in sorted(cutoffs) if log.where(F.col("as_of") == F.lit(cutoff)).isEmpty()]
    if not new:
        return
    inputs = load_inputs(spark, data_dir)
    arrived = [F.when(F.col("received_at") <= F.lit(cutoff), F.lit(number)) for number, cutoff in enumerate(new)]
    lines = inputs.lines.withColumn("counted_from", F.coalesce(*arrived)).where(F.col("counted_from").isNotNull())
    kept = scratch_path(spark, "release-totals")
    (resolved_sums(lines, inputs.weeks, inputs.product, inputs.store, [*SERIES_WEEK, "counted_from"])
     .write.parquet(kept))
    totals = spark.read.parquet(kept)
    for number, cutoff in enumerate(new):
        report = finish_report(report_cells(inputs, totals.where(F.col("counted_from") <= number)))
        publish_release(spark, report, path, cutoff)


def releases_by_country(spark: SparkSession, path: str) -> DataFrame:
    """What readers find in each release, by country."""
    current, found = current_release(spark, path), None
    for release, as_of in release_log(spark, path).select("release", "as_of").distinct().orderBy("release").collect():
        rows = read_release(spark, path, release).groupBy("country").agg(
            F.count(F.lit(1)).alias("row_count"), F.sum("sales_units").alias("sales_units"),
            F.sum(F.col("net_sales").cast(MONEY)).cast("double").alias("net_sales"))
        rows = rows.select(F.lit(release).alias("release"), F.lit(as_of).alias("as_of"), "country", "row_count",
                           "sales_units", "net_sales", F.lit(release == current).alias("is_current"))
        found = rows if found is None else found.unionByName(rows)
    return found


def report_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the report as of each default cutoff in a new folder, and describe the releases."""
    path = scratch_path(spark, "releases")
    publish_releases(spark, data_dir, path)
    return releases_by_country(spark, path)
