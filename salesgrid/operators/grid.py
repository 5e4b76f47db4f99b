"""Dense weekly series: totals with explicit zeros for weeks without sales.

The report has one row for every product segment, store segment and
calendar week. Building it as store x product x day and joining the sales
would produce billions of rows for a report of a few million; instead the
sales are summed first (sparse totals), and only the report's own grid of
distinct segments and weeks is generated and combined with them. Empty grid
cells add only zeros, and the groups of a Cartesian product are the products
of each side's groups, so the result is the same (eager aggregation).

The grid is combined with the sparse totals by a left join on null-safe
keys (null attributes are values of their own), so the grid's rows are
never aggregated; only the sparse totals are. The report itself joins series,
which hold their weeks as a list, and makes the weekly rows after the join: no
shuffle or sort moves a row for each week.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesgrid.functions.measures import MONEY, to_double
from salesgrid.functions.text import series_key, strip_spaces, week_label
from salesgrid.operators.star import SERIES, SERIES_WEEK


def product_segments(product: DataFrame) -> DataFrame:
    """Distinct (division, gender, category), exact text, nulls as values."""
    return product.select("division", "gender", "category").distinct()


def store_segments(store: DataFrame) -> DataFrame:
    """Distinct (country, channel), country stripped of U+0020 spaces."""
    return store.select(strip_spaces("country").alias("country"), "channel").distinct()


def year_weeks(weeks: DataFrame) -> DataFrame:
    """Distinct (year, week) pairs of the labelled calendar."""
    return weeks.select("year", "week").distinct()


def weeks_by_year(weeks: DataFrame) -> DataFrame:
    """Each ``year`` of the labelled calendar with the list of its ``weeks`` (at most 54)."""
    return year_weeks(weeks).groupBy("year").agg(F.collect_list("week").alias("weeks"))


def report_grid(products: DataFrame, stores: DataFrame, periods: DataFrame) -> DataFrame:
    """Every combination of product segment, store segment and period.

    This product is the report itself, one row per output row: it runs over
    distinct segments only, never over dimension or fact rows. Periods come
    from the calendar (at most 54 weeks a year) and are broadcast; the two
    segment sets are joined with a nested loop when one is small and a
    cartesian product otherwise, as Spark plans it. The product segments are
    few rows but generate most of the grid, so they are spread over the
    shuffle partitions first: otherwise adaptive execution would coalesce
    them into one task that generates the whole report alone.
    """
    parts = int(products.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return products.repartition(parts).crossJoin(stores).crossJoin(F.broadcast(periods))


def fill_zeros(partials: DataFrame, grid: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Totals of ``partials`` on every grid cell; cells without partials hold 0.

    ``partials`` may hold several rows per key (for example per store); they
    are summed per key first, which is cheap because they are sparse. The
    grid is then left-joined to those totals on null-safe keys, so grid rows
    are never aggregated: adaptive execution broadcasts the totals while
    they are small and otherwise shuffles both sides once. Keys of
    ``partials`` outside the grid are dropped; callers pass partials of
    resolved lines, whose keys lie in the grid.
    """
    keys = keys or SERIES_WEEK
    lines = F.col("lines") if "lines" in partials.columns else F.lit(0)
    sums = partials.groupBy(*keys).agg(
        F.sum(F.col("units").cast("bigint")).alias("units"),
        F.sum(F.col("net").cast(MONEY)).cast(MONEY).alias("net"),
        F.sum(lines.cast("bigint")).alias("lines")).alias("s")
    g = grid.select(*keys).alias("g")
    joined = g.join(sums, [F.col(f"g.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys], "left")
    return joined.select(*[F.col(f"g.{k}").alias(k) for k in keys],
                         F.coalesce(F.col("s.units"), F.lit(0).cast("bigint")).alias("units"),
                         F.coalesce(F.col("s.net"), F.lit(0).cast(MONEY)).alias("net"),
                         F.coalesce(F.col("s.lines"), F.lit(0).cast("bigint")).alias("lines"))


def fill_weeks(partials: DataFrame, series: DataFrame, ranges: list[Column] | None = None) -> DataFrame:
    """Totals of ``partials`` for each week of each series; weeks without partials hold 0.

    ``series`` has the columns of a series and the list of its ``weeks``. As in
    :func:`fill_zeros`, ``partials`` may hold several rows per series and week. All
    rows of a series meet in one task, as its sold weeks in a map, and only there
    become a row per week. With ``ranges``, an order of series, they are dealt by ranges
    of it before that.
    """
    # A fixed number of partitions, as each series grows to a year of rows after the shuffle.
    parts = int(series.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key = F.struct(*SERIES).alias("series")
    sums = partials.select(key, "week", "units", "net").repartition(parts, "series").groupBy("series", "week").agg(
        F.sum("units").alias("units"), F.sum("net").cast(MONEY).alias("net"))
    sold = sums.groupBy("series").agg(F.map_from_entries(F.collect_list(
        F.struct("week", F.struct("units", "net")))).alias("sold"))
    packed = (series.select(key, "weeks").repartition(parts, "series").join(sold, "series", "left")
              .select("series.*", "weeks", "sold"))
    if ranges:
        packed = packed.repartitionByRange(parts, *ranges)
    cells = packed.select(*SERIES, "sold", F.explode("weeks").alias("week")).select(
        *SERIES_WEEK, F.element_at("sold", F.col("week")).alias("_sums"))
    return cells.select(*SERIES_WEEK, F.coalesce("_sums.units", F.lit(0).cast("bigint")).alias("units"),
                        F.coalesce("_sums.net", F.lit(0).cast(MONEY)).alias("net"))


REPORT_COLUMNS = ["unique_id", "division", "gender", "category", "country", "channel",
                  "year", "week", "week_label", "sales_units", "net_sales"]


def finish_report(dense: DataFrame, *extra: str) -> DataFrame:
    """Published columns of the weekly report, then the ``extra`` ones."""
    return dense.select(
        series_key().alias("unique_id"),
        "division", "gender", "category", "country", "channel",
        F.col("year").cast("int").alias("year"), F.col("week").cast("int").alias("week"),
        week_label("week").alias("week_label"),
        F.col("units").cast("bigint").alias("sales_units"),
        to_double("net").alias("net_sales"), *extra)


def sparse_totals_table(totals: DataFrame) -> DataFrame:
    """Published columns of sparse series-week totals."""
    return totals.select(*SERIES_WEEK, F.col("lines").cast("bigint").alias("lines"),
                         F.col("units").cast("bigint").alias("sales_units"),
                         to_double("net").alias("net_sales"))


def series_of(df: DataFrame) -> DataFrame:
    """Distinct series (six attributes with year) of a keyed frame."""
    return df.select(*SERIES).distinct()
