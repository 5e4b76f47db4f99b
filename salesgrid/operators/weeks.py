"""Retail weeks derived from the calendar.

The calendar has no dates, only consecutive day keys and a cycling season
week. Weeks are counted in rows: the first week holds the first ``k`` days,
where ``k`` is how many of the first seven days carry the first day's season
week text; after it come blocks of seven days. Numbering runs over the whole
calendar unless ``restart_by`` names columns (for example ``year``) to
restart it in each group.

The calendar is one row per day, so the ordered windows here run on small
data; never apply them to fact tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.functions.text import week_label

EPOCH_DAY = "2000-01-01"  # day key 1


def first_week_length(calendar: DataFrame) -> DataFrame:
    """One row: the earliest day key, its season week and the first week's length.

    Reads only the seven earliest days (a top-k, not a sort of the table);
    row order in the table never matters.
    """
    first7 = calendar.select("date_key", "season_week").orderBy("date_key").limit(7)
    days = F.array_sort(F.collect_list(F.struct("date_key", "season_week")))
    return (first7.agg(days.alias("days"))
            .select(
                F.col("days")[0]["date_key"].alias("first_date_key"),
                F.col("days")[0]["season_week"].alias("first_season_week"),
                F.size(F.filter("days", lambda d: d["season_week"] == F.col("days")[0]["season_week"]))
                .cast("int").alias("first_week_days"))
            .where(F.col("first_date_key").isNotNull()))


def label_weeks(calendar: DataFrame, restart_by: list[str] | None = None) -> DataFrame:
    """Each day with its padded season week, week number and week label.

    Columns: date_key, year, day_of_month, season_week (left-padded with
    ``0`` to two characters and cut to two), week, week_label.
    """
    parts = [F.col(c) for c in (restart_by or [])]
    ordered = Window.partitionBy(*parts).orderBy("date_key")
    whole = Window.partitionBy(*parts)
    rn = F.row_number().over(ordered)
    first_label = F.first("season_week").over(
        ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    step = (calendar
            .withColumn("_rn", rn)
            .withColumn("_first", first_label))
    k = F.sum(F.when((F.col("_rn") <= 7) & (F.col("season_week") == F.col("_first")), 1)
              .otherwise(0)).over(whole)
    step = step.withColumn("_k", k)
    week = F.when(F.col("_rn") <= F.col("_k"), F.lit(1)) \
        .otherwise(F.ceil((F.col("_rn") - F.col("_k")) / F.lit(7)) + 1).cast("int")
    return step.select(
        F.col("date_key").cast("bigint").alias("date_key"),
        F.col("year").cast("int").alias("year"),
        F.col("day_of_month").cast("int").alias("day_of_month"),
        F.lpad("season_week", 2, "0").alias("season_week"),
        week.alias("week"),
        week_label(week).alias("week_label"),
    )


def day_date(date_key) -> "F.Column":
    """The real date of a day key: key 1 is 2000-01-01."""
    key = F.col(date_key) if isinstance(date_key, str) else date_key
    return F.date_add(F.lit(EPOCH_DAY).cast("date"), (key - 1).cast("int"))


def sunday_week_of_year(day) -> "F.Column":
    """Sunday-start week of the year: week 1 runs from 1 January to the first Saturday."""
    d = F.col(day) if isinstance(day, str) else day
    jan1 = F.make_date(F.year(d), F.lit(1), F.lit(1))
    return (F.floor((F.dayofyear(d) - 1 + F.dayofweek(jan1) - 1) / 7) + 1).cast("int")


def date_spine(spark: SparkSession, start: str, end: str) -> DataFrame:
    """One row per date from ``start`` to ``end``, both included."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"),
                             F.expr("INTERVAL 1 DAY"))).alias("day"))


def align_calendar(calendar: DataFrame, spine: DataFrame) -> DataFrame:
    """Pair day keys with real dates on (year, week within year, day of month).

    Calendar weeks restart each year; spine weeks are Sunday-start weeks of
    the year. A day key with no partner, or several, shows as missing or
    repeated.
    """
    cal = label_weeks(calendar, restart_by=["year"]).select("date_key", "year", "week", "day_of_month")
    dates = spine.select(
        "day",
        F.year("day").alias("year"),
        sunday_week_of_year("day").alias("week"),
        F.dayofmonth("day").alias("day_of_month"),
        F.dayofweek("day").alias("day_of_week"))
    return cal.join(dates, ["year", "week", "day_of_month"]).select(
        "date_key", "day", "year", "week", "day_of_month", "day_of_week")
