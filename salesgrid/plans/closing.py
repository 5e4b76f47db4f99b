"""Weekly sales books that are closed for good.

A report week closes seven days after its last day, at midnight UTC. Lines received
before that are booked in the week of their sale; any later line is an adjustment
in the week in which it arrives. So all lines of a week have arrived when it
closes, and its figures never change.

Closed weeks are kept in a table that only grows. A run writes the weeks that have
closed since the last one to a new folder and then enters the folder in a log, in
one step. Readers follow the log. A run that stops while writing leaves a folder
that the log does not name; the next run closes the same weeks in another one. One
run at a time may close weeks.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from salesgrid.functions.measures import MONEY, to_double
from salesgrid.operators.weeks import EPOCH_DAY
from salesgrid.plans.common import Inputs, load_inputs
from salesgrid.plans.sql_blocks import LINES_CTE, weeks_cte, with_ctes
from salesgrid.plans.stores import each_store_once
from salesgrid.session import scratch_path

DAYS_OPEN = 7  # after a week's last day
LOG = "folder string, closed_through long"
KINDS = ("regular", "adjustment")
MICROS_A_DAY = 86_400_000_000


def day_key_utc(moment: Column | str) -> Column:
    """The key of the UTC day of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(moment) / MICROS_A_DAY)
    return days - F.unix_date(F.lit(EPOCH_DAY).cast("date")) + 1


def _log(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(LOG).parquet(f"{path}/log")
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], LOG)
        raise


def closed_through(spark: SparkSession, path: str) -> int:
    """The last day key of the newest closed week, 0 before the first close."""
    return _log(spark, path).agg(F.max("closed_through")).first()[0] or 0


def _week_ends(inp: Inputs) -> DataFrame:
    """Calendar days with their week and its last day, ``week_end``."""
    return inp.weeks.select("date_key", "year", "week",
                            F.max("date_key").over(Window.partitionBy("year", "week")).alias("week_end"))


def booked_sales(inp: Inputs, weeks: Column) -> DataFrame:
    """Regular lines and adjustments per country and week, of the weeks that meet a condition on ``week_end``.

    Lines that arrive on a day outside the calendar are booked in no week:
    ``year``, ``week`` and ``week_end`` are null.
    """
    days = _week_ends(inp)
    sale_day = F.broadcast(days.select(F.col("date_key").alias("date_id"), F.col("week_end").alias("sale_week_end")))
    received = day_key_utc("received_at")
    regular = received <= F.col("sale_week_end") + DAYS_OPEN
    lines = (inp.lines.join(sale_day, "date_id")
             .select("store_id", "units", "net", regular.alias("regular"),
                     F.when(regular, F.col("date_id")).otherwise(received).alias("date_key")))
    sums = []
    for kind, counts in zip(KINDS, (F.col("regular"), ~F.col("regular"))):
        sums += [F.count(F.when(counts, 1)).alias(f"{kind}_lines"), F.sum(F.when(counts, F.col("units")).otherwise(0)).alias(f"{kind}_units"),
                 F.sum(F.when(counts, F.col("net")).otherwise(F.lit(0).cast(MONEY))).alias(f"{kind}_net_sales")]
    per_store = (lines.join(F.broadcast(days), "date_key", "left").where(weeks)
                 .groupBy("store_id", "year", "week", "week_end").agg(*sums))
    names = [f"{kind}_{m}" for kind in KINDS for m in ("lines", "units", "net_sales")]
    return (per_store.join(each_store_once(inp.store).select("store_id", "country"), "store_id")
            .groupBy("country", "year", "week", "week_end").agg(*[F.sum(n).alias(n) for n in names])
            .select("country", "year", "week", "week_end", *[
                to_double(n).alias(n) if n.endswith("net_sales") else F.col(n).cast("bigint").alias(n) for n in names]))


def close_weeks(inp: Inputs, path: str, now: dt.datetime) -> int:
    """Close all weeks that are due at ``now`` and not yet closed; returns how many.

    All lines received before ``now`` must be in the table.
    """
    spark = inp.weeks.sparkSession
    done = closed_through(spark, path)
    today = day_key_utc(F.lit(now))
    due = _week_ends(inp).where((F.col("week_end") > done) & (F.col("week_end") + DAYS_OPEN < today))
    count, last = due.agg(F.count_distinct("week_end"), F.max("week_end")).first()
    if count:
        folder = f"weeks-{uuid.uuid4().hex}"
        booked_sales(inp, F.col("week_end").between(done + 1, last)).write.parquet(f"{path}/{folder}")
        # A single file, which appears in one step.
        spark.createDataFrame([(folder, last)], LOG).coalesce(1).write.mode("append").parquet(f"{path}/log")
    return count


def read_closed_weeks(spark: SparkSession, path: str) -> DataFrame | None:
    """The closed weeks at ``path``, None before the first close."""
    folders = [r.folder for r in _log(spark, path).select("folder").collect()]
    return spark.read.parquet(*[f"{path}/{f}" for f in folders]) if folders else None


def books(inp: Inputs, path: str) -> DataFrame:
    """All weeks: closed ones as they were closed, the others as they stand."""
    spark = inp.weeks.sparkSession
    still_open = booked_sales(inp, F.col("week_end").isNull() | (F.col("week_end") > closed_through(spark, path)))
    closed = read_closed_weeks(spark, path)
    return (still_open if closed is None else closed.unionByName(still_open)).drop("week_end")


def weekly_close_with_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close the weeks that are due when the last line arrives, in a new table, and return all weeks."""
    inp, path = load_inputs(spark, data_dir), scratch_path(spark, "closed-weeks")
    latest = inp.lines.agg(F.max("received_at")).first()[0]
    if latest is not None:
        close_weeks(inp, path, latest)
    return books(inp, path)


WEEKLY_CLOSE_WITH_ADJUSTMENTS_SQL = with_ctes(weeks_cte(), LINES_CTE, """
ends AS (SELECT *, max(date_key) OVER (PARTITION BY year, week) AS week_end FROM weeks)""", f"""
booked AS (
  SELECT (SELECT any_value(trim(country, ' ')) FROM store_master s WHERE s.store_id = l.store_id) AS country, units, net,
         date_diff('day', DATE '{EPOCH_DAY}', CAST(received_at AS DATE)) + 1 AS received,
         received <= week_end + {DAYS_OPEN} AS regular, CASE WHEN regular THEN date_id ELSE received END AS day
  FROM lines l JOIN ends e ON l.date_id = e.date_key WHERE store_id IN (SELECT store_id FROM store_master))""") + """
SELECT country, year, week, count(*) FILTER (WHERE regular) AS regular_lines,
       CAST(coalesce(sum(units) FILTER (WHERE regular), 0) AS BIGINT) AS regular_units,
       CAST(coalesce(sum(net) FILTER (WHERE regular), 0) AS DOUBLE) AS regular_net_sales,
       count(*) FILTER (WHERE NOT regular) AS adjustment_lines,
       CAST(coalesce(sum(units) FILTER (WHERE NOT regular), 0) AS BIGINT) AS adjustment_units,
       CAST(coalesce(sum(net) FILTER (WHERE NOT regular), 0) AS DOUBLE) AS adjustment_net_sales
FROM booked LEFT JOIN weeks ON date_key = day GROUP BY country, year, week"""
