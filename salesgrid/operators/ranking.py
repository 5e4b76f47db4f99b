"""Ranking operators: top-k within groups and positions under a global order.

Top-k within groups uses ``row_number`` over a window partitioned by the
group and a filter on the rank; Spark plans that filter as a group limit
below the shuffle, so each task keeps at most ``k`` rows per group before
anything moves.

A position under a global order needs every row's place in one total order.
A window without partitioning would move all rows to one task, so
:func:`global_position` sorts with Spark's range-partitioned sort instead,
numbers rows inside each sorted partition, and adds the row counts of all
earlier partitions (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesgrid.session import shared_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def top_k(df: DataFrame, partition_by: list[str], order_by: list[Column], k: int,
          rank_name: str = "rank") -> DataFrame:
    """Rows ranked ``1..k`` within each group; ranks are distinct (``row_number``)."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= k)


def running_total(df: DataFrame, group: str, order_by: list[Column], value: str) -> DataFrame:
    """``df`` with each row's ``rank`` in its group and ``running``, the exact sum of ``value`` up to it.

    A group may hold any share of the rows: rows are dealt by ranges of the order,
    summed within each range, and what lies in earlier ranges of the group is added
    (one small row per group and range). The order must be total. The dealt rows
    are checkpointed to the session's shared folder, so that ranges stay fixed.
    ``group`` has no nulls.
    """
    shared_dir(df.sparkSession)
    dealt = (df.repartitionByRange(F.col(group), *order_by).withColumn("_range", F.spark_partition_id())
             .checkpoint(eager=True))
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = (dealt.groupBy(group, "_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(value).alias("_sum"))
              .select(group, "_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
                      F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_sum_before")))
    within = Window.partitionBy(group, "_range").orderBy(*order_by)
    up_to = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (dealt.join(before, [group, "_range"])
            .withColumn("rank", F.col("_rows_before") + F.row_number().over(within))
            .withColumn("running", F.col("_sum_before") + F.sum(value).over(up_to))
            .drop("_range", "_rows_before", "_sum_before"))


def global_position(df: DataFrame, order_by: list[Column], name: str = "position",
                    dealt: bool = False) -> DataFrame:
    """``df`` with ``name`` numbering rows from 1 in ``order_by`` order.

    The order should be total (ties broken by a key), or tied rows get an
    arbitrary order among themselves. The sorted rows are checkpointed to the
    session's shared folder, so the numbering is computed once and stays
    fixed if an executor is lost afterwards.

    ``dealt`` says that the partitions of ``df`` already hold ascending ranges of the
    leading columns of the order, so that each only needs sorting in itself.
    """
    shared_dir(df.sparkSession)
    in_order = df.sortWithinPartitions(*order_by) if dealt else df.orderBy(*order_by)
    ids = in_order.withColumn("_row_id", F.monotonically_increasing_id())
    ids = ids.checkpoint(eager=True)
    part = F.shiftright("_row_id", _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    sizes = ids.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    numbered = ids.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(
        name, (F.coalesce(F.col("_offset"), F.lit(0)) + local + 1).cast("bigint")
    ).drop("_part", "_offset", "_row_id")
