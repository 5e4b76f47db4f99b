"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesgrid.llm.tables import keep


def component_roots(links: DataFrame) -> DataFrame:
    """Map each node of ``links(a, b)`` to one node of its component.

    Returns ``node`` and ``root``, a row for each node that has a link.

    Each pass merges every node into one of its neighbours or itself, the one
    that comes first in an order drawn anew for that pass, and then links the
    merged nodes. In random order a fixed share of the nodes goes in each pass,
    so long chains take a logarithmic number of passes. A node with very many
    links only takes part in sums and in joins of two plain tables, which
    adaptive execution splits.
    """
    steps: list[DataFrame] = []
    left = keep(links.where("a <> b").select("a", "b")
                .unionByName(links.where("a <> b").select(F.col("b").alias("a"), F.col("a").alias("b")))
                .distinct(), "links")
    nodes = left.select(F.col("a").alias("node")).distinct()
    while not left.isEmpty():
        order = lambda c: F.struct(F.xxhash64(c, F.lit(len(steps))).alias("rank"), F.col(c).alias("node"))
        merged = keep(left.groupBy("a").agg(F.least(F.min(order("b")), F.min(order("a"))).alias("first"))
                      .select(F.col("a").alias("from"), F.col("first.node").alias("to")), "merged")
        steps.append(merged)
        left = keep(left.join(merged.select(F.col("from").alias("a"), F.col("to").alias("new_a")), "a")
                    .join(merged.select(F.col("from").alias("b"), F.col("to").alias("new_b")), "b")
                    .where("new_a <> new_b")
                    .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct(), "links")
    roots = nodes.withColumn("root", F.col("node"))
    for merged in steps:
        roots = (roots.join(merged, F.col("root") == F.col("from"), "left")
                 .select("node", F.coalesce("to", "root").alias("root")))
    return roots
