"""Exact search for the vectors with the highest inner products.

Vectors are held in shards of alike ones, and each shard in blocks with the
largest and smallest value of every component. Summed up for a query, these
bound the score of anything in a block. A query takes a shard's blocks from the
highest bound to the lowest and scores them whole, until the bounds fall below
its k-th best score so far. What it has found carries over to the next shard.

Queries travel in groups, so that a block is scored for many of them at once.
How many blocks are passed over depends on how far the vectors cluster; the
result never does.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesgrid.llm.tables import keep, read

SHARD_ROWS = 4096
BLOCK_ROWS = 256
QUERY_ROWS = 1024
_NONE = np.iinfo(np.int64).min
_MOST = np.iinfo(np.int64).max


def _packer(size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Put every ``size`` rows into one, shorter vectors filled up with zeros."""
    def row(ids: list[np.ndarray], vectors: list[np.ndarray]) -> pa.RecordBatch:
        table = np.zeros((len(ids), max(map(len, vectors))), np.int64)
        for place, vector in zip(table, vectors):
            place[:len(vector)] = vector
        return pa.RecordBatch.from_arrays(
            [pa.array([ids], pa.list_(pa.int64())), pa.array([table.shape[1]], pa.int64()),
             pa.array([table.ravel()], pa.list_(pa.int64()))], ["ids", "width", "vectors"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, vectors = [], []
        for batch in batches:
            column = batch.column("vector")
            offsets, values = column.offsets.to_numpy(), column.values.to_numpy()
            for i, a, b in zip(batch.column("id").to_pylist(), offsets[:-1], offsets[1:]):
                ids.append(i)
                vectors.append(values[a:b])
                if len(ids) == size:
                    yield row(ids, vectors)
                    ids, vectors = [], []
        if ids:
            yield row(ids, vectors)
    return run


def _largest(x: np.ndarray) -> int:
    return max(int(x.max(initial=0)), -int(x.min(initial=0)))


def best_of_shard(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int, known: np.ndarray, block: int = BLOCK_ROWS) -> tuple[np.ndarray, np.ndarray]:
    """The scores and ids of each query's k best in a shard, in no order.

    ``known`` holds a score for each query below which nothing matters. Unused
    places have the smallest score.
    """
    n = len(ids)
    # One number holds a score and, for ties, the place of the id in order.
    place = np.empty(n, np.int64)
    place[np.argsort(ids, kind="stable")] = np.arange(n - 1, -1, -1)
    if _largest(queries) * _largest(vectors) * vectors.shape[1] * (n + 1) < 1 << 52:
        queries, vectors, kind = queries.astype(float), vectors.astype(float), np.int64
        least = _NONE
    else:  # beyond what floats and 64-bit numbers hold exactly
        queries, vectors, kind = queries.astype(object), vectors.astype(object), object
        least = -(1 << 200)
    product = lambda a, b: (a @ b.T).astype(kind)
    starts = np.arange(0, n, block)
    bounds = (product(np.maximum(queries, 0), np.maximum.reduceat(vectors, starts))
              + product(np.minimum(queries, 0), np.minimum.reduceat(vectors, starts)))
    order = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), least, kind)
    for step in range(len(starts)):
        at = order[:, step]
        reach = bounds[np.arange(len(queries)), at]
        active = (reach >= known) & ((reach + 1) * n > best.min(axis=1))
        if not active.any():
            break
        for b in np.unique(at[active]):
            rows, part = np.flatnonzero(active & (at == b)), slice(b * block, (b + 1) * block)
            keys = product(queries[rows], vectors[part]) * n + place[part]
            keys[query_ids[rows][:, None] == ids[part]] = least
            best[rows] = np.partition(np.concatenate([best[rows], keys], axis=1), -k, axis=1)[:, -k:]
    found = best > least
    scores = np.where(found, np.clip(best // n, _NONE + 1, _MOST), _NONE).astype(np.int64)
    return scores, np.sort(ids)[(n - 1 - np.where(found, best % n, 0)).astype(np.int64)]


def _searcher(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def rows(query_ids: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> pa.RecordBatch:
        query, place = np.nonzero(scores > _NONE)
        return pa.RecordBatch.from_arrays(
            [pa.array(query_ids[query]), pa.array(ids[query, place]), pa.array(scores[query, place])],
            ["query_id", "id", "score"])

    def table(batch: pa.RecordBatch, name: str, i: int, width: int) -> np.ndarray:
        flat = batch.column(name)[i].values.to_numpy().reshape(len(batch.column(name[0] + "_ids")[i]), -1)
        return np.pad(flat, ((0, 0), (0, width - flat.shape[1])))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = scores = found = None
        for batch, i in chain.from_iterable(((b, i) for i in range(len(b))) for b in batches):
            width = max(1, batch.column("q_width")[i].as_py(), batch.column("v_width")[i].as_py())
            query_ids, ids = (batch.column(c)[i].values.to_numpy() for c in ("q_ids", "v_ids"))
            if group is None or not np.array_equal(group, query_ids):
                if group is not None:
                    yield rows(group, scores, found)
                group = query_ids
                scores, found = np.full((len(group), k), _NONE), np.zeros((len(group), k), np.int64)
            new, of = best_of_shard(table(batch, "q_vectors", i, width), query_ids,
                                    table(batch, "v_vectors", i, width), ids, k, scores.min(axis=1))
            new, of = np.concatenate([scores, new], axis=1), np.concatenate([found, of], axis=1)
            # The complement of a score falls as the score rises.
            first = np.lexsort((of, ~new), axis=1)[:, :k]
            scores, found = np.take_along_axis(new, first, 1), np.take_along_axis(of, first, 1)
        if group is not None:
            yield rows(group, scores, found)
    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each of ``queries(id, vector)`` the k highest inner products in ``vectors(id, vector)``.

    Ids are integers and vectors arrays of longs. Returns ``query_id``, ``rank``
    (from 1), ``id`` and ``score``. Ties go to the smaller id, and a query never
    finds rows with its own id. If there are fewer than k others, all are found.

    Rows with a null id, vector or component take no part. Where vectors differ
    in length, the shorter ones count as ending in zeros. Scores outside the
    range of a long are ranked exactly and returned as its limits. Repeated
    vectors are found each; repeated queries share k results.
    """
    fields = "ids array<long>, width long, vectors array<long>"

    def packed(df: DataFrame, size: int, name: str) -> DataFrame:
        # Alike vectors have the same largest component.
        rows = (df.where("id IS NOT NULL AND vector IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
                .selectExpr("CAST(id AS long) AS id", "vector", "array_position(vector, array_max(vector)) AS largest"))
        return keep(rows.repartitionByRange("largest", "id").sortWithinPartitions("largest", "id")
                    .select("id", "vector").mapInArrow(_packer(size), fields), name)

    shards = packed(vectors, SHARD_ROWS, "vector-shards")
    groups = packed(queries.distinct(), QUERY_ROWS, "query-groups")
    # Every group meets every shard, in tiles whose number depends on the cluster alone.
    tiles = 3 * vectors.sparkSession.sparkContext.defaultParallelism
    shards = shards.select(F.pmod(F.xxhash64("ids"), F.lit(tiles)).alias("tile"),
                           *(F.col(c).alias(f"v_{c}") for c in shards.columns))
    groups = groups.select(F.expr(f"explode(sequence(0L, {tiles - 1}L)) AS tile"),
                           *(F.col(c).alias(f"q_{c}") for c in groups.columns))
    # Both sides are shuffled: a copy of either for all tasks would have to fit into memory whole.
    found = (groups.repartition(tiles, "tile").join(shards.hint("merge"), "tile").drop("tile")
             .mapInArrow(_searcher(k), "query_id long, id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str, every: int = 20) -> DataFrame:
    """The 20 best matches, among all embeddings, of those with an id divisible by ``every``.

    Components are rounded down to multiples of 1/64, so that scores are exact.
    """
    rows = read(spark, data_dir, "embeddings").where(
        "forall(embedding, x -> x IS NOT NULL AND NOT isnan(x) AND abs(x) < double('infinity'))").selectExpr(
        "vec_id AS id", "transform(embedding, x -> floor(64 * CAST(x AS double))) AS vector")
    return top_k(rows, rows.where(f"id % {every} = 0")).select("query_id", "rank", F.col("id").alias("vec_id"), "score")
