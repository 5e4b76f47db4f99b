"""Top-k search against scoring every pair."""

from __future__ import annotations

import random

import numpy as np

from salesgrid.llm.topk import best_of_shard, nearest_embeddings, top_k


def plain(vectors: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    found = set()
    for q, a in queries:
        scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors if i != q)
        found |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scored[:k], 1)}
    return found


def test_shard_with_pruned_blocks():
    rng = np.random.default_rng(1)
    vectors = np.repeat(rng.integers(-60, 60, (20, 8)), 50, axis=0) + rng.integers(-1, 2, (1000, 8))
    ids = rng.permutation(5000)[:1000]
    for scale in (1, 1 << 40):
        queries = vectors[::100] * scale
        scores, found = best_of_shard(queries, ids[::100], vectors, ids, 7, np.full(10, -(1 << 62)), block=50)
        want = plain(list(zip(ids.tolist(), vectors.tolist())), list(zip(ids[::100].tolist(), queries.tolist())), 7)
        assert {(int(q), int(i), int(s)) for q, a, b in zip(ids[::100], found, scores) for i, s in zip(a, b)} == {
            (q, i, s) for q, _, i, s in want}


def test_all_pairs(spark):
    rng = random.Random(2)
    vectors = [(i, [rng.randint(-3, 3) for _ in range(4)]) for i in range(-50, 250)]
    vectors += [(i, [2, 0, -1, 3]) for i in range(300, 360)] + [(400, [1]), (401, []), (402, [1 << 40] * 4)]
    queries = [v for v in vectors if v[0] % 20 == 0]
    odd = [(500, None), (520, [1, None]), (None, [1, 1, 1, 1])]
    df = spark.createDataFrame(vectors + odd, "id long, vector array<long>").repartition(3)
    got = {tuple(r) for r in top_k(df, df.where("id % 20 = 0")).collect()}
    assert got == plain(vectors, queries, 20)
    assert top_k(df.limit(0), df).collect() == [] and top_k(df, df.limit(0)).collect() == []
    assert len(top_k(df.where("id < -40"), df.where("id = -40")).collect()) == 10


def test_embeddings(spark, small_dir):
    rows = spark.read.parquet(f"{small_dir}/embeddings.parquet").collect()
    vectors = [(r.vec_id, [int(np.floor(64 * float(x))) for x in r.embedding]) for r in rows]
    got = {tuple(r) for r in nearest_embeddings(spark, small_dir).collect()}
    assert got == plain(vectors, [v for v in vectors if v[0] % 20 == 0], 20)


def test_neither_side_is_sent_to_every_task_whole(spark):
    df = spark.range(200).selectExpr("id", "array(id % 7, id % 5) AS vector")
    plan = top_k(df, df.where("id % 20 = 0"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
