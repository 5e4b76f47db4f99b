"""Near-duplicate groups against a comparison of all pairs."""

import random

import numpy as np
import pytest

from salesgrid.llm import minhash
from salesgrid.llm.minhash import min_hashes, most_bits_apart, near_duplicates, odd_sketches
from salesgrid.session import settings
from tests.conftest import spark

SCHEMA = "doc_id long, text string, component string"


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split(" ")
    words = [w for w in words if w]
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def all_pairs(rows, size, percent):
    """The smallest id reachable from each row, with null ids last."""
    sets = [shingles(text, size) for _, text in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]) and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    return sorted(((r[0], len(s), ids[g]) for r, s, g in zip(rows, sets, group)), key=str)


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def test_sketches_tell_similarity():
    rng = np.random.default_rng(1)
    pool = rng.integers(0, 1 << 63, 1500, np.uint64)
    for common in (1000, 800, 500, 0):
        own = (1000 - common) // 2
        a, b = pool[:common + own], np.concatenate([pool[:common], pool[1000:1000 + own]])
        bits = int(np.bitwise_count(np.bitwise_xor(*odd_sketches(min_hashes([np.sort(a), np.sort(b)])))).sum())
        assert abs(bits - most_bits_apart(common / 1000)) < 50


@pytest.mark.parametrize("tile", [2048, 5])
def test_groups_agree_with_all_pairs(spark, monkeypatch, tile):
    monkeypatch.setattr(minhash, "TILE_TEXTS", tile)
    rng = random.Random(7)
    rows, number = [], iter(rng.sample(range(10**6), 1000))
    for _ in range(12):
        words = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([3, 4, 9, 60, 200]))]
        rows += [(next(number), edited(rng, words, rng.choice([0, 0, 1, 2, 3, 5]))) for _ in range(rng.choice([1, 4, 25]))]
    words = [f"x{i}" for i in range(60_000)]
    rows += [(next(number), edited(rng, words, 500)) for _ in range(3)]
    rows += [(None, "one two three four five"), (None, "One TWO three four five"), (4, None), (5, ""), (5, ""), (6, " \t "),
             (7, "one two three four five"), (None, "alone without an id"), (8, "short"), (9, "SHORT"), (8, "short")]
    got = near_duplicates(spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA), shingle_words=4)
    want = all_pairs([(i, (t or "").replace("\t", " ")) for i, t in rows], 4, 80)
    assert sorted((tuple(r) for r in got.select("doc_id", "n_shingles", "component").collect()), key=str) == want


def test_empty_table_and_percent(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(docs).count() == 0
    with pytest.raises(ValueError):
        near_duplicates(docs, percent=50)


def test_only_texts_that_may_be_alike_are_shuffled(spark, tmp_out, monkeypatch):
    plans, keep = {}, minhash.keep

    def noted(df, name):
        plans[name] = df._jdf.queryExecution().optimizedPlan().toString()
        return keep(df, name)

    monkeypatch.setattr(minhash, "keep", noted)
    rows = [(i, f"text number {i // 2} of a few more words", None) for i in range(20)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(tmp_out + "/docs")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        got = near_duplicates(spark.read.parquet(tmp_out + "/docs")).select("doc_id", "component").collect()
    assert sorted(map(tuple, got)) == [(i, i - i % 2) for i in range(20)]
    assert "might_contain" in plans["found-texts"] and "sketch" not in plans["texts-of-shared-bands"].split("Relation")[0]
