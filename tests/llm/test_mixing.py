"""Raked weights against the targets they are made for, and the sample drawn by them."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from salesgrid.llm.mixing import mix, rake


def test_rake_meets_all_targets(spark):
    rng = random.Random(5)
    cells = [(s, lang, rng.randint(1, 900)) for s in ("a", "b", "c", None) for lang in ("x", "y", None)]
    targets = {"source": {"a": 1.0, "b": 1.0, "c": 5.0, None: 3.0, "absent": 9.0}, "lang": {"x": 0.2, "y": 0.7, None: 0.1}}
    tables = {c: spark.createDataFrame(list(t.items()), "value string, share double") for c, t in targets.items()}
    raked = rake(spark.createDataFrame(cells, "source string, lang string, tokens long"), tables).collect()
    total = sum(c[2] for c in cells)
    assert len(raked) == len(cells)
    for column, shares in targets.items():
        got = Counter()
        for r in raked:
            got[r[column]] += r.tokens * r.weight / total
        present = sum(shares[v] for v in got)
        assert all(abs(got[v] - shares[v] / present) < 1e-5 for v in got)


def test_mix_draws_by_weight(spark):
    rows = [(i, "word " * 10, "en" if i % 4 else "de", "big" if i % 10 else "small", i, 1) for i in range(20000)]
    rows += [(-1, None, None, None, 0, 1), (-2, "", "en", "big", 0, 1), (-2, "", "en", "big", 0, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, tokens long, weight int")
    kept = mix(docs, powers={"source": 0.5, "lang": 0.5}, share=0.3)
    assert kept.columns == docs.columns
    got = kept.where("doc_id >= 0").collect()
    assert {tuple(r) for r in got} <= set(rows)
    assert abs(len(got) / 20000 - 0.3) < 0.02
    for column, (a, b), ratio in (("source", ("big", "small"), 9 ** 0.5), ("lang", ("en", "de"), 3 ** 0.5)):
        n = Counter(r[column] for r in got)
        assert abs(n[a] / n[b] / ratio - 1) < 0.1
    assert sorted(kept.collect()) == sorted(mix(docs.repartition(5), powers={"source": 0.5, "lang": 0.5}, share=0.3).collect())
    assert mix(docs.limit(0)).collect() == []


def test_rows_without_ids_are_drawn_one_by_one(spark):
    rows = [(None, f"text {i} " * 20, "en", "a") for i in range(2000)]
    kept = mix(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"), share=0.5).count()
    assert abs(kept / 2000 - 0.5) < 0.05


def test_contradicting_targets_are_told(spark):
    cells = spark.createDataFrame([("a", "x", 5), ("b", "y", 5)], "source string, lang string, tokens long")
    target = lambda **shares: spark.createDataFrame(list(shares.items()), "value string, share double")
    with pytest.warns(UserWarning, match="contradict"):
        rake(cells, {"source": target(a=0.9, b=0.1), "lang": target(x=0.1, y=0.9)}, most_sweeps=3)
