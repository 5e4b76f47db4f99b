"""Removal of repeated strings against a brute-force version."""

from __future__ import annotations

import random

from salesgrid.llm.repeats import without_repeats


def brute(texts: list[str | None], window: int) -> list[tuple[bytes, list[tuple[int, int]]]]:
    data = [(t or "").encode() for t in texts]
    seen: dict[bytes, int] = {}
    for d in data:
        for i in range(len(d) - window + 1):
            seen[d[i:i + window]] = seen.get(d[i:i + window], 0) + 1
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - window + 1):
            if seen[d[i:i + window]] > 1:
                gone[i:i + window] = b"\1" * window
        spans, i = [], 0
        while (i := gone.find(1, i)) >= 0:
            end = gone.find(0, i)
            end = len(d) if end < 0 else end
            spans.append((i, end))
            i = end
        out.append((bytes(b for b, g in zip(d, gone) if not g), spans))
    return out


def made_texts() -> list[str | None]:
    """Random texts with shared passages, copies, edits and periodic runs."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeé") for _ in range(rng.randint(1, 6)))
    prose = lambda n: " ".join(word() for _ in range(n))
    shared = [prose(n) for n in (8, 15, 30, 60)]
    texts: list[str | None] = [None, "", "short", "x" * 300, "ab" * 90, "x" * 39, "x" * 41]
    for _ in range(60):
        parts = [prose(rng.randint(0, 30))]
        for _ in range(rng.randint(0, 3)):
            passage = rng.choice(shared)
            cut = rng.randint(0, len(passage) // 2)
            parts += [passage[cut:cut + rng.randint(10, 200)], prose(rng.randint(0, 10))]
        texts.append("".join(parts))
    edited = list(texts[20] or "")
    edited[len(edited) // 2] = "#"
    return texts + [texts[10], texts[10], "".join(edited), prose(400) + shared[3] + prose(3) + shared[3]]


def test_matches_brute_force(spark):
    texts = made_texts()
    for window, anchor in ((40, 20), (40, 8)):
        rows = spark.createDataFrame([(i, t, "other") for i, t in enumerate(texts)],
                                     "doc_id long, text string, id string").repartition(3)
        got = {r.doc_id: (bytes(r.kept), [(s.start, s.end) for s in r.removed])
               for r in without_repeats(rows, window=window, anchor=anchor).collect()}
        assert got == dict(enumerate(brute(texts, window)))


def test_null_and_shared_ids(spark):
    texts = made_texts()
    rows = spark.createDataFrame([((None, 1, 2)[i % 3], t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = [(r.doc_id or 0, bytes(r.kept), [(s.start, s.end) for s in r.removed])
           for r in without_repeats(rows.repartition(3), window=40, anchor=20).collect()]
    assert sorted(got) == sorted((i % 3, *want) for i, want in enumerate(brute(texts, 40)))


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert without_repeats(empty).collect() == []


def test_windows_longer_than_one_step(spark, monkeypatch):
    """Texts are handled in steps; a passage across a step's border is found."""
    from salesgrid.llm import byte_windows

    import numpy as np
    monkeypatch.setattr(byte_windows, "STEP", 500)
    rng = np.random.default_rng(3)
    data = rng.integers(97, 100, 4000).astype(np.uint8)
    runs = byte_windows.window_runs(data, np.array([0, 1500, 1510, 4000]), 40, 20)
    starts = np.concatenate([np.arange(s, s + n) for r in runs for s, n in zip(r.start, r.length)])
    assert sorted(starts) == [*range(1500 - 39), *range(1510, 4000 - 39)]
