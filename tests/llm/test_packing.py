"""Packing keeps every token exactly once, gapless, with little padding."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from salesgrid.llm.packing import WordTokens, pack, pack_lengths
from salesgrid.llm.tables import read

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts: dict[int, str | None], capacity: int) -> float:
    """Compare all pieces with whole texts tokenised directly; return the share of padding."""
    plain = Tokenizer.from_file(TOKENIZER)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert pieces.keys() == texts.keys()
    for doc, of in pieces.items():
        ids = np.array([*plain.encode(texts[doc] or "", add_special_tokens=False).ids, 1], "<u4")
        start = 0
        for r in sorted(of, key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (start, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[start:start + r.length].tobytes())
            start += r.length
        assert start == len(ids)
    padding = 0
    for of in sequences.values():
        end = 0
        for offset, length in sorted(of):
            assert offset == end
            end += length
        assert end <= capacity
        padding += capacity - end if end & (end - 1) else 0
    assert sorted(sequences) == list(range(len(sequences)))
    return padding / (capacity * max(1, len(sequences)))


def test_documents(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        docs = read(spark, folder, "documents")
        padding = check(pack(docs, TOKENIZER).collect(), {r.doc_id: r.text for r in docs.collect()}, 2048)
        assert padding < 0.02


def test_odd_texts(spark):
    texts = dict(enumerate([None, "", " \n\t", "don't  STOP", "é ́x \x1c\x85\xa0y z", "<|endoftext|> a<|endoftext|>b",
                            "x" * 3000, "12 ½ ΑΣ ΟΔΟΣ　İ", "a b " * 999]))
    rows = spark.createDataFrame([(i, t, 1) for i, t in texts.items()], "doc_id long, text string, length int")
    check(pack(rows, TOKENIZER, capacity=64).collect(), texts, 64)
    assert len(pack(rows.union(rows), TOKENIZER).where("doc_id = 3").collect()) == 2
    assert pack(rows.limit(0), TOKENIZER).collect() == []


def test_word_by_word_ids_equal_whole_text():
    plain, words = Tokenizer.from_file(TOKENIZER), WordTokens(TOKENIZER)
    rng = random.Random(4)
    for _ in range(300):
        text = "".join(rng.choice(" \n\tabAZéß'.#12́̀ſΣ語\xa0​\x1f") for _ in range(40))
        assert np.frombuffer(next(words.encode([text.encode()])), "<u4").tolist() == plain.encode(text).ids


def test_pack_lengths():
    rng = random.Random(9)
    for _ in range(50):
        histogram = {rng.randint(1, 100): rng.randint(1, 500) for _ in range(rng.randint(0, 60))}
        packed = defaultdict(int)
        for p in pack_lengths(histogram, 100):
            assert sum(p.lengths) <= 100 and p.count > 0
            for length in p.lengths:
                packed[length] += p.count
        assert packed == histogram
