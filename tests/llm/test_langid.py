"""Language identification: exact sums on small vocabularies, accuracy on held-out texts."""

from __future__ import annotations

import itertools
import math
import os

import pytest
from pyspark.sql import functions as F

from salesgrid.llm import langid
from salesgrid.llm.tables import read


def every_cut(text: str):
    for cuts in itertools.product([0, 1], repeat=len(text) - 1):
        edges = [0, *(i + 1 for i, c in enumerate(cuts) if c), len(text)]
        yield [text[a:b] for a, b in zip(edges, edges[1:])]


def test_word_probability_sums_all_segmentations():
    pieces = {"▁": (.1, .2), "▁a": (.2, .1), "a": (.05, .3), "b": (.1, .1), "ab": (.3, .05), "ba": (.01, .02), "bab": (.1, 0.0)}
    model = langid.Model(["x", "y"], pieces, 3)
    for word in ("a", "abab", "babcab"):
        want = [sum(math.prod(pieces.get(p, (langid.RARE,) * 2 if len(p) == 1 else (0, 0))[lang] for p in cut)
                    for cut in every_cut("▁" + word)) for lang in (0, 1)]
        assert langid.word_log_probability(word, model) == pytest.approx([math.log(w) for w in want])
    known = langid._KnownWords(model)
    known.add({"a", "abab", "½", "babcab", "ab" * 30})
    for word in ("a", "abab", "babcab", "ab" * 30):
        assert known.table[known.rows[word]] == pytest.approx(langid.word_log_probability(word, model))
    assert known.rows["½"] == 0
    expected = langid._expected_pieces("abab", {p: v[0] for p, v in pieces.items()}, 3)
    cuts = [(c, math.prod(pieces.get(p, (0,))[0] for p in c)) for c in every_cut("▁abab")]
    assert expected["ab"] == pytest.approx(sum(w * c.count("ab") for c, w in cuts) / sum(w for _, w in cuts))
    long = langid.word_log_probability("ab" * 5000, model)
    assert long[0] == pytest.approx(2 * langid.word_log_probability("ab" * 2500, model)[0], rel=1e-2)


def test_accuracy_on_held_out_texts(spark, small_dir):
    docs = read(spark, small_dir, "documents")
    rows = langid.document_languages(spark, small_dir).join(docs.select("doc_id", "lang", "text"), "doc_id").collect()
    assert len(rows) == docs.count()
    test = [r for r in rows if r.held_out and len(r.text.split()) > 20]
    assert sum(r.lang == r.lang_pred for r in test) >= 0.97 * len(test) > 20
    assert all(0 <= r.score <= 1 for r in rows)


def test_untaught_language_is_rejected(spark, small_dir):
    docs = read(spark, small_dir, "documents").where("size(split(text, ' ')) > 20")
    for untaught in ("de", "es"):
        model = langid.learn_from_documents(docs.where(F.col("lang") != untaught))
        kept = {r.doc_id for r in langid.in_known_languages(docs, model).collect()}
        rows = docs.select("doc_id", "lang").collect()
        other = [r.doc_id in kept for r in rows if r.lang == untaught]
        taught = [r.doc_id in kept for r in rows if r.lang != untaught]
        assert sum(other) <= 0.05 * len(other) and sum(taught) >= 0.97 * len(taught), (untaught, sum(other), len(other), sum(taught), len(taught))


def test_odd_rows(spark):
    schema = "doc_id long, text string, lang string, score int"
    docs = spark.createDataFrame([
        (1, "the house and the garden are the best of the town", "en", 0), (3, "die Häuser und der Garten sind schön", "de", 0),
        (3, "die Häuser und der Garten sind schön", "de", 0), (4, None, "en", 0), (5, "", "en", 0), (6, "12 ½ ² __ !", None, 0),
        (None, "the garden", None, 0), (8, "die Häuser " * 3000, None, 0), (9, "und" * 3000, None, 0)], schema)
    model = langid.learn(docs.withColumnRenamed("doc_id", "id"),
                         langid.vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")))
    got = sorted(((r.doc_id or 0, r.lang_pred) for r in langid.identify(docs, model).collect()))
    assert got == [(0, "en"), (1, "en"), (3, "de"), (3, "de"), (4, "und"), (5, "und"), (6, "und"), (8, "de"), (9, got[-1][1])]
    nothing = langid.learn(docs.limit(0).withColumnRenamed("doc_id", "id"), ["a"])
    assert {r.lang_pred for r in langid.identify(docs, nothing).collect()} == {"und"}
    assert langid.identify(docs.limit(0), model).collect() == []
