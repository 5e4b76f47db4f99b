"""Source divergence against a plain count of all words."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from salesgrid.llm.divergence import divergence, word_counts
from tests.conftest import spark

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, term string"


def words(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")]


def plain(rows, least_docs=3, top_terms=200):
    docs, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        counts[lang or "", source or ""].update(words(text))
        docs[lang or ""].update(set(words(text)))
    out = []
    for lang in docs:
        kept = [w for w, n in docs[lang].items() if n >= least_docs]
        of = {s: c for (l, s), c in counts.items() if l == lang}
        def shares(count):
            total = sum(count[w] for w in kept)
            return {w: 1 + 10**9 * (count[w] + 1) // (total + len(kept)) for w in kept}
        share = {s: shares(c) for s, c in of.items()}
        whole = shares(sum(of.values(), Counter()))
        far = lambda p, q: (p - q) * (p - q) // q
        for s in of:
            parts = {"pair": [(o, sum(far(share[s][w], share[o][w]) for w in kept)) for o in of if o != s],
                     "term": [(w, far(share[s][w], whole[w])) for w in kept if of[s][w] and share[s][w] > whole[w]]}
            for part, items in parts.items():
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                for rank, (item, value) in enumerate(items[:top_terms if part == "term" else None], 1):
                    out.append((lang, s, part, item, value, rank))
    return sorted(out)


def test_words_of_all_lengths_are_counted():
    rng = random.Random(1)
    stems = ["", "a", "abcdefg", "abcdefgh", "abcdefghi", "Straße", "naïve" * 5, "x" * 3000, "x" * 3000 + "y", "漢字"]
    texts = [" ".join(rng.choice(stems) + rng.choice(["", "Z", "é"]) for _ in range(rng.randrange(40))) for _ in range(60)]
    texts[5:5] = ["", "7 - 8", "glued", "words"]
    groups = np.array([rng.randrange(3) for _ in texts])
    data = [t.encode() for t in texts]
    got_words, word, group, count, docs = word_counts(
        np.frombuffer(b"".join(data), np.uint8), np.cumsum([0] + [len(d) for d in data]), groups)
    want = Counter((w, g) for t, g in zip(texts, groups) for w in words(t))
    want_docs = Counter((w, g) for t, g in zip(texts, groups) for w in set(words(t)))
    assert got_words == sorted(w.encode() for w in {w for w, _ in want})
    keys = [(got_words[w].decode(), g) for w, g in zip(word, group)]
    assert dict(zip(keys, count)) == want and dict(zip(keys, docs)) == want_docs


def test_agrees_with_plain_count(spark):
    rng = random.Random(2)
    vocabulary = ["the", "The", "of", "Zebra", "über", "rare"] + [f"w{chr(97 + i)}" for i in range(20)]
    rows = [(" ".join(rng.choices(vocabulary, k=rng.randrange(60))), rng.choice(["en", "de", None, ""]),
             rng.choice(["s1", "s1", "s2", "s3", None])) for _ in range(150)]
    rows += [(None, "en", "silent"), ("", "xx", "only"), ("unheard", "yy", "a"), ("words", "yy", "b"),
             ("long " * 100_000, "en", "s1")] + [("same text", "en", "s9")] * 5
    docs = spark.createDataFrame([(1, *row, "clash") for row in rows], SCHEMA)
    got = sorted(tuple(r) for r in divergence(docs, top_terms=7).select(
        "lang", "source", "part", "item", "value", "rank").collect())
    assert got == plain(rows, top_terms=7)
    assert divergence(docs.limit(0)).count() == 0
