"""Text counts against a plain version, and outliers planted among ordinary texts."""

from __future__ import annotations

import random
import re

from salesgrid.llm.quality import judge, text_counts


def plain_counts(text: str) -> tuple[int, int, int, int, int]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(repeated))


def test_counts():
    rng = random.Random(3)
    texts = ["", " \n\v ", "ä", "a b c d e", "a b c d e a b c d e", "x " * 30, "l m\nl m\n\n \nl m|", "é #<"]
    texts += ["".join(rng.choice(["a", "b", "ü ", " ", "\n", "$ "]) for _ in range(rng.randint(5, 400))) for _ in range(60)]
    texts += [" ".join(f"w{rng.randint(0, 9000)}" for _ in range(9000)) + " p q r s t u" * 2]
    for text in texts[:-1]:
        assert text_counts(text.encode()) == plain_counts(text)
    assert text_counts(texts[-1].encode())[4] == 12


def test_outliers_among_ordinary_texts(spark):
    rng = random.Random(4)
    prose = lambda n=80: " ".join("".join(rng.choice("etaoinshr") for _ in range(rng.randint(2, 9))) for _ in range(n))
    rows = [(i, prose(rng.randint(15, 300)), "en", "a" if i % 2 else None, 0) for i in range(400)]
    rows += [(i, " ".join(w + "$$$" for w in prose().split()), "en", "a", 0) for i in range(400, 440)]
    rows += [(440, None, "en", "a", 0), (441, "", None, None, 0), (442, prose(5), "en", "a", 0),
             (443, "the same words again " * 40, "en", "a", 0), (444, prose(), "xx", "b", 0), (0, *rows[0][1:])]
    # Junk in a language of few texts.
    rows += [(i, prose(), "rare", "b", 0) for i in range(450, 459)] + [(459, "$$ ## " * 3 + " ".join(w + "|||" for w in prose().split()), "rare", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_words int")
    got = judge(docs).collect()
    assert len(got) == len(rows)
    kept = {r.doc_id for r in got if r.kept}
    assert kept == {*range(400), 444, *range(450, 459)}
    assert {r.doc_id for r in got if r.base_failed} == {440, 441, 442, 443}
    assert judge(docs.limit(0)).collect() == []
