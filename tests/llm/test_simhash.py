"""SimHash fingerprints and groups against brute-force versions."""

from __future__ import annotations

import random

import xxhash

from salesgrid.llm.components import component_roots
from salesgrid.llm.simhash import fingerprint, near_duplicates, near_fingerprints, without_near_duplicates


def plain_fingerprint(text: str) -> int:
    words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    parts = [w for w in words.split(" ") if w]
    shingles = [" ".join(parts[i:i + 3]) for i in range(max(1, len(parts) - 2))] if parts else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(prints: list[int]) -> list[int]:
    """For each fingerprint the first index it is linked to, by comparing all pairs."""
    of = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and of[j] < of[i]:
                    of[i], changed = of[j], True
    return of


def test_fingerprint():
    for text in ("", " \n", "One", "one TWO", "a b c", "a b c d É é x\ty a b c", "w " * 70000):
        assert fingerprint(text.encode()) == plain_fingerprint(text)


def test_links_match_brute_force(spark):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(30)} | {0, (1 << 64) - 1, 1 << 63, 3 << 62}
    for p in list(prints):  # chains, stars and neighbours just too far away
        for _ in range(6):
            for _ in range(rng.randint(1, 4)):
                p ^= 1 << rng.randrange(64)
            prints.add(p)
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long"))
    of = dict(component_roots(links).collect())
    roots = [of.get(p, p) for p in signed]
    want = groups(prints)
    assert [roots.index(r) for r in roots] == want


def test_long_chain_and_large_star(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, i) for i in range(1001, 1500)]
    of = dict(component_roots(spark.createDataFrame(chain + star + [(7, 7)], "a long, b long")).collect())
    assert len({of[i] for i in range(301)}) == 1 and len({of[i] for i in range(1000, 1500)}) == 1
    assert of[0] != of[1000] and len(of) == 801


def test_groups_of_texts(spark):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(["sun", "sea", "hill", "Tree", "ROAD"]) for _ in range(300)) for _ in range(12)]
    texts += [texts[0], texts[1] + " end", None, "", " \n ", "one", "ONE"]
    rows = spark.createDataFrame([(i + 5, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, id int")
    got = {r.doc_id: (r.fingerprint % (1 << 64), r.component) for r in near_duplicates(rows).collect()}
    prints = [plain_fingerprint(t or "") for t in texts]
    assert got == {i + 5: (p, g + 5) for i, (p, g) in enumerate(zip(prints, groups(prints)))}
    assert near_duplicates(rows.limit(0)).collect() == []


def test_one_of_each_group_stays_whatever_its_id(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice(["sun", "sea", "hill", "tree", "road"]) for _ in range(200)) for _ in range(6)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3]), (7, texts[3]),
            (8, texts[3]), (9, texts[4]), (None, texts[4]), (3, texts[5])]
    got = without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id or 0) for r in got) == sorted(zip(texts, (0, 0, 7, 7, 9, 3)))
