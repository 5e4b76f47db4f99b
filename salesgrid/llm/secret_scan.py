"""Finding secrets in texts: known forms, and strings that look random.

Passwords, keys and tokens in known forms are found by pattern. Any other long
string of letters and digits is put to three tests of how random it is for its
encoding: whether it uses its alphabet evenly, how often it changes between
digits, capitals and small letters, and whether neighbouring characters are
correlated. Each test asks how unlikely the result would be for an ordinary
word, name or number of that length, so short strings need a clearer result.

Among millions of ordinary strings some look random by chance. The level that a
string must reach is therefore set from all strings of the corpus, by the
procedure of Benjamini and Hochberg, so that a fixed share at most of what is
reported is ordinary. It is set for each class of lengths by itself, or else
the many short strings would decide on the long ones.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator
from statistics import NormalDist
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.tables import map_texts, read

KINDS = ["assign", "access", "hex", "random"]
REDACTED = "<secret>"

_ASSIGN = re.compile(r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]"""
                     r"""|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_STRINGS = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")

# Encodings, narrowest first: pattern, alphabet size, and the chance that two
# characters of an ordinary string in it are the same.
_ENCODINGS = [
    (re.compile(r"[0-9]+"), 10, 0.2),
    (re.compile(r"[0-9a-f]+|[0-9A-F]+"), 16, 0.15),
    (re.compile(r"[A-Z2-7]+"), 32, 0.08),
    (re.compile(r"[A-Za-z0-9]+"), 62, 0.065),
    (re.compile(r"[A-Za-z0-9+/_-]+"), 64, 0.065),
]
# How often ordinary strings change the class of character, and how strongly
# their neighbouring characters are correlated at least if they count up.
_CHANGES, _CORRELATION = 0.1, 0.5
# The longest length of each class but the last.
_LENGTHS = [24, 32, 48, 64]
# Levels are counted in steps of a tenth of a power of ten.
_STEPS, _MOST = 10, 300
_NORMAL = NormalDist()


class Span(NamedTuple):
    """Where a secret is, in characters, the end exclusive."""

    kind: str
    start: int
    end: int


def _character_class(c: str) -> int:
    return 0 if c.isdigit() else 1 if c.isupper() else 2


def ordinariness(string: str) -> float:
    """The chance that an ordinary string of this length looks as random.

    1 for strings of letters in one case or with one leading capital, which
    are words.
    """
    if string.isalpha() and string[1:].islower() or string.isalpha() and string.isupper():
        return 1.0
    n = len(string)
    _, size, alike = next(e for e in _ENCODINGS if e[0].fullmatch(string))
    counts = [string.count(c) for c in set(string)]
    uneven = size / n * sum(c * c for c in counts) - n
    extra = n * (size * alike - 1)
    z = [(uneven - (size - 1 + extra)) / math.sqrt(2 * (size - 1 + 2 * extra))]

    # Separators part the words of names and dates; they are no class.
    classes = [_character_class(c) for c in string if c.isalnum()]
    changes = sum(a != b for a, b in zip(classes, classes[1:]))
    pairs = len(classes) - 1
    if size > 10 and pairs > 0:
        z.append(-(changes - _CHANGES * pairs) / math.sqrt(_CHANGES * (1 - _CHANGES) * pairs))

    codes = [ord(c) for c in string]
    mean = sum(codes) / n
    spread = sum((c - mean) ** 2 for c in codes)
    together = sum((a - mean) * (b - mean) for a, b in zip(codes, codes[1:]))
    correlation = min(0.999, abs(together / spread)) if spread else 0.999
    z.append((math.atanh(correlation) - math.atanh(_CORRELATION)) * math.sqrt(n - 3))
    return _NORMAL.cdf(sum(z) / math.sqrt(len(z)))


def _class_of(length: int) -> int:
    return sum(length > most for most in _LENGTHS)


def _level(chance: float) -> int:
    """The chance as a level: higher is less ordinary."""
    return min(_MOST, int(-_STEPS * math.log10(max(chance, 1e-300))))


def _random_looking(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Start, end, class of length and level of each long string."""
    for m in _STRINGS.finditer(text):
        yield m.start(), m.end(), _class_of(m.end() - m.start()), _level(ordinariness(m[0]))


def known_forms(text: str) -> list[Span]:
    """Secrets in known forms, leftmost and without overlaps within a kind."""
    spans = [Span("assign", m.start(), m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 8]
    spans += [Span("access", m.start(), m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    spans += [Span("hex", m.start(), m.end()) for m in _HEX.finditer(text)]
    return spans


def find_secrets(text: str, levels: dict[int, int]) -> list[Span]:
    """All secrets of a text, by start and then kind; known forms go first where they overlap."""
    spans = known_forms(text)
    for start, end, of_length, level in _random_looking(text):
        if level >= levels.get(of_length, _MOST + 1) and not any(s.start < end and start < s.end for s in spans):
            spans.append(Span("random", start, end))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind), s.end))


def levels_of(counts: dict[tuple[int, int], int], false_share: float) -> dict[int, int]:
    """The level to reach in each class of lengths, from how many strings have each level.

    It is the lowest at which the expected number of ordinary strings is within
    ``false_share`` of all strings that reach it. A class without one is absent.
    """
    levels = {}
    for of_length in {k[0] for k in counts}:
        own = {level: n for (c, level), n in counts.items() if c == of_length}
        total, reached = sum(own.values()), 0
        for level in sorted(own, reverse=True):
            reached += own[level]
            if total * 10 ** (-level / _STEPS) <= false_share * reached:
                levels[of_length] = level
    return levels


def learn_levels(docs: DataFrame, text_column: str = "text", false_share: float = 0.01) -> dict[int, int]:
    """Set the levels from all long strings of a corpus."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [x[2:] for text in batch.column(0) for x in _random_looking(text.as_py() or "")]
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in (0, 1)], ["length", "level"])

    # At most one row for each class and level.
    counted = map_texts(docs.select(text_column), run, "length long, level long").groupBy("length", "level").count()
    return levels_of({(r["length"], r["level"]): r["count"] for r in counted.collect()}, false_share)


def secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
            false_share: float = 0.01) -> DataFrame:
    """Find the secrets of each text.

    Returns one row per document: the id column and ``spans``, an array of
    ``kind``, ``start`` and ``end`` (characters, end exclusive) by start and
    kind. ``false_share`` bounds the share of ordinary strings among those
    reported as ``random``.

    Null and empty texts have no spans. Repeated rows each return a row, and
    count each when the levels are set. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    levels = learn_levels(texts, "text", false_share)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [[s._asdict() for s in find_secrets(text.as_py() or "", levels)] for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(spans, kind)], ["id", "spans"])

    id_type = texts.schema["id"].dataType.simpleString()
    return (map_texts(texts, run, f"id {id_type}, spans array<struct<kind: string, start: long, end: long>>")
            .withColumnRenamed("id", id_column))


def _redact(text: str | None, levels: dict[int, int]) -> str | None:
    spans = find_secrets(text or "", levels)
    if not spans:
        return text
    parts, end = [], 0
    for s in spans:
        if s.start >= end:
            parts += [text[end:s.start], REDACTED]
        end = max(end, s.end)
    return "".join([*parts, text[end:]])


def redact(docs: DataFrame, text_column: str = "text", false_share: float = 0.01) -> DataFrame:
    """The documents with every secret replaced by a mark; all columns and rows stay.

    Overlapping secrets become one mark. Null texts stay null.
    """
    levels = learn_levels(docs, text_column, false_share)
    at = docs.columns.index(text_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([_redact(text.as_py(), levels) for text in batch.column(at)], batch.column(at).type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return map_texts(docs, run, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of each document: counts of known forms and all spans as text."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return secrets(read(spark, data_dir, "documents")).select(
        "doc_id", *(count(k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"))
