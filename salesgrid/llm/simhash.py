"""Near-duplicate texts by SimHash fingerprints at most two bits apart.

A fingerprint sums up a text's word shingles in 64 bits, and texts that differ
in few shingles get fingerprints that differ in few bits.

Fingerprints are cut into segments of four bits, and each is mapped to the
counts of set bits in its segments. Two fingerprints differ in at least as many
bits as their counts do in total, so those within two bits of each other both
lie within one step of a common point of this grid. Fingerprints that share no
grid point with any other are done after one sum.

For the rest, two fingerprints are within two bits exactly if some 64-bit value
is within one bit of both. Grouping by such values verifies all links of a grid
point without comparing its pairs; at most 65 fingerprints meet at a value,
however many near copies there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.components import component_roots
from salesgrid.llm.tables import keep, map_texts, read, utf8

SEGMENTS = 16
# One bit in each segment.
_LOW_BITS = int("0001" * SEGMENTS, 2)
_BLOCK = 1 << 16


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text, as an unsigned number.

    Letters A to Z are lower-cased and words are what white space (0x20, 0x09
    to 0x0D) parts. A bit is set if over half of the shingles' hashes have it.
    A text with fewer words than a shingle is one shingle; without words it is 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size))))
    count = len(words) - size + 1
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), "<u8", count)
    ones = np.zeros(64, np.int64)
    for i in range(0, count, _BLOCK):
        part = hashes[i:i + _BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return sum(1 << i for i in np.flatnonzero(2 * ones > count).tolist())


def _fingerprints(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            prints = [fingerprint(data[a:b].tobytes(), shingle_words) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "fingerprint"])
    return run


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all ``prints(fingerprint)`` within two bits.

    Any two of them are connected, directly or by way of a third one that is
    within two bits of both. The input has no repeats.
    """
    counts = " + ".join(f"(shiftrightunsigned(fingerprint, {i}) & {_LOW_BITS}L)" for i in range(4))
    # Steps from a fingerprint to the grid points around it: none, or a bit more
    # or less in a segment, where the segment has room for it.
    near = prints.selectExpr("fingerprint", f"{counts} AS counts").selectExpr("fingerprint", f"""explode(concat(
        array(struct(-1 AS segment, 0 AS lost, counts AS point)),
        transform(filter(sequence(0, {SEGMENTS - 1}), s -> (shiftright(counts, 4 * s) & 7) < 4),
                  s -> struct(s AS segment, 0 AS lost, counts + shiftleft(1L, 4 * s) AS point)),
        transform(filter(sequence(0, {SEGMENTS - 1}), s -> (shiftright(counts, 4 * s) & 7) > 0),
                  s -> struct(s AS segment, 1 AS lost, counts - shiftleft(1L, 4 * s) AS point)))) AS step""").select(
        "fingerprint", "step.*")
    shared = keep(near.groupBy("point").count().where("count > 1").select("point"), "shared-points")
    between = near.join(shared, "point", "left_semi").selectExpr("fingerprint", """explode(
        if(segment < 0, array(fingerprint), transform(
            filter(sequence(4 * segment, 4 * segment + 3), b -> (shiftrightunsigned(fingerprint, b) & 1) = lost),
            b -> fingerprint ^ shiftleft(1L, b)))) AS value""")
    met = between.groupBy("value").agg(F.collect_set("fingerprint").alias("met")).where("size(met) > 1")
    return (met.select(F.array_min("met").alias("a"), F.explode("met").alias("b"))
            .where("a <> b").distinct())


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3) -> DataFrame:
    """Group texts whose fingerprints are linked by steps of at most two bits.

    Returns one row per document: the id column, ``fingerprint`` (64 bits as a
    long) and ``component``, the smallest id in the document's group; a
    document without near copies is its own group.

    Null and empty texts have the fingerprint 0 and form one group. Repeated
    rows each return a row, in the same group. Null ids are kept and never name
    a group that has another id. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    prints = keep(map_texts(texts, _fingerprints(shingle_words), f"id {kind}, fingerprint long"), "fingerprints")
    firsts = keep(prints.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = component_roots(near_fingerprints(firsts.select("fingerprint")))
    grouped = keep(firsts.join(roots, F.col("fingerprint") == F.col("node"), "left")
                   .select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), "groups")
    components = keep(grouped.groupBy("root").agg(F.min("first").alias("component")), "components")
    of_print = keep(grouped.join(components, "root").select("fingerprint", "component"), "component-of-fingerprint")
    return (prints.join(of_print, "fingerprint")
            .select(F.col("id").alias(id_column), "fingerprint", "component"))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            shingle_words: int = 3) -> DataFrame:
    """One document of each group of near duplicates, that with the smallest id; all columns stay.

    Rows are told apart by a key of their own, so different texts all stay if
    they share an id or have none.
    """
    keyed = keep(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "keyed-documents")
    text, own_id = F.col("doc")[text_column], F.col("doc")[id_column]
    # Rows without an id come last.
    key = F.struct(own_id.isNull().alias("unnamed"), own_id.alias("id"), "row")
    groups = near_duplicates(keyed.select(key.alias("key"), text.alias("text")), "key", "text", shingle_words)
    first = groups.where("key.row = component.row").select(F.col("key.row").alias("row"))
    return keyed.join(first, "row", "left_semi").select("doc.*")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of each document."""
    return near_duplicates(read(spark, data_dir, "documents")).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"))
