"""Near-duplicate texts: MinHash bands find them, odd sketches rate them, full sets decide.

A text is the set of its word shingles. Texts that share a band, a few of their
least hashes, may be alike. An odd sketch folds a text's MinHash samples into a
bitmap by parity: what two texts have in common cancels out in the XOR of their
bitmaps, so the number of bits left tells high similarities precisely. Within
each band, texts whose sketches are close are joined to clusters. Then the texts
of each cluster are compared by their full sets, and only pairs that are as alike
as asked for are links.

Both comparisons run inside tasks and pass over texts that are connected
already, so a group of many copies gives one link per text, not one per pair. A
group too large for one task is cut into tiles, and every two tiles meet in a
task of their own. Equal sets are compared once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.components import component_roots
from salesgrid.llm.tables import keep, read, utf8
from salesgrid.session import settings

# Hashes in a band, and the chance that a pair just alike enough shares no band.
BAND_HASHES, MISSED = 4, 1e-7
# MinHash samples folded into a sketch, and its bits.
SAMPLES, SKETCH_BITS = 256, 512
# Sketches are close if they put a pair within this of the similarity asked for:
# more than five standard deviations of the estimate.
MARGIN = 0.2
# Texts, and shingles, of a group that one task compares at most (two tiles).
TILE_TEXTS, TILE_SHINGLES = 2048, 1 << 20
BLOCK = 1 << 16
# Most texts are like no other: a Bloom filter drops them where they are read, before the join shuffles them.
_FILTER_TEXTS = {"spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
                 "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
                 "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1g"}

_RANDOM = np.random.default_rng(20)
_FLIP, _TIMES = _RANDOM.integers(0, 1 << 32, (2, SAMPLES), np.uint64).astype(np.uint32)
_TIMES |= np.uint32(1)


def _mixed(h: np.ndarray) -> np.ndarray:
    """Hashes whose bits all depend on all bits of ``h``."""
    for times in (0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53):
        h = (h ^ (h >> np.uint64(33))) * np.uint64(times)
    return h ^ (h >> np.uint64(33))


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """The sorted hashes of a text's distinct word shingles.

    A to Z are lower-cased and words are what white space (0x20, 0x09 to 0x0D)
    parts. A text with fewer words than a shingle is one shingle.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(shingle_words, len(words))
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + len(shingles)]
    return np.unique(_mixed(shingles))


def min_hashes(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash samples of non-empty sets, a row for each."""
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    high = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    return np.stack([np.minimum.reduceat((high ^ flip) * times, starts) for flip, times in zip(_FLIP, _TIMES)], axis=1)


def band_keys(samples: np.ndarray, bands: int) -> np.ndarray:
    """A hash of each of the first ``bands`` bands of MinHash samples."""
    keys = np.arange(1, bands + 1, dtype=np.uint64) + np.zeros((len(samples), 1), np.uint64)
    for i in range(BAND_HASHES):
        keys = _mixed(keys + samples[:, i:i + bands * BAND_HASHES:BAND_HASHES])
    return keys


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Bitmaps in which each MinHash sample flips one bit, as rows of 64-bit words."""
    places = _mixed(samples + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    places += (np.arange(len(samples), dtype=np.uint64) * np.uint64(SKETCH_BITS))[:, None]
    flips = np.bincount(places.ravel().astype(np.int64), minlength=len(samples) * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1).view(np.uint64)


def most_bits_apart(similarity: float) -> int:
    """Bits in which the sketches of sets with this similarity are expected to differ."""
    return round(SKETCH_BITS / 2 * (1 - math.exp(-4 * SAMPLES * (1 - similarity) / SKETCH_BITS)))


def _signatures(shingle_words: int, bands: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            begin = 0
            while begin < len(batch):
                sets, total = [], 0
                while begin + len(sets) < len(batch) and total < BLOCK:
                    at = begin + len(sets)
                    sets.append(shingle_set(data[bounds[at]:bounds[at + 1]].tobytes(), shingle_words))
                    total += len(sets[-1])
                size = np.array([len(s) for s in sets])
                some = np.flatnonzero(size)
                keys, sketches = np.zeros((0, bands), np.uint64), np.zeros((0, SKETCH_BITS // 64), np.uint64)
                if len(some):
                    samples = min_hashes([sets[i] for i in some])
                    keys, sketches = band_keys(samples, bands), odd_sketches(samples)
                lists = np.concatenate([[0], np.cumsum(size > 0)])
                rows = slice(begin, begin + len(sets))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id")[rows], batch.column("text_hash")[rows], pa.array(size),
                     pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(lists * bands, pa.int32()), pa.array(keys.ravel().view(np.int64))),
                     pa.array([sketches[lists[i]].tobytes() if n else None for i, n in enumerate(size)], pa.binary())],
                    ["id", "text_hash", "size", "node", "bands", "sketch"])
                begin += len(sets)
    return run


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole runs of equal ``unit``, and where these start. Rows are sorted by ``unit``."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        unit = batch.column("unit").to_numpy()
        last = int(np.searchsorted(unit, unit[-1]))
        if held and held[-1].column("unit")[-1].as_py() != unit[0]:
            yield _with_starts(held)
            held = []
        if last:
            yield _with_starts([*held, batch.slice(0, last)])
            held = []
        held.append(batch.slice(last))
    if held:
        yield _with_starts(held)


def _with_starts(batches: list[pa.RecordBatch]) -> tuple[pa.Table, np.ndarray]:
    table = pa.Table.from_batches(batches)
    unit = table.column("unit").to_numpy()
    return table, np.flatnonzero(np.concatenate([[True], unit[1:] != unit[:-1]]))


class _Labels:
    """Connected members of groups; only links that connect something are kept."""

    def __init__(self, size: int):
        self.of = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def connect(self, pairs: Iterator[tuple[int, int]]) -> None:
        into: dict[int, int] = {}

        def root(x: int) -> int:
            while x in into:
                x = into[x]
            return x

        for a, b in pairs:
            x, y = root(int(self.of[a])), root(int(self.of[b]))
            if x != y:
                into[x] = y
                self.links.append((a, b))
        if into:
            old = np.array(list(into))
            change = np.arange(len(self.of))
            change[old] = [root(x) for x in into]
            self.of = change[self.of]


def _links(table: pa.Table, labels: _Labels) -> pa.RecordBatch:
    a, b = (np.array([link[i] for link in labels.links], np.int64) for i in (0, 1))
    node = table.column("node").combine_chunks()
    return pa.RecordBatch.from_arrays([node.take(pa.array(a)), node.take(pa.array(b))], ["a", "b"])


def _close_sketches(most: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links that connect the members of each ``unit`` whose sketches are at most so many bits apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_groups(batches):
            sketch = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint64).reshape(table.num_rows, -1)
            ends = np.append(starts[1:], table.num_rows)
            end = np.repeat(ends, ends - starts)
            labels = _Labels(table.num_rows)
            # Compare each member with the next, the second next and so on.
            at, step = np.arange(table.num_rows), 1
            while len(at := at[at + step < end[at]]):
                apart = at[labels.of[at] != labels.of[at + step]]
                bits = np.bitwise_count(sketch[apart] ^ sketch[apart + step]).sum(axis=1, dtype=np.int64)
                close = apart[bits <= most]
                labels.connect(zip(close.tolist(), (close + step).tolist()))
                step += 1
            yield _links(table, labels)
    return run


def _alike_sets(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links that connect the members of each ``unit`` whose sets have this similarity or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in _whole_groups(batches):
            sets = [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()]
            labels = _Labels(table.num_rows)
            for begin, end in zip(starts.tolist(), [*starts[1:].tolist(), table.num_rows]):
                size = np.array([len(s) for s in sets[begin:end]])
                shingles, flat = np.unique(np.concatenate(sets[begin:end]), return_inverse=True)
                bounds = np.cumsum(size) - size
                has = np.zeros(len(shingles), np.int64)
                for i in range(end - begin - 1):
                    later = i + 1 + np.flatnonzero(labels.of[begin + i + 1:end] != labels.of[begin + i])
                    later = later[100 * np.minimum(size[later], size[i]) >= percent * np.maximum(size[later], size[i])]
                    if not len(later):
                        continue
                    own = flat[bounds[i]:bounds[i] + size[i]]
                    has[own] = 1
                    if 4 * len(later) < end - begin - i:
                        common = np.array([has[flat[bounds[j]:bounds[j] + size[j]]].sum() for j in later])
                    else:
                        common = np.add.reduceat(has[flat[bounds[i + 1]:]], bounds[i + 1:] - bounds[i + 1])[later - i - 1]
                    has[own] = 0
                    alike = later[100 * common >= percent * (size[later] + size[i] - common)]
                    labels.connect((begin + i, j) for j in (begin + alike).tolist())
            yield _links(table, labels)
    return run


def _in_tiles(rows: DataFrame, group: str) -> DataFrame:
    """Send each row to the ``unit`` of its ``group``, or to each unit where its tile meets another."""
    tile = f"pmod(xxhash64(node, {group}), tiles)"
    return rows.selectExpr("*", f"""explode(if(tiles <= 2, array(xxhash64({group})), transform(
        filter(sequence(0, tiles - 1), t -> t <> {tile}),
        t -> xxhash64({group}, least(t, {tile}), greatest(t, {tile}))))) AS unit""").drop("tiles", group) \
        .repartition("unit").sortWithinPartitions("unit")


def _sets(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            for begin in range(0, len(batch), 256):
                rows = slice(begin, begin + 256)
                sets = [shingle_set(data[a:b].tobytes(), shingle_words).tobytes()
                        for a, b in zip(bounds[:-1][rows], bounds[1:][rows])]
                yield pa.RecordBatch.from_arrays(
                    [*[batch.column(name)[rows] for name in ("node", "cluster", "tiles")], pa.array(sets, pa.binary())],
                    ["node", "cluster", "tiles", "shingles"])
    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group texts linked by word shingle sets of ``percent`` Jaccard similarity or more.

    Returns one row per document: the id column, ``n_shingles`` (the size of its
    set) and ``component``, the smallest id in its group; a document that is like
    no other is its own group.

    ``percent`` is from 70 to 100: below, a text has too few samples for the bands
    needed to miss no link.

    Null texts and texts without words have an empty set and are linked with
    nothing. Repeated rows each return a row, in the same group. Null ids are kept and
    never name a group that has another id. An empty table gives none. Other
    columns are not read.
    """
    if not 70 <= percent <= 100:
        raise ValueError(f"percent is {percent}, not from 70 to 100")
    alike = percent / 100
    bands = math.ceil(math.log(MISSED) / math.log1p(-min(alike, 0.99) ** BAND_HASHES))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.xxhash64(text_column).alias("text_hash"))
    kind = texts.schema["id"].dataType.simpleString()
    signed = keep(texts.mapInArrow(_signatures(shingle_words, bands), f"""
        id {kind}, text_hash long, size long, node binary, bands array<long>, sketch binary"""), "signatures")
    distinct = keep(signed.where("size > 0").groupBy("node").agg(
        F.max(F.struct("id", "text_hash")).alias("named"), F.min("id").alias("first"), F.first("size").alias("size"),
        F.first("bands").alias("bands"), F.first("sketch").alias("sketch")), "distinct-sets")

    # Bands are many and most are a text's own, so sketches join those that are shared.
    banded = distinct.select("node", F.explode("bands").alias("band"))
    shared = keep(banded.groupBy("band").agg(F.count("*").alias("texts")).where("texts > 1")
                  .selectExpr("band", f"ceil(texts / {TILE_TEXTS}) AS tiles"), "shared-bands")
    in_shared = keep(banded.join(shared, "band"), "texts-of-shared-bands").join(distinct.select("node", "sketch"), "node")
    close = keep(_in_tiles(in_shared, "band").mapInArrow(
        _close_sketches(most_bits_apart(alike - MARGIN)), "a binary, b binary"), "close-sketches")
    clusters = keep(component_roots(close).join(distinct.select("node", "named", "size"), "node")
                    .withColumnRenamed("root", "cluster"), "clusters")

    tiles = clusters.groupBy("cluster").agg(
        F.ceil(F.greatest(F.sum("size") / TILE_SHINGLES, F.count("*") / TILE_TEXTS)).alias("tiles"))
    open_texts = keep(clusters.join(tiles, "cluster").select("node", "cluster", "tiles", "named.*")
                      .withColumnRenamed("id", "named_id"), "open-texts").where("tiles > 0")
    # One text of each set; repeated rows of it are the same.
    same = (texts["text_hash"] == open_texts["text_hash"]) & texts["id"].eqNullSafe(open_texts["named_id"])
    with settings(docs.sparkSession, _FILTER_TEXTS):
        found = keep(texts.join(open_texts, same).select("node", "cluster", "tiles", "text"), "found-texts").dropDuplicates(["node"])
    sets = found.mapInArrow(_sets(shingle_words), "node binary, cluster binary, tiles long, shingles binary")
    links = keep(_in_tiles(sets, "cluster").mapInArrow(_alike_sets(percent), "a binary, b binary"), "alike-sets")
    rooted = keep(distinct.select("node", "first").join(component_roots(links), "node", "left")
                  .select("node", "first", F.coalesce("root", "node").alias("root")), "groups")
    components = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return (signed.select("id", "size", F.when(F.col("size") > 0, F.col("node")).alias("node"))
            .join(rooted.join(components, "root").select("node", "component"), "node", "left")
            .select(F.col("id").alias(id_column), F.col("size").alias("n_shingles"),
                    F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("id")).alias("component")))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of each document, and whether it is the one to keep."""
    return near_duplicates(read(spark, data_dir, "documents"), shingle_words=4).select(
        "doc_id", "n_shingles", F.col("component").alias("component_id"),
        F.col("doc_id").eqNullSafe(F.col("component")).alias("kept"))
