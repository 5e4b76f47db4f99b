"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if it lies in a string of ``window`` bytes that also starts
anywhere else, in the same text or another. Strings are judged on the input,
overlapping ones count, and none crosses from one text into the next.

Sorting every suffix of a corpus moves each byte's suffix through disk many
times. Here only a content-defined sample of suffixes is grouped, about one
per 50 bytes, and the verdicts on all others are induced from the sample's
neighbourhood (see :mod:`salesgrid.llm.byte_windows`):

1. A sampled suffix whose anchor occurs once has no repeated window.
2. Of the rest, equal contexts settle all windows in them at once.
3. Only where contexts with the same anchor differ, which is at the borders of
   repeated passages, single windows are compared, once for each distinct
   context.

Grouping keys are 128 bits of hashes. Counts are summed before each shuffle,
written, and joined back. Both sides of such a join are plain shuffles, which
adaptive execution splits where one key is hot, so a passage that a third of
all texts share never gathers in one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.byte_windows import STEP, SubstringHashes, window_runs
from salesgrid.llm.tables import keep, keep_for_now, read, utf8

Batches = Iterator[pa.RecordBatch]
ANCHOR_BYTES = 100


def _find_runs(window: int, anchor: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            ids = batch.column("id")
            for found in window_runs(data, bounds, window, anchor):
                text = np.searchsorted(bounds, found.start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(text)), pa.array(found.start - bounds[text]), pa.array(found.length),
                     pa.array(found.anchor_hash.view(np.int64)), pa.array(found.context_hash.view(np.int64))],
                    ["id", "start", "length", "anchor", "context"])
    return run


def _single_windows(window: int) -> Callable[[Batches], Batches]:
    """Each window of the listed runs, with its hash."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            for row, runs in enumerate(batch.column("runs")):
                text = data[bounds[row]:bounds[row + 1]]
                listed = sorted((r["start"], r["length"], r["anchor"], r["copies"]) for r in runs.as_py())
                while listed:
                    # The runs that begin within one stretch share its prefix sums.
                    base = listed[0][0]
                    near = [r for r in listed if r[0] + r[1] <= base + STEP]
                    listed = listed[len(near):]
                    end = max(r[0] + r[1] for r in near) + window - 1
                    start = np.concatenate([np.arange(s, s + n) for s, n, *_ in near])
                    repeat = [r[1] for r in near]
                    hashes = SubstringHashes(text[base:end]).at(start - base, window)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id").slice(row, 1).take(pa.array(np.zeros(len(start), np.int64))),
                         pa.array(start), pa.array(np.repeat([r[2] for r in near], repeat)),
                         pa.array(hashes.view(np.int64)), pa.array(np.repeat([r[3] for r in near], repeat))],
                        ["id", "start", "anchor", "hash", "copies"])
    return run


def _cut(window: int) -> Callable[[Batches], Batches]:
    """Texts without the bytes that the listed windows cover."""
    def run(batches: Batches) -> Batches:
        for batch in batches:
            data, bounds = utf8(batch.column("text"))
            kept, spans = [], []
            for row, runs in enumerate(batch.column("runs")):
                text = data[bounds[row]:bounds[row + 1]]
                if not runs.is_valid:
                    kept.append(text.tobytes())
                    spans.append([])
                    continue
                start = runs.values.field("start").to_numpy()
                order = np.argsort(start, kind="stable")
                start = start[order]
                end = start + runs.values.field("length").to_numpy()[order] + window - 1
                reach = np.maximum.accumulate(end)
                opens = np.flatnonzero(np.append(True, start[1:] > reach[:-1]))
                start, end = start[opens], reach[np.append(opens[1:], len(reach)) - 1]
                edges = [0, *np.column_stack([start, end]).ravel().tolist(), len(text)]
                kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2])))
                spans.append([{"start": a, "end": b} for a, b in zip(edges[1::2], edges[2::2])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                ["id", "kept", "removed"])
    return run


def _more_than_once(df: DataFrame, *keys: str) -> DataFrame:
    """The keys that several rows share."""
    return keep(df.groupBy(*keys).count().where("count > 1").select(*keys), "repeated-keys")


def repeated_windows(texts: DataFrame, window: int = 200, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Starts of repeated windows in ``texts(id, text)``, as runs.

    Returns ``id``, ``start`` (a byte offset) and ``length`` (how many windows
    in a row, each starting a byte after the last, are repeated).
    """
    kind = texts.schema["id"].dataType.simpleString()
    found = keep_for_now(texts.mapInArrow(
        _find_runs(window, anchor),
        f"id {kind}, start long, length long, anchor long, context long"), "window-runs")
    repeated = _more_than_once(found.table, "anchor")
    runs = keep(found.table.join(repeated, "anchor", "left_semi"), "repeated-anchors")
    found.drop()

    contexts = keep(runs.groupBy("anchor", "context").agg(
        F.count("*").alias("copies"), F.min(F.struct("id", "start", "length")).alias("first")), "contexts")
    settled = runs.join(contexts.where("copies > 1").select("anchor", "context"),
                        ["anchor", "context"], "left_semi").select("id", "start", "length")

    open_runs = (contexts.join(_more_than_once(contexts, "anchor"), "anchor", "left_semi")
                 .groupBy(F.col("first.id").alias("of"))
                 .agg(F.collect_list(F.struct("first.start", "first.length", "anchor", "copies")).alias("runs")))
    windows = keep(texts.join(open_runs, F.col("id").eqNullSafe(F.col("of")))
                   .select("id", "text", "runs")
                   .mapInArrow(_single_windows(window),
                               f"id {kind}, start long, anchor long, hash long, copies long"), "windows")
    single = (windows.where("copies = 1").join(_more_than_once(windows, "anchor", "hash"), ["anchor", "hash"], "left_semi")
              .select("id", "start", F.lit(1).cast("long").alias("length")))
    return settled.unionByName(single)


def without_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    window: int = 200, anchor: int = ANCHOR_BYTES) -> DataFrame:
    """Texts without the bytes of strings that occur more than once.

    Returns one row per document: the id column, ``kept`` (the remaining bytes
    of the UTF-8 text, as binary because a cut may part a character) and
    ``removed`` (maximal removed byte ranges, end exclusive, in order).

    A null text counts as empty, and texts shorter than ``window`` bytes stay
    whole. Repeated rows are copies of each other, so their texts go if long
    enough. Ids may be null or shared by different texts. Other columns are not
    read.
    """
    # Equal texts have equal runs, so a hash of the whole text beside the id tells enough apart.
    name = F.coalesce(F.col(id_column).cast("string"), F.lit(""))
    key = F.unhex(F.md5(F.concat_ws("\n", name, F.col(text_column)).cast("binary")))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), key.alias("key"))
    kind = texts.schema["id"].dataType.simpleString()
    runs = keep(repeated_windows(texts.select(F.col("key").alias("id"), "text"), window, anchor)
                .groupBy(F.col("id").alias("key"))
                .agg(F.collect_set(F.struct("start", "length")).alias("runs")), "repeated-windows")
    return (texts.join(runs, "key", "left")
            .select("id", "text", "runs")
            .mapInArrow(_cut(window), f"id {kind}, kept binary, removed array<struct<start: long, end: long>>")
            .withColumnRenamed("id", id_column))


def repeated_text_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What removing repeated 200-byte strings leaves of each document."""
    cut = without_repeats(read(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select(
        "doc_id",
        (F.octet_length("kept") + n_removed).cast("long").alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))
