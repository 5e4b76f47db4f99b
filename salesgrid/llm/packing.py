"""Packing tokenised texts into sequences of a fixed length.

Texts are cut into pieces of at most one sequence. Only the histogram of piece
lengths is packed: from the longest length to the shortest, pieces go into the
emptiest packs that have room, and equal packs are counted, not listed. The
histogram and the packs have at most a few thousand rows whatever the number
of texts. Each piece then finds its place by its rank among those as long.
"""

from __future__ import annotations

import heapq
import os
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesgrid.llm.tables import keep, map_texts, read, utf8

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
# Words whose tokens a Python worker remembers.
REMEMBERED = 1_000_000
# Pieces that are ranked in one task.
RANKED_TOGETHER = 20_000


class Pack(NamedTuple):
    """A way to fill a sequence, and how many sequences are filled so."""

    lengths: tuple[int, ...]
    count: int


def pack_lengths(histogram: dict[int, int], capacity: int) -> list[Pack]:
    """Pack ``histogram`` (length: how many) shortest pack first."""
    packs: dict[int, Counter] = defaultdict(Counter)
    fills: list[int] = []

    def put(lengths: tuple[int, ...], fill: int, count: int) -> None:
        if fill not in packs:
            heapq.heappush(fills, fill)
        packs[fill][lengths] += count

    for length in sorted(histogram, reverse=True):
        left = histogram[length]
        while left:
            if not fills or fills[0] + length > capacity:
                # As many of one length as fit open a pack together.
                together = min(capacity // length, left)
                put((length,) * together, length * together, left // together)
                left %= together
                continue
            fill = fills[0]
            lengths, count = packs[fill].popitem()
            if not packs[fill]:
                del packs[fill]
                heapq.heappop(fills)
            used = min(left, count)
            if count > used:
                put(lengths, fill, count - used)
            put((*lengths, length), fill + length, used)
            left -= used
    return [Pack(lengths, count) for fill in sorted(packs) for lengths, count in packs[fill].items()]


class WordTokens:
    """Token ids of texts, as little-endian 32-bit numbers.

    The tokenizer never joins characters across white space, so each distinct
    word is tokenised once and looked up from then on.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text; texts are given in lists of a bounded size."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        split = [text.split() for text in texts]
        new = list(set().union(*split).difference(self.known))
        found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, found))
        for words in split:
            yield b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def _tokens(path: str) -> WordTokens:
    return WordTokens(path)


def _stretches(data: np.ndarray, bounds: np.ndarray, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The texts in lists of about so many bytes."""
    first = 0
    while first < len(bounds) - 1:
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + size, side="right")) - 1)
        yield [data[a:b].tobytes() for a, b in zip(bounds[first:last], bounds[first + 1:last + 1])]
        first = last


def _cut_pieces(tokenizer: str, capacity: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(tokenizer)
        end = np.array([END_OF_TEXT], "<u4").tobytes()
        for batch in batches:
            pieces, row = [], 0
            for texts in _stretches(*utf8(batch.column("text"))):
                for ids in tokens.encode(texts):
                    ids += end
                    for i in range(0, len(ids), 4 * capacity):
                        part = ids[i:i + 4 * capacity]
                        pieces.append((row, i // 4, len(part) // 4, zlib.crc32(part), len(ids) // 4))
                    row += 1
            rows, *columns = np.array(pieces, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows)), *map(pa.array, columns)],
                                             ["id", "start", "length", "ids_crc32", "doc_tokens"])
    return run


def _place(packs: list[Pack]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Send the pieces of each length, by rank, to the packs' places for it."""
    taken, places, sequence = Counter(), [], 0
    for pack in packs:
        offset = 0
        for length in pack.lengths:
            places.append((length, taken[length], sequence, offset))
            taken[length] += pack.count
            offset += length
        sequence += pack.count
    length, first, sequences, offsets = np.array(sorted(places), np.int64).reshape(-1, 4).T
    # Lengths are few, so length and rank fit one number.
    key = lambda length, rank: (length << 48) + rank
    firsts = key(length, first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rank = batch.column("rank").to_numpy()
            at = np.searchsorted(firsts, key(batch.column("length").to_numpy(), rank), side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(sequences[at] + rank - first[at]), pa.array(offsets[at])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])
    return run


def pack(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
         capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut all texts into pieces and pack them into sequences of ``capacity`` tokens.

    ``tokenizer`` is the path of a tokenizer file that every executor can read,
    of a tokenizer that drops white space. Each text ends with the id 1.

    Returns one row per piece: the id column, ``start`` (tokens of its text
    before it), ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` (from 0, without gaps) and
    ``offset`` in the sequence.

    A text of up to ``capacity`` tokens stays in one piece, longer ones are cut
    every ``capacity`` tokens. Null and empty texts are the id 1 alone. Repeated
    rows are packed each. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    fields = f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long"
    pieces = keep(map_texts(texts, _cut_pieces(tokenizer, capacity), fields), "pieces")

    # At most one row for each length up to the capacity.
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    packs = pack_lengths(histogram, capacity)

    # Ranks by length: counted for each share of a length, then within the share.
    shares = sum(histogram.values()) // RANKED_TOGETHER + 1
    pieces = pieces.withColumn("share", F.pmod(F.xxhash64("id", "start"), F.lit(shares)))
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    counted = pieces.groupBy("length", "share").count().select(
        "length", "share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "share").orderBy("id", "start", "ids_crc32", "doc_tokens")
    ranked = (pieces.join(counted, ["length", "share"])
              .withColumn("rank", F.col("before") + F.row_number().over(within) - 1)
              .select("id", "start", "length", "ids_crc32", "doc_tokens", "rank"))
    return (ranked.mapInArrow(_place(packs), f"{fields}, sequence_id long, offset long")
            .withColumnRenamed("id", id_column))


def packed_documents(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All documents in sequences of 2048 tokens.

    The tokenizer defaults to ``word_bpe_49k.json`` in $TOKENIZER_DIR.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack(read(spark, data_dir, "documents"), path)
