"""How far the word use of each source departs from the other sources of its language.

Words are counted by sorting pointers to where they start in the text buffers.
The sort compares eight bytes at a time and goes on only with words that are equal
so far, so no word is copied before it is known to be distinct. Each run of
equal words then tells how often every source has the word and in how many
documents. Spark adds up these counts over all buffers.

Shares are whole numbers of billionths, with one occurrence added to each word so
that none is zero, and all sums are exact. Words that a source never has all
get the same share there. Two sources are therefore compared over the words they
have, and the rest is one product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesgrid.llm.tables import keep, read, utf8

# Bytes of a word: letters, and all that is not ASCII.
_IN_WORD = np.array([chr(b).isalpha() or b > 127 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
# Masks that keep the first n of eight bytes.
_FIRST = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], np.uint64)
SLICE_BYTES = 1 << 23


def _sorted_words(text: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of words by their bytes, and where in it a new word begins; equal words keep their order."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)])
    eight = np.ndarray(len(text) + 1, ">u8", padded, strides=(1,))

    def piece(words: np.ndarray, offset: int) -> np.ndarray:
        left = np.clip(lengths[words] - offset, 0, 8)
        return eight[np.minimum(starts[words] + offset, len(text))].astype(np.uint64) & _FIRST[left]

    first = piece(np.arange(len(starts)), 0)
    order = np.argsort(first, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = first[order[1:]] != first[order[:-1]]
    at, offset = np.arange(len(order)), 8
    while True:
        # Only runs of several words, one of which goes on, are still open.
        run = np.cumsum(new[at]) - 1
        goes_on = np.bincount(run, lengths[order[at]] > offset) > 0
        at = at[(goes_on & (np.bincount(run) > 1))[run]]
        if not len(at):
            return order, new
        part = piece(order[at], offset)
        by = np.lexsort((part, np.cumsum(new[at])))
        order[at], part = order[at[by]], part[by]
        new[at[1:]] |= part[1:] != part[:-1]
        offset += 8


def word_counts(text: np.ndarray, bounds: np.ndarray, groups: np.ndarray
                ) -> tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of the texts between ``bounds``, counted for each of their ``groups``.

    Returns the distinct words, and for each word and group that has it: the
    word's place, the group, how often it occurs and in how many texts.
    """
    text = _LOWER[text]
    edge = np.zeros(len(text) + 1, bool)
    edge[bounds] = True
    inside = np.concatenate([[False], _IN_WORD[text], [False]])
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    lengths = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1 - starts
    if not len(starts):
        return [], *[np.zeros(0, np.int64)] * 4
    order, new = _sorted_words(text, starts, lengths)
    words = [text[s:s + n].tobytes() for s, n in zip(starts[order[new]], lengths[order[new]])]
    doc = np.searchsorted(bounds, starts[order], "right") - 1
    word = np.cumsum(new) - 1
    another = new.copy()
    another[1:] |= doc[1:] != doc[:-1]
    key = word * (int(groups.max()) + 1) + groups[doc]
    by = np.argsort(key, kind="stable")
    first = np.flatnonzero(np.concatenate([[True], np.diff(key[by]) != 0]))
    return (words, word[by[first]], groups[doc[by[first]]], np.diff(first, append=len(by)),
            np.add.reduceat(another[by].astype(np.int64), first))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text, bounds = utf8(batch.column("text"))
        lang, source = (batch.column(name).dictionary_encode() for name in ("lang", "source"))
        sources = len(source.dictionary)
        groups = lang.indices.to_numpy().astype(np.int64) * sources + source.indices.to_numpy()
        begin = 0
        while begin < len(batch):
            end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + SLICE_BYTES, "right")) - 1)
            end = min(end, len(batch))
            words, word, group, count, docs = word_counts(
                text[bounds[begin]:bounds[end]], bounds[begin:end + 1] - bounds[begin], groups[begin:end])
            begin = end
            yield pa.RecordBatch.from_arrays(
                [lang.dictionary.take(pa.array(group // sources)), source.dictionary.take(pa.array(group % sources)),
                 pa.array(words, pa.binary()).cast(pa.string(), safe=False).take(pa.array(word)),
                 pa.array(count), pa.array(docs)], ["lang", "source", "term", "count", "docs"])


def _share(count: str, total: str) -> str:
    """A word's share in billionths; exact at any size."""
    return f"1 + (1000000000BD * ({count} + 1)) div greatest({total} + words, 1)"


def _departure(share: str, other: str) -> str:
    return f"(({share} - {other}) * ({share} - {other})) div {other}"


def divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compare each source of ``docs(text, lang, source)`` with the others of its language.

    Words are runs of ASCII letters and non-ASCII characters; A to Z are
    lower-cased. A language keeps the words of at least ``least_docs`` of its
    documents. A word's departure is the squared difference of its shares
    over the share it is compared with.

    Returns, for each language and source, ``part`` ``pair``: every other source
    as ``item`` with the summed departure from it as ``value``; and ``part``
    ``term``: the ``top_terms`` words that the source has more often than its
    language, by their departure. ``rank`` counts from 1, ties by ``item``.

    Null texts, languages and sources count as empty ones. Repeated rows count as
    documents of their own. A source without kept words is still compared. An
    empty table gives none. Other columns are not read.
    """
    known = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = keep(known.mapInArrow(_count_words, "lang string, source string, term string, count long, docs long")
                  .groupBy("lang", "source", "term").agg(F.sum("count").alias("count"), F.sum("docs").alias("docs")),
                  "word-counts")
    common = (counts.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs"))
              .where(F.col("docs") >= least_docs).drop("docs"))
    used = keep(counts.drop("docs").join(common, ["lang", "term"]), "kept-words")
    totals = used.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    langs = used.groupBy("lang", "term").agg(F.first("lang_count").alias("count")).groupBy("lang").agg(
        F.sum("count").alias("lang_total"), F.count("*").alias("words"))
    groups = keep(known.select("lang", "source").distinct().join(totals, ["lang", "source"], "left")
                  .join(langs, "lang", "left").na.fill(0, ["total", "lang_total", "words"])
                  .selectExpr("*", f"{_share('0', 'total')} AS none"), "sources")
    shares = used.join(groups, ["lang", "source"]).selectExpr(
        "lang", "source", "term", "none", f"{_share('count', 'total')} AS share",
        f"{_share('lang_count', 'lang_total')} AS lang_share")

    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (shares.where("share > lang_share")
             .selectExpr("lang", "source", "'term' AS part", "term AS item",
                         f"{_departure('share', 'lang_share')} AS value")
             .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms))

    # Every word as if neither source had it, then what changes for words of one or of both.
    here, there = groups.alias("a"), groups.alias("b")
    apart = F.expr("a.lang = b.lang AND a.source <> b.source")
    neither = _departure("a.none", "b.none")
    of_share = shares.groupBy("lang", "source", "none", "share").count()
    both = F.expr("a.lang = b.lang AND a.term = b.term AND a.source <> b.source")
    parts = [
        here.join(there, apart).selectExpr("a.lang", "a.source", "b.source AS item", f"a.words * ({neither}) AS value"),
        of_share.alias("a").join(there, apart).selectExpr(
            "a.lang", "a.source", "b.source AS item",
            f"a.count * (({_departure('a.share', 'b.none')}) - ({neither})) AS value"),
        here.join(of_share.alias("b"), apart).selectExpr(
            "a.lang", "a.source", "b.source AS item",
            f"b.count * (({_departure('a.none', 'b.share')}) - ({neither})) AS value"),
        shares.alias("a").join(shares.alias("b"), both).selectExpr(
            "a.lang", "a.source", "b.source AS item",
            f"""({_departure('a.share', 'b.share')}) - ({_departure('a.share', 'b.none')})
                - ({_departure('a.none', 'b.share')}) + ({neither}) AS value""")]
    sums = None
    for part in parts:
        part = part.groupBy("lang", "source", "item").agg(F.sum("value").cast("decimal(38,0)").alias("value"))
        sums = part if sums is None else sums.unionByName(part)
    pairs = (sums.groupBy("lang", "source", "item").agg(F.sum("value").cast("long").alias("value"))
             .selectExpr("lang", "source", "'pair' AS part", "item", "value")
             .withColumn("rank", F.row_number().over(ranked)))
    return pairs.unionByName(terms)


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of ``documents`` depart from each other, and by which words."""
    return divergence(read(spark, data_dir, "documents"))
