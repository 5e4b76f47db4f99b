"""Language identification by unigrams over the pieces of a public vocabulary.

A word's probability in a language is the sum over all ways to cut it into
vocabulary pieces, each way counting as the product of its pieces'
probabilities. Only the piece probabilities are learned; the vocabulary is a
public tokenizer's and is read from a file.

A text is the sum of its words, so each distinct word is worked out once per
Python worker and looked up from then on.
"""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from salesgrid.llm.tables import keep, map_texts, read

UNDETERMINED = "und"
# Marks a word's start in the vocabulary.
WORD_START = "▁"
# What a character costs that is no piece of its own.
RARE = 1e-7
# Longer letter runs, as in scripts without spaces, are cut to teach.
LONGEST_TAUGHT = 50
# Words up to this length are worked out many at a time.
SHORT = 40
# Words remembered by a Python worker.
REMEMBERED = 200_000
# How far below its language's usual log probability a text may lie: a share of
# it, and so many standard deviations of as many words.
LEAST_LIKE = 0.4
DEVIATIONS = 4.0
_WORDS = re.compile(r"[^\W\d_]+")
_SMALL = 1e-100


class Model(NamedTuple):
    """Piece probabilities, a tuple of one value per language."""

    languages: list[str]
    pieces: dict[str, tuple[float, ...]]
    longest: int
    # For each language the log probability per letter of the texts that taught
    # it, and the standard deviation of a word's from that.
    usual: tuple[tuple[float, float], ...] = ()


def words_of(text: str) -> list[str]:
    """Lower-case words of letters."""
    return _WORDS.findall(text.lower())


def vocabulary(path: str) -> list[str]:
    """Lower-case pieces of a SentencePiece model, without control and byte pieces."""
    import sentencepiece
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    pieces = (model.id_to_piece(i) for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))
    return sorted({p for p in pieces if p != WORD_START and p == p.lower() and words_of(p.removeprefix(WORD_START))
                   == [p.removeprefix(WORD_START)]})


def word_log_probability(word: str, model: Model) -> list[float]:
    """Log probability of a word in each language, over all its segmentations."""
    text, n = WORD_START + word, len(model.languages)
    rare, shift = (RARE,) * n, 0.0
    ends: list[list[float] | None] = [[1.0] * n]
    for end in range(1, len(text) + 1):
        total = [0.0] * n
        for start in range(max(0, end - model.longest), end):
            piece = model.pieces.get(text[start:end]) or (rare if end - start == 1 else None)
            if piece:
                total = [t + a * p for t, a, p in zip(total, ends[start], piece)]
        ends.append(total)
        if end > model.longest:
            ends[end - model.longest - 1] = None
        if max(total) < _SMALL:  # long words would run out of the range of floats
            for i in range(max(0, end - model.longest), end + 1):
                ends[i] = [a / _SMALL for a in ends[i]]
            shift += math.log(_SMALL)
    return [math.log(max(a, 1e-300)) + shift for a in ends[-1]]


def _expected_pieces(word: str, pieces: dict[str, float], longest: int) -> dict[str, float]:
    """How often each piece is used in a word, in expectation over its segmentations."""
    text = WORD_START + word
    found = [(i, j, p) for j in range(1, len(text) + 1) for i in range(max(0, j - longest), j)
             if (p := pieces.get(text[i:j]) or (RARE if j - i == 1 else 0.0))]
    ahead, behind = [1.0] + [0.0] * len(text), [0.0] * len(text) + [1.0]
    for i, j, p in found:
        ahead[j] += ahead[i] * p
    for i, j, p in sorted(found, key=lambda x: -x[0]):
        behind[i] += behind[j] * p
    if not ahead[-1]:
        return {}
    uses = defaultdict(float)
    for i, j, p in found:
        if text[i:j] in pieces:
            uses[text[i:j]] += ahead[i] * p * behind[j] / ahead[-1]
    return uses


def learn(labelled: DataFrame, pieces: list[str], texts_per_language: int = 500, rounds: int = 3) -> Model:
    """Fit piece probabilities to ``labelled(id, text, lang)`` by expectation maximisation.

    At most ``texts_per_language`` texts of each language are used, whole ones,
    drawn by a hash of id and text; piece probabilities settle with far fewer. Rows
    without a language or text are left out, those without an id are not. No labelled rows give a model of
    no language.
    """
    spark = labelled.sparkSession
    # Each language is drawn in shares, so that a frequent one is not ranked in one task.
    shares = min(16, texts_per_language)
    taught = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("id", "text").alias("key"))
    order = Window.partitionBy("lang", F.pmod("key", F.lit(shares))).orderBy("key")
    chosen = (taught.select("lang", "key").withColumn("place", F.row_number().over(order))
              .where(F.col("place") <= texts_per_language // shares).select("key").distinct())
    languages: list[str] = []

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = defaultdict(int)
            for lang, text in zip(batch["lang"], batch["text"]):
                for word in words_of(text):
                    for i in range(0, len(word), LONGEST_TAUGHT):
                        counts[lang, word[i:i + LONGEST_TAUGHT]] += 1
            yield pd.DataFrame([(*k, n) for k, n in counts.items()], columns=["lang", "word", "n"])

    # The keys are bounded by languages times texts_per_language.
    words = keep(taught.join(F.broadcast(chosen), "key", "left_semi")
                 .select("lang", "text").mapInPandas(count, "lang string, word string, n long")
                 .groupBy("lang", "word").agg(F.sum("n").alias("n")), "training-words")
    languages = sorted(r.lang for r in words.select("lang").distinct().collect())
    longest = max(map(len, pieces), default=1)
    current = {lang: dict.fromkeys(pieces, 1 / max(1, len(pieces))) for lang in languages}
    for _ in range(rounds if languages else 0):
        shared = spark.sparkContext.broadcast(current)

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                sums = defaultdict(float)
                for lang, word, n in zip(batch["lang"], batch["word"], batch["n"]):
                    for piece, share in _expected_pieces(word, shared.value[lang], longest).items():
                        sums[lang, piece] += n * share
                yield pd.DataFrame([(*k, n) for k, n in sums.items()], columns=["lang", "piece", "n"])

        counts = {lang: dict.fromkeys(pieces, 0.01) for lang in languages}
        # One row per language and piece at most.
        for lang, piece, n in (words.mapInPandas(expect, "lang string, piece string, n double")
                               .groupBy("lang", "piece").agg(F.sum("n")).collect()):
            counts[lang][piece] += n
        current = {lang: {p: n / total for p, n in of.items()} for lang, of in counts.items()
                   for total in [sum(of.values())]}
        shared.unpersist()
    model = Model(languages, {p: tuple(current[lang][p] for lang in languages) for p in pieces}, longest)
    return model._replace(usual=_usual(words, model)) if languages else model


def _usual(words: DataFrame, model: Model) -> tuple[tuple[float, float], ...]:
    """``Model.usual`` from ``words(lang, word, n)``."""
    shared = words.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _KnownWords(shared.value)
        for batch in batches:
            known.add(set(batch["word"]))
            rows = [known.rows[w] for w in batch["word"]]
            places = [shared.value.languages.index(lang) for lang in batch["lang"]]
            yield pd.DataFrame({"lang": batch["lang"], "n": batch["n"], "letters": batch["word"].map(len).astype(float),
                                "fit": known.table[rows, places]})

    sums = {r.lang: r for r in words.mapInPandas(measure, "lang string, n long, letters double, fit double").groupBy("lang").agg(
        F.sum("n").alias("n"), F.sum(F.expr("n * letters")).alias("l"), F.sum(F.expr("n * fit")).alias("f"),
        F.sum(F.expr("n * letters * letters")).alias("ll"), F.sum(F.expr("n * letters * fit")).alias("lf"),
        F.sum(F.expr("n * fit * fit")).alias("ff")).collect()}
    usual = []
    for of in map(sums.__getitem__, model.languages):
        mean = of.f / of.l
        usual.append((mean, math.sqrt(max(0.0, of.ff - 2 * mean * of.lf + mean * mean * of.ll) / of.n)))
    return tuple(usual)


def _is_like(fit: float, letters: int, words: int, usual: tuple[float, float]) -> bool:
    """Whether a text's log probability is about what its language's texts have."""
    mean, deviation = usual
    return fit >= (1 + LEAST_LIKE) * mean * letters - DEVIATIONS * deviation * math.sqrt(words)


class _KnownWords:
    """A growing table of word log probabilities; row 0 is for words without letters."""

    def __init__(self, model: Model):
        self.model = model
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1, len(model.languages)))
        self.values = np.array([*model.pieces.values(), (RARE,) * len(model.languages)])
        # The place of each piece in values; -1 for strings that only begin pieces.
        self.begins = {p[:i]: -1 for p in model.pieces for i in range(1, len(p))}
        self.begins |= {p: i for i, p in enumerate(model.pieces)}

    def add(self, words: set[str]) -> None:
        """Work out all new words at once, one start position after the other."""
        new = [w for w in words.difference(self.rows) if any(map(str.isalpha, w))]
        self.rows.update(dict.fromkeys(words.difference(self.rows), 0))
        self.rows.update(zip(new, range(len(self.table), len(self.table) + len(new))))
        short = [w for w in new if len(w) <= SHORT]
        rows = [np.zeros((len(new), len(self.model.languages)))]
        for i in range(0, len(short), 5_000):
            part = short[i:i + 5_000]
            at = np.array([self.rows[w] for w in part]) - len(self.table)
            rows[0][at] = np.log(np.maximum(self._probabilities(part), 1e-300))
        for w in new:
            if len(w) > SHORT:
                rows[0][self.rows[w] - len(self.table)] = word_log_probability(w, self.model)
        self.table = np.concatenate([self.table, *rows])

    def _probabilities(self, words: list[str]) -> np.ndarray:
        steps: list[list[int]] = [[] for _ in range(SHORT + 1)]
        begins, rare = self.begins, len(self.values) - 1
        for row, word in enumerate(words):
            text = WORD_START + word
            for start in range(len(text)):
                step = steps[start]
                for end in range(start + 1, len(text) + 1):
                    piece = begins.get(text[start:end])
                    if piece is None or piece < 0:
                        if end == start + 1:
                            step += (row, end, rare)
                        if piece is None:
                            break
                    else:
                        step += (row, end, piece)
        sums = np.zeros((len(words), SHORT + 2, self.values.shape[1]))
        sums[:, 0] = 1
        for start, step in enumerate(steps):
            row, end, piece = np.array(step, np.int64).reshape(-1, 3).T
            sums[row, end] += sums[row, start] * self.values[piece]
        return sums[np.arange(len(words)), [len(w) + 1 for w in words]]


def _stretches(texts: pa.Array, characters: int = 1_000_000) -> Iterator[list[list[str]]]:
    """The texts' words, in lists of texts of about so many characters together."""
    held, size = [], 0
    for text in texts:
        text = text.as_py() or ""
        held.append(words_of(text))
        size += len(text)
        if size >= characters:
            yield held
            held, size = [], 0
    yield held


def _predictor(model, only_taught: bool = False) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Languages and scores of texts; with ``only_taught``, texts unlike their language's score 0."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _KnownWords(model.value)
        for batch in batches:
            langs, scores = [], []
            for texts in _stretches(batch.column("text")):
                if len(known.rows) > REMEMBERED:
                    known = _KnownWords(model.value)
                known.add(set().union(*texts))
                for words in texts:
                    rows = np.fromiter(map(known.rows.__getitem__, words), np.int64, len(words))
                    if not rows.any():
                        langs.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    fit = known.table[rows].sum(axis=0)
                    best = int(fit.argmax())
                    langs.append(model.value.languages[best])
                    taught = not only_taught or _is_like(fit[best], sum(map(len, words)), len(words), model.value.usual[best])
                    scores.append(float(1 / np.exp(fit - fit[best]).sum()) if taught else 0.0)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                             ["id", "lang_pred", "score"])
    return run


def identify(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The likeliest language of each whole text.

    Returns the id column, ``lang_pred`` and ``score``, the language's share of
    the text's probability, from 0 to 1. Null texts and texts without a letter
    are ``und`` with score 0, and so is every text if the model knows no
    language. Repeated rows each return a row; a tie goes to the language that
    sorts first. Other columns are not read.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if not model.languages:
        return texts.select(F.col("id").alias(id_column), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = texts.schema["id"].dataType.simpleString()
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return (map_texts(texts, _predictor(shared), f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_column))


def in_known_languages(docs: DataFrame, model: Model, text_column: str = "text", lang_column: str = "lang",
                       least_score: float = 0.5) -> DataFrame:
    """The documents whose language is clear, with it in ``lang_column``; other columns stay.

    Texts without a letter go, those of which no language holds ``least_score``,
    and those far less probable in their likeliest language than the texts that
    taught it, as texts in any other language are.
    """
    if not model.languages:
        return docs.limit(0)
    text, lang = docs.columns.index(text_column), docs.columns.index(lang_column)
    predict = _predictor(docs.sparkSession.sparkContext.broadcast(model), only_taught=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []

        def texts() -> Iterator[pa.RecordBatch]:
            for batch in batches:
                held.append(batch)
                yield pa.RecordBatch.from_arrays([batch.column(text)] * 2, ["id", "text"])

        for found in predict(texts()):
            batch = held.pop()
            langs = found.column("lang_pred").cast(batch.column(lang).type)
            clear = pa.array([s >= least_score for s in found.column("score").to_pylist()], pa.bool_())
            yield batch.set_column(lang, batch.schema.field(lang), langs).filter(clear)

    return map_texts(docs, run, docs.schema)


def held_out(id_column: str = "doc_id") -> F.Column:
    """A fixed quarter of the ids, kept from training to measure accuracy."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def learn_from_documents(docs: DataFrame, vocabulary_path: str | None = None) -> Model:
    """Learn from the labelled documents that are not held out.

    The vocabulary defaults to ``piece_bpe_32k.model`` in $TOKENIZER_DIR.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return learn(docs.where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang"), vocabulary(path))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of each document, by a model of those not held out."""
    docs = read(spark, data_dir, "documents")
    found = identify(docs, learn_from_documents(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
