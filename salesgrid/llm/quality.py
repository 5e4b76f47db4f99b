"""Quality rules for texts: fixed limits, then robust multivariate outliers.

A text that passes the fixed limits is compared with the others of its language
and source. Its statistics are turned into rates on a scale where ordinary texts
spread evenly, and the centre and covariance of the group are estimated from the
part of it with the smallest covariance, so that junk does not set the standard
by which it is judged. Texts far from the centre in Mahalanobis distance go.

The estimate starts from medians and is improved by concentration steps: each
takes the closest rows and estimates anew from them alone. A step is two sums
over the table of statistics, with partial sums before the shuffle, and leaves
one row per group, so a group may hold any share of the rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.tables import keep, read, utf8

WINDOW_WORDS = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SPACE = b" \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
_CONTINUATION = bytes(range(0x80, 0xC0))

# What is compared, and the smallest spread at which a difference counts. The
# added constants keep the rates of short texts near the ordinary.
FEATURES = {
    "word_length": ("ln((word_chars + 50) / (n_words + 10))", 0.1),
    "symbols": ("ln(1 + 100 * n_symbols / (word_chars + 100))", 0.3),
    "repeated_lines": ("ln(1 + 100 * n_dup_lines / (n_words + 20))", 0.3),
    "repeated_words": ("ln(1 + 20 * n_repeat_words / (n_words + 50))", 0.3),
}
_SIZE = len(FEATURES)
_PAIRS = [(i, j) for i in range(_SIZE) for j in range(i, _SIZE)]
# Of the chi-squared distribution with four degrees of freedom: the median, and
# the distance that one in 200,000 ordinary texts exceeds.
_MEDIAN, LIMIT = 3.357, 30.0
# The group of all texts.
EVERYTHING = ""
# Groups of which a row of about 200 bytes each may be sent to every task.
BROADCAST_GROUPS = 50_000


def text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    """The COUNTS of a text given in UTF-8."""
    words = text.split()
    n, repeated = len(words), 0
    chars = len(text.translate(None, _SPACE + _CONTINUATION))
    symbols = len(text) - len(text.translate(None, _SYMBOLS))
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    if n >= WINDOW_WORDS:
        numbers: dict[bytes, int] = {}
        word = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, n)
        # Numbers of longer and longer windows; equal windows get equal ones.
        window = word
        for size in range(2, WINDOW_WORDS + 1):
            pair = window[:n - size + 1] * len(numbers) + word[size - 1:]
            if size < WINDOW_WORDS:
                window = np.unique(pair, return_inverse=True)[1] if len(numbers) ** (size + 1) >> 62 else pair
        order = np.argsort(pair, kind="stable")
        same = pair[order[1:]] == pair[order[:-1]]
        found = order[np.append(same, False) | np.insert(same, 0, False)]
        steps = np.zeros(n + 1, np.int64)
        steps[found] += 1
        steps[found + WINDOW_WORDS] -= 1
        repeated = int((np.cumsum(steps) > 0).sum())
    return n, chars, symbols, len(lines) - len(set(lines)), repeated


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, bounds = utf8(batch.column("text"))
        counts = np.array([text_counts(data[a:b].tobytes()) for a, b in zip(bounds[:-1], bounds[1:])], np.int64)
        yield pa.RecordBatch.from_arrays(
            [*batch.columns[1:], *map(pa.array, counts.reshape(-1, len(COUNTS)).T)], [*batch.schema.names[1:], *COUNTS])


def _shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The centre and inverse covariance of each group, from its sums."""
    floor = np.diag([spread ** 2 for _, spread in FEATURES.values()])
    for sums in batches:
        n = sums["n"].to_numpy()[:, None]
        centre = sums[[f"s{i}" for i in range(_SIZE)]].to_numpy() / n
        covariance = np.zeros((len(sums), _SIZE, _SIZE))
        for i, j in _PAIRS:
            covariance[:, i, j] = covariance[:, j, i] = sums[f"s{i}{j}"] / n[:, 0] - centre[:, i] * centre[:, j]
        inverse = np.linalg.inv(covariance + floor)
        out = {"of": sums["of"]} | {f"m{i}": centre[:, i] for i in range(_SIZE)}
        yield pd.DataFrame(out | {f"v{i}{j}": inverse[:, i, j] for i, j in _PAIRS})


_SHAPE = ", ".join(["of string", *(f"m{i} double" for i in range(_SIZE)), *(f"v{i}{j} double" for i, j in _PAIRS)])
_DISTANCE = " + ".join(f"{1 if i == j else 2} * (x{i} - m{i}) * (x{j} - m{j}) * v{i}{j}" for i, j in _PAIRS)


def _per_group(table: DataFrame, name: str) -> DataFrame:
    """Keep a table of one row per group, to be joined to the texts.

    It is sent to every task if its rows, which are counted, are few enough; texts
    then stay where they are, and a group of any size is spread over all tasks.
    A larger table is left to the planner, which splits groups that are too large.
    """
    kept = keep(table, name)
    return F.broadcast(kept) if kept.count() <= BROADCAST_GROUPS else kept


def robust_shapes(rows: DataFrame, closest: float = 0.75, steps: int = 6) -> DataFrame:
    """Minimum-covariance estimates for each group of ``rows(of, x0, x1, ...)``.

    Each step keeps the share ``closest`` of a group's rows. Returns a row per
    group with its centre, inverse covariance and ``median`` squared distance.
    """
    quartiles = rows.groupBy("of").agg(
        *(F.percentile_approx(f"x{i}", [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(_SIZE)))
    # The range between the quartiles is 1.349 standard deviations of a normal distribution.
    shapes = _per_group(quartiles.selectExpr(
        "of", *(f"q{i}[1] AS m{i}" for i in range(_SIZE)),
        *(f"1 / (pow((q{i}[2] - q{i}[0]) / 1.349, 2) + {spread ** 2}D) AS v{i}{i}"
          for i, (_, spread) in enumerate(FEATURES.values())),
        *(f"0D AS v{i}{j}" for i, j in _PAIRS if i != j)), "shapes")
    for _ in range(steps):
        measured = rows.join(shapes, "of").selectExpr("of", *(f"x{i}" for i in range(_SIZE)), f"{_DISTANCE} AS distance")
        limits = _per_group(measured.groupBy("of").agg(F.percentile_approx("distance", closest).alias("limit")), "limits")
        sums = measured.join(limits, "of").where("distance <= limit").groupBy("of").agg(
            F.count("*").alias("n"), *(F.sum(f"x{i}").alias(f"s{i}") for i in range(_SIZE)),
            *(F.sum(F.col(f"x{i}") * F.col(f"x{j}")).alias(f"s{i}{j}") for i, j in _PAIRS))
        shapes = _per_group(sums.mapInPandas(_shapes, _SHAPE), "shapes")
    medians = (rows.join(shapes, "of").selectExpr("of", f"{_DISTANCE} AS distance")
               .groupBy("of").agg(F.percentile_approx("distance", 0.5).alias("median")))
    return _per_group(shapes.join(medians, "of"), "shapes")


def judge(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          group_columns: tuple[str, ...] = ("lang", "source"), least_rows: int = 40,
          limit: float = LIMIT) -> DataFrame:
    """Judge each whole text by fixed limits and against its group.

    Returns one row per document: the id column, the COUNTS, ``base_failed``
    (under ten words, or over a fifth of them in repeated windows of five),
    ``distance`` (squared, from the group's centre) and ``kept``.

    Groups of fewer than ``least_rows`` texts that pass the fixed limits share
    one estimate for each value of the first group column. If that has too few
    as well, they are judged by an estimate over all texts. Null is a
    group value like any other. Null and empty texts have no words and fail.
    Repeated rows each count and each return a row.
    """
    texts = docs.select(F.col(text_column).alias("text"), F.col(id_column).alias("id"),
                        F.to_json(F.struct(*group_columns)).alias("exact"),
                        F.to_json(F.struct(F.lit("any").alias("all"), group_columns[0])).alias("wide"))
    kind = texts.schema["id"].dataType.simpleString()
    counts = keep(texts.mapInArrow(_count, f"id {kind}, exact string, wide string, {' long, '.join(COUNTS)} long")
                  .selectExpr("id", "exact", "wide", *COUNTS,
                              "n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed",
                              *(f"{rate} AS x{i}" for i, (rate, _) in enumerate(FEATURES.values()))), "text-counts")
    large = _per_group(counts.where("NOT base_failed").groupBy("exact").count()
                 .where(F.col("count") >= least_rows).select("exact", F.lit(True).alias("large")), "large-groups")
    rows = counts.join(large, "exact", "left").withColumn("group", F.when(F.col("large"), F.col("exact")).otherwise(F.col("wide")))
    enough = _per_group(rows.where("NOT base_failed").groupBy("group").count().where(F.col("count") >= least_rows)
                  .select("group", F.col("group").alias("of")), "groups")
    rows = rows.join(enough, "group", "left").na.fill(EVERYTHING, ["of"])
    # Each text counts in its own group and among all.
    among = F.explode(F.array_distinct(F.array("of", F.lit(EVERYTHING))))
    shapes = robust_shapes(keep(rows.where("NOT base_failed").select(among.alias("of"), *(f"x{i}" for i in range(_SIZE))), "passed"))
    return (rows.join(shapes, "of", "left")
            .withColumn("distance", F.expr(f"({_DISTANCE}) / greatest(1, median / {_MEDIAN})"))
            .select(F.col("id").alias(id_column), *COUNTS, "base_failed", "distance",
                    (~F.col("base_failed") & F.coalesce(F.col("distance") <= limit, F.lit(True))).alias("kept")))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for each document, judged within its language and source."""
    return judge(read(spark, data_dir, "documents"))
