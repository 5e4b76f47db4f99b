"""Mixing a corpus to target shares of its sources, languages and topics.

Tokens are summed for each combination of source, language and topic. These
cells are raked: one property after the other, they are weighted so that the
property's values get their target shares, over and over until all properties
fit at once (iterative proportional fitting). Documents are then drawn with a
probability in proportion to the weight of their cell.

The probabilities are calibrated so that a given share of all tokens is expected
to stay. No document is drawn twice: where a weight would ask for more than all
of a cell, the cell is taken whole and the others make up for it.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.tables import keep, read

# Words that tell a topic; the first topic with one in the text counts.
TOPICS = {
    "law": ["license", "copyright", "court", "contract"],
    "technology": ["password", "token", "api_key", "http"],
    "people": ["@", "phone"],
}
# How strongly large sources and languages are held back: shares are raised to
# this power. Topics keep their share.
POWERS = {"source": 0.8, "lang": 0.8, "topic": 1.0}
# The share of all tokens that a mix keeps.
KEPT_SHARE = 0.6


def topic_of(text: Column, topics: dict[str, list[str]]) -> Column:
    """The topic of a text by its telling words, ``general`` if it has none."""
    lower, topic = F.lower(text), F.lit("general")
    for name, words in reversed(topics.items()):
        has = [F.contains(lower, F.lit(word)) for word in words]
        topic = F.when(F.greatest(*has, F.lit(False)), name).otherwise(topic)
    return topic


def count_tokens(text: Column) -> Column:
    """Words parted by white space; at least one, so that every row has weight."""
    return F.greatest(F.size(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")), F.lit(1)).cast("long")


def tempered_targets(cells: DataFrame, powers: dict[str, float]) -> dict[str, DataFrame]:
    """Target shares for each column of ``cells``: its present ones, raised to a power."""
    return {column: cells.groupBy(F.col(column).alias("value"))
            .agg(F.pow(F.sum("tokens").cast("double"), F.lit(power)).alias("share"))
            for column, power in powers.items()}


def rake(cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-6, most_sweeps: int = 50) -> DataFrame:
    """Weight ``cells(..., tokens)`` so that each column in ``targets`` meets its shares.

    A target is a table of ``value`` and ``share``; shares are taken in relation
    to the sum of those whose value occurs. Null is a value like any other, and
    a value without a target gets weight 0. Returns the cells with ``weight``.

    Sweeps end when no value's weight changes by more than ``tolerance`` of
    itself, and after ``most_sweeps``. Targets that contradict each other leave
    the last column met and give a warning.
    """
    wanted = {}
    for column, target in targets.items():
        present = target.join(cells.select(F.col(column).alias("present")).distinct(),
                              F.col("value").eqNullSafe(F.col("present")), "left_semi")
        total = present.agg(F.sum("share")).first()[0] or 1.0
        wanted[column] = keep(present.select("value", (F.col("share") / total).alias("share")), "targets")
    everything = cells.agg(F.sum("tokens")).first()[0] or 1
    cells = cells.withColumn("weight", F.lit(1.0))
    names = cells.columns
    for _ in range(most_sweeps):
        before = cells.withColumn("before", F.col("weight")).withColumn("off", F.lit(0.0))
        for column, target in wanted.items():
            factors = (before.groupBy(F.col(column).alias("of")).agg(F.sum(F.col("tokens") * F.col("weight")).alias("now"))
                       .join(target, F.col("of").eqNullSafe(F.col("value")), "left")
                       .select("of", F.when(F.col("now") > 0, F.coalesce("share", F.lit(0.0)) * everything / F.col("now"))
                               .otherwise(0.0).alias("factor")))
            before = (before.join(factors, F.col(column).eqNullSafe(F.col("of")))
                      .withColumn("weight", F.col("weight") * F.col("factor"))
                      .withColumn("off", F.greatest("off", F.when(F.col("weight") > 0, F.abs(F.col("factor") - 1))))
                      .select(*names, "before", "off"))
        swept = keep(before, "raked-cells")
        cells = swept.select(*names)
        changed, off = swept.agg(F.max(F.abs(F.col("weight") - F.col("before")) / F.greatest("before", "weight")), F.max("off")).first()
        if not (changed or 0) > tolerance:
            break
    # In the last sweep each column moved the weights by what the others had left it off its target.
    if (off or 0) > 0.01:
        warnings.warn(f"targets contradict each other: shares are still off by {off:.0%}", stacklevel=2)
    return cells


def calibrate(cells: DataFrame, share: float) -> float:
    """The factor that turns weights into probabilities, cut off at one, which keep ``share`` of all tokens."""
    factor = share
    while True:
        whole = F.col("weight") * factor >= 1
        total, taken, free = cells.agg(
            F.sum("tokens"), F.sum(F.when(whole, F.col("tokens"))),
            F.sum(F.when(~whole, F.col("tokens") * F.col("weight")))).first()
        # Raising the factor only adds to the cells that are taken whole.
        raised = (share * total - (taken or 0)) / free if free else factor
        if raised <= factor * (1 + 1e-9):
            return factor
        factor = raised


def _with_draw(docs: DataFrame, id_column: str, text_column: str, powers: dict[str, float],
               topics: dict[str, list[str]], targets: dict[str, DataFrame] | None, share: float, seed: int) -> DataFrame:
    """Each row as ``doc``, with its cell, ``tokens``, ``weight``, ``probability`` and ``sampled``."""
    columns = [c for c in powers if c != "topic"]
    rows = docs.select(F.struct("*").alias("doc"), *(F.col(c).alias(c) for c in columns),
                       topic_of(F.col(text_column), topics).alias("topic"),
                       count_tokens(F.col(text_column)).alias("tokens"))
    cells = keep(rows.groupBy(*powers).agg(F.sum("tokens").alias("tokens")), "cells")
    raked = rake(cells, targets or tempered_targets(cells, powers))
    weights = raked.select(*(F.col(c).alias(f"of_{c}") for c in powers), "weight",
                           F.least(F.lit(1.0), F.col("weight") * calibrate(raked, share)).alias("probability"))
    same_cell = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in powers]
    own_id = F.col("doc")[id_column]
    # Rows without an id are told apart by their texts.
    drawn_by = F.when(own_id.isNull(), F.xxhash64(F.col("doc")[text_column], F.lit(seed))).otherwise(F.xxhash64(own_id, F.lit(seed)))
    draw = F.shiftrightunsigned(drawn_by, 11) / float(1 << 53)
    return rows.join(weights, same_cell).withColumn("sampled", draw < F.col("probability"))


def mix(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
        powers: dict[str, float] = POWERS, topics: dict[str, list[str]] = TOPICS,
        targets: dict[str, DataFrame] | None = None, share: float = KEPT_SHARE, seed: int = 17) -> DataFrame:
    """Draw documents so that token shares meet their targets; all columns stay.

    About ``share`` of all tokens are kept. Values whose documents are all taken
    can fall short of their target.

    ``powers`` names the columns to rake, with ``topic`` for the topic that is
    told from the text. Targets default to the present shares raised to these
    powers. The draw depends on the id and ``seed`` alone, or on the text where there
    is no id, so rows that share these and a cell stay or go together, and a
    second run draws the same.

    Null is a source or language of its own. Null and empty texts count as one
    token. An empty table gives an empty sample.
    """
    return (_with_draw(docs, id_column, text_column, powers, topics, targets, share, seed)
            .where("sampled").select("doc.*"))


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight, probability and draw of each document for a balanced mix."""
    return _with_draw(read(spark, data_dir, "documents"), "doc_id", "text", POWERS, TOPICS, None, KEPT_SHARE, 17).select(
        "doc.doc_id", "source", "lang", "topic", F.col("tokens").alias("n_tokens"), "weight", "probability", "sampled")
