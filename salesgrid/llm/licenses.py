"""Finding licence notices in texts, on one line or wrapped over several.

A logistic regression over words and word pairs tells the licence family of a
paragraph, or that it is none. It is trained on the wording of public licences,
and on ordinary paragraphs of the corpus for the unknown class, whose weight is
then set so that hardly any ordinary line of the whole corpus gets a family. A
prediction counts only if the paragraph also holds most of one of the family's
templates. It must also have the template's key words in one piece: licences are
often named alike, and one that allows less must not pass for another. Without
them, the notice is reported as unknown.

A paragraph is a line, or neighbouring lines that hold a template together.
The model is small enough to be written into the query as constants. Most lines
lack every word that it knows, and no notice is looked for from there on.
"""

from __future__ import annotations

import json
import random
import re

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm.tables import keep, read

UNKNOWN = "unknown"

# What the licences of each family are called.
NAMES = {
    "MIT": ["the MIT License", "the terms of the MIT license"],
    "Apache": ["the Apache License, Version 2.0", "Apache 2.0"],
    "GPL": ["the GNU General Public License, version 3", "the GNU General Public License, version 2", "GPLv3", "the GNU GPL"],
    "LGPL": ["the GNU Lesser General Public License, version 3", "the GNU Lesser General Public License, version 2.1"],
    "AGPL": ["the GNU Affero General Public License, version 3"],
    "BSD": ["the BSD License", "the 3-Clause BSD License", "the 2-Clause BSD License", "a BSD-style license"],
    "MPL": ["the Mozilla Public License, Version 2.0", "MPL 2.0"],
    "CC-BY": ["CC BY 4.0", "the Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["CC BY-SA 4.0", "the Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC": ["CC BY-NC 4.0", "the Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-ND": ["CC BY-ND 4.0", "the Creative Commons Attribution-NoDerivatives 4.0 International License"],
    "CC-BY-NC-SA": ["CC BY-NC-SA 4.0", "the Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"],
    "CC-BY-NC-ND": ["CC BY-NC-ND 4.0", "the Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"],
    "CC0": ["CC0 1.0", "the Creative Commons CC0 1.0 Universal Public Domain Dedication"],
    "EPL": ["the Eclipse Public License, Version 2.0", "the Eclipse Public License, Version 1.0", "EPL 2.0"],
    "ISC": ["the ISC License"],
    "BSL": ["the Boost Software License, Version 1.0"],
    "Unlicense": ["the Unlicense"],
}
# How a text says that a licence applies.
FORMS = ["Licensed under {}.", "Released under {}.", "This work is licensed under {}.", "Distributed under {}.",
         "This software is available under {}."]
# Paragraphs of the licences' own notices.
NOTICES = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"],
    "Apache": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"],
    "GPL": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
            "Public License as published by the Free Software Foundation"],
    "LGPL": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser "
             "General Public License as published by the Free Software Foundation"],
    "AGPL": ["it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC0": ["To the extent possible under law, the author has waived all copyright and related rights to this work"],
    "EPL": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
}
# A notice without a licence's name is known by so many first words.
FIRST_WORDS = 8
# Ordinary sentences with words that licences use.
ORDINARY = [
    "He lost his driving license and had to take the bus to work.", "The restaurant applied for a license to sell wine.",
    "All rights reserved.", "Copyright law protects authors of books and music.", "The new version was released in May.",
    "The general public was free to visit the source of the river.", "Creative people share their work in common rooms.",
    "The software company published its results under pressure.", "You may obtain a copy of the form at the office.",
    "The university granted the foundation permission to use the building.", "Please read the terms and conditions.",
]


def templates() -> dict[str, list[str]]:
    """The wording of each family."""
    return {family: [form.format(name) for form in FORMS for name in names] + NOTICES.get(family, [])
            for family, names in NAMES.items()}


def _variants(copies: int, seed: int = 7) -> list[tuple[str, str]]:
    """Templates with other words before, after or missing, to train on."""
    rng = random.Random(seed)
    rows = [(UNKNOWN, text) for text in ORDINARY for _ in range(copies)]
    around = " ".join(ORDINARY).split()
    for family, texts in templates().items():
        for text in texts:
            rows.append((family, text))
            for _ in range(copies):
                words = [w for w in text.split() if rng.random() > 0.05]
                some = [rng.choice(around) for _ in range(rng.randint(0, 12))]
                cut = rng.randint(0, len(some))
                rows.append((family, " ".join(some[:cut] + words + some[cut:])))
    return rows


def _constant(rows: object, kind: str) -> Column:
    return F.from_json(F.lit(json.dumps(rows)), kind)


def words_of(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9]+"), lambda w: w != "")


def _grams(words: Column) -> Column:
    """The distinct words and pairs of neighbouring words."""
    pairs = F.zip_with(words, F.slice(words, 2, 1 << 30), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, F.filter(pairs, lambda p: p.isNotNull())))


def _key_words(family: str, template: str) -> str:
    """The words that a notice must have in one piece: the licence's name without its version, or the first words."""
    plain = lambda text: " ".join(re.findall("[a-z0-9]+", text.lower()))
    names = [plain(re.split("(?:^| )(?:the|a) ", name)[-1].lower().split(", version")[0]) for name in NAMES[family]]
    words = plain(template)
    named = [name for name in names if f" {name} " in f" {words} "]
    return max(named, key=len, default=" ".join(words.split()[:FIRST_WORDS]))


def _wording(of: dict[str, list[str]]) -> tuple[Column, int]:
    """Templates as ``family``, ``grams``, ``key`` words and ``length`` in words, and the greatest length."""
    rows = []
    for family, texts in of.items():
        for text in texts:
            words = re.findall("[a-z0-9]+", text.lower())
            grams = dict.fromkeys([*words, *map(" ".join, zip(words, words[1:]))])
            rows.append({"family": family, "grams": list(grams), "key": f" {_key_words(family, text)} ", "length": len(words)})
    return (_constant(rows, "array<struct<family: string, grams: array<string>, key: string, length: int>>"),
            max(row["length"] for row in rows))


def paragraphs(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The lines of each text as ``id``, ``paragraph`` (from 0) and ``line``."""
    return docs.select(F.col(id_column).alias("id"), F.posexplode(F.split(text_column, "\n")).alias("paragraph", "line"))


class Model:
    """Weights of words and word pairs for each family, and which words to look for."""

    def __init__(self, families: list[str], weights: dict[str, list[float]], intercepts: list[float]):
        self.families, self.weights, self.intercepts = families, weights, intercepts
        self.words = sorted(g for g in weights if " " not in g)

    def is_open(self, words: Column) -> Column:
        """Whether a paragraph has a word that the model knows; without one it is unknown."""
        return F.exists(words, lambda w: w.isin(self.words))

    def scores(self, words: Column) -> Column:
        """The log odds of each family, the unknown class first."""
        weights = _constant(self.weights, "map<string,array<double>>")
        known = F.filter(_grams(words), lambda g: g.isin(list(self.weights)))
        return F.aggregate(known, F.array(*map(F.lit, self.intercepts)),
                           lambda sums, g: F.zip_with(sums, weights[g], lambda a, b: a + b))


def _once(value: Column, name: str) -> Column:
    """Exploding a single value has Spark work it out once, not for every use."""
    return F.explode(F.array(value)).alias(name)


def _is_licensed(line: Column, grams: Column, known: list[str]) -> Column:
    """Whether a line names a licence, holds most of a notice or is a piece of a wrapped one.

    Such a piece has little of its template, but hardly anything else.
    """
    names = {"[^a-z0-9]+".join(re.findall("[a-z0-9]+", name.lower())) for of in NAMES.values() for name in of}
    notices, _ = _wording(NOTICES)
    part = F.filter(grams, lambda g: g.isin(known))
    return (F.lower(line).rlike(rf"\b({'|'.join(sorted(names))})\b") | (2 * F.size(part) >= F.size(grams))
            | F.exists(notices, lambda t: F.size(F.array_intersect(t["grams"], grams)) >= 0.8 * F.size(t["grams"])))


def _false_margin(lines: DataFrame, model: Model, known: list[str], false_share: float) -> float:
    """What at most ``false_share`` of the ordinary ones among ``lines(line, words)`` exceed, at least 0."""
    best = lambda scores: F.array_max(F.slice(scores, 2, len(NAMES))) - scores[0]
    least = max(model.intercepts[1:]) - model.intercepts[0]
    margins = (lines.select("line", "words", _once(F.when(model.is_open(F.col("words")), model.scores(F.col("words"))), "scores"))
               .select("line", "words", F.coalesce(best(F.col("scores")), F.lit(least)).alias("margin"))
               .select("line", "margin", _once(F.when(F.col("margin") > 0, _grams(F.col("words"))), "grams"))
               .where((F.col("margin") <= 0) | ~_is_licensed(F.col("line"), F.col("grams"), known)))
    # Hundredths of margins are few, however many lines there are.
    counts = dict(margins.groupBy(F.ceil(100 * F.greatest("margin", F.lit(0.0))).alias("m")).count().collect())
    allowed = false_share * sum(counts.values())
    for margin in sorted(counts, reverse=True):
        allowed -= counts[margin]
        if allowed < 0:
            return margin / 100
    return 0.0


def learn(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", sample_docs: int = 1000,
          copies: int = 4, false_share: float = 1e-4) -> Model:
    """Train on the templates and on half of the lines of at most ``sample_docs`` documents.

    The other half of the lines, those of all documents, set the unknown class:
    at most ``false_share`` of them may get a family. Lines that name a licence
    or have a notice's wording are left out of both.
    """
    spark = docs.sparkSession
    texts = [text for of in templates().values() for text in of]
    wording = (spark.range(1).select(F.explode(_constant(texts, "array<string>")).alias("text"))
               .select(F.explode(_grams(words_of(F.col("text")))).alias("gram")).distinct())
    known = sorted(r.gram for r in wording.collect())

    def lines(of: DataFrame, held_out: int) -> DataFrame:
        return (paragraphs(of, id_column, text_column)
                .where("NOT lower(line) RLIKE 'licen[cs]e|copyright'")
                .where(F.pmod(F.xxhash64("line"), F.lit(2)) == 1 - held_out)
                .select("line", _once(words_of(F.col("line")), "words")))

    chosen = docs.select(F.col(id_column).alias("chosen")).distinct().orderBy(F.xxhash64("chosen"), "chosen").limit(sample_docs)
    sample = docs.join(F.broadcast(chosen), F.col(id_column) == F.col("chosen"), "left_semi")
    ordinary = keep(lines(sample, 0).select("line", "words", _once(_grams(F.col("words")), "grams"))
                    .where((F.size("words") == 0) | ~_is_licensed(F.col("line"), F.col("grams"), known))
                    .select("words"), "ordinary-paragraphs")
    total = ordinary.count()
    # The words that a hundredth of ordinary paragraphs have tell nothing by themselves.
    common = {r.word for r in ordinary.select(F.explode(F.array_distinct("words")).alias("word"))
              .where(F.col("word").isin([g for g in known if " " not in g]))
              .groupBy("word").count().where(F.col("count") > 0.01 * total).collect()}
    vocabulary = sorted(g for g in known if not common.issuperset(g.split()))

    families = [UNKNOWN, *NAMES]
    rows = [[families.index(family), text] for family, text in _variants(copies)]
    positive = (spark.range(1).select(F.explode(_constant(rows, "array<array<string>>")).alias("row"))
                .select(F.col("row")[0].cast("double").alias("label"), _grams(words_of(F.col("row")[1])).alias("grams")))
    negative = ordinary.select(F.lit(0.0).alias("label"), _grams(F.col("words")).alias("grams"))
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, "grams", "features")
    vectors = vectors.setBinary(True).transform(positive.unionByName(negative))
    fitted = LogisticRegression(family="multinomial", regParam=1e-3, maxIter=60, standardization=False).fit(vectors)
    weights = np.round(fitted.coefficientMatrix.toArray().T, 4).tolist()
    model = Model(families, dict(zip(vocabulary, weights)), fitted.interceptVector.toArray().tolist())

    model.intercepts[0] += _false_margin(lines(docs, 1), model, known, false_share)
    return model


def _line_groups(docs: DataFrame, model: Model, id_column: str, text_column: str, longest: int) -> DataFrame:
    """Each line with a known word, with the lines after it that a notice from there on can reach.

    Every wrapped line but the first and last holds nothing but the notice, so
    the lines between them have at most ``longest`` words.
    """
    def reach(words: Column) -> Column:
        state = lambda between, lines: F.struct(between.cast("int").alias("between"), lines.cast("int").alias("lines"))
        return F.aggregate(F.slice(words, 2, 2 * longest), state(F.lit(0), F.lit(1)),
                           lambda a, w: F.when(a["between"] <= longest, state(a["between"] + F.size(w), a["lines"] + 1)).otherwise(a),
                           lambda a: a["lines"])

    starts = F.filter(F.transform("words", lambda w, i: F.when(model.is_open(w), F.struct(
        i.alias("paragraph"), F.slice("lines", i + 1, 2 * longest + 1).alias("lines"),
        F.slice("words", i + 1, 2 * longest + 1).alias("words")))), lambda s: s.isNotNull())
    return (docs.select(F.col(id_column).alias("id"), F.monotonically_increasing_id().alias("row"), F.col(text_column).alias("text"))
            .select("id", "row", _once(F.split("text", "\n"), "lines"))
            .select("id", "row", "lines", _once(F.transform("lines", words_of), "words"))
            .select("id", "row", F.explode(starts).alias("start")).select("id", "row", "start.*")
            .select("id", "row", "paragraph", "lines", "words", _once(reach(F.col("words")), "reach"))
            .select("id", "row", "paragraph", F.slice("lines", F.lit(1), F.col("reach")).alias("lines"),
                    F.slice("words", F.lit(1), F.col("reach")).alias("words")))


def _apart(found: Column) -> Column:
    """The best of the notices that share lines, if of one family, or of an unknown one, or one within the other."""
    last = lambda n: n["paragraph"] + n["size"]
    within = lambda a, b: (a["paragraph"] >= b["paragraph"]) & (last(a) <= last(b))
    same = lambda a, b: (a["paragraph"] < last(b)) & (b["paragraph"] < last(a)) & (
        (a["family"] == b["family"]) | a["family"].eqNullSafe(UNKNOWN) | b["family"].eqNullSafe(UNKNOWN)
        | within(a, b) | within(b, a))
    return F.aggregate(F.array_sort(found), F.filter(found, lambda n: F.lit(False)),
                       lambda kept, n: F.when(F.exists(kept, lambda k: same(k, n)), kept).otherwise(F.concat(kept, F.array(n))))


def find_licenses(docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text",
                  least_overlap: float = 0.8) -> DataFrame:
    """The paragraphs that are licence notices.

    Returns a row for each: the id column, ``paragraph`` (lines before it),
    ``family``, ``probability``, ``overlap`` (the share of a template's words and
    word pairs that the paragraph has, of the best one) and ``notice``, its text.
    The family is ``unknown`` for notices much like those of a family whose key
    words they lack, as other licences' are.

    A notice has as many lines as it takes to hold its template. Notices of one
    family that share a line count as one. Null and empty texts have no notice.
    Repeated rows and repeated notices each return rows. Other columns are not
    read.
    """
    wording, longest = _wording(templates())
    shared = lambda t: F.size(F.array_intersect(t["grams"], "grams"))
    # A further line has to bring more than a stray word.
    fit = F.array_max(F.transform(
        F.filter("wording", lambda t: (t["family"] == F.col("family")) & (t["length"] >= F.col("between"))
                 & (shared(t) >= least_overlap * F.size(t["grams"]))),
        lambda t: F.struct(F.contains(F.col("plain"), t["key"]).alias("named"), ((shared(t) - F.col("size") + 1) / F.size(t["grams"])).alias("rank"),
                           (shared(t) / F.size(t["grams"])).alias("overlap"))))
    columns = ["id", "row", "paragraph", "size", "notice"]
    found = (_line_groups(docs, model, id_column, text_column, longest).withColumn("wording", wording)
             .select("*", _once(_grams(F.flatten("words")), "grams"))
             .where(F.exists("wording", lambda t: shared(t) >= least_overlap * F.size(t["grams"]))).drop("grams")
             .select("*", F.explode(F.sequence(F.lit(1), F.size("lines"))).alias("size"))
             .select("id", "row", "paragraph", "size", "wording",
                     F.array_join(F.slice("lines", F.lit(1), F.col("size")), "\n").alias("notice"),
                     F.size(F.flatten(F.slice("words", F.lit(2), F.greatest(F.col("size") - 2, F.lit(0))))).alias("between"),
                     _once(F.flatten(F.slice("words", F.lit(1), F.col("size"))), "words"))
             .select(*columns, "wording", "between", "words", _once(model.scores(F.col("words")), "scores"))
             .withColumn("top", F.array_max("scores")).where("top > scores[0]")
             .withColumn("family", F.element_at(_constant(model.families, "array<string>"),
                                                F.array_position("scores", F.col("top")).cast("int")))
             .withColumn("probability", 1 / F.aggregate("scores", F.lit(0.0), lambda n, s: n + F.exp(s - F.col("top"))))
             .withColumn("grams", _grams(F.col("words")))
             .withColumn("plain", F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" ")))
             .select(*columns, "family", "probability", _once(fit, "fit")).where("fit IS NOT NULL")
             .withColumn("family", F.when(F.col("fit.named"), F.col("family")).otherwise(UNKNOWN)))
    notice = F.struct((~F.col("fit.named")).alias("unnamed"), (-F.col("fit.rank")).alias("rank"), "size", "paragraph", "family", "probability", "fit.overlap", "notice")
    return (found.groupBy("row").agg(F.first("id").alias("id"), F.collect_list(notice).alias("found"))
            .select("id", F.explode(_apart(F.col("found"))).alias("n"))
            .select(F.col("id").alias(id_column), "n.paragraph", "n.family", "n.probability", "n.overlap", "n.notice"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices in all documents."""
    docs = read(spark, data_dir, "documents")
    return find_licenses(docs, learn(docs))
