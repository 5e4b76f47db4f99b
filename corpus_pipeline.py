"""Preparation of a document corpus for training, from raw texts to sequences.

The stages keep documents in a known language, one of each group of near
duplicates, with secrets blanked out, mixed by source, language and topic, and
pack them into sequences of tokens. Each stage works on what the one before it
left, read back from the shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesgrid.llm import langid, mixing, packing, secret_scan, simhash
from salesgrid.llm.tables import keep, read


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; ``lang`` is what was found."""
    return langid.in_known_languages(docs, langid.learn_from_documents(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def blanked_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with a mark in place of each secret."""
    return secret_scan.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A draw of documents in which large sources and languages are held back."""
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of 2048 tokens."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language", known_languages),
    ("near_duplicates", distinct_documents),
    ("secrets", blanked_secrets),
    ("mix", mixed_sources),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the table ``documents`` through all stages."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
