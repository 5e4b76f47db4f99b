"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator with its general interface and, at its end,
the query that applies it to a whole table.
"""
