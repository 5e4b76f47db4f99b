"""Text helpers for dimension attributes and report keys."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only; tabs stay."""
    return F.btrim(_col(c), F.lit(" "))


def series_key(division="division", country="country", category="category",
               gender="gender", channel="channel", year="year") -> Column:
    """The published series key: the six attributes joined with ``-``.

    Nulls are skipped, so two different series can share a key; never group
    or join on it.
    """
    return F.concat_ws("-", _col(division), _col(country), _col(category),
                       _col(gender), _col(channel), _col(year).cast("string"))


def week_label(week: Column | str = "week") -> Column:
    """``W`` followed by the week number, unpadded."""
    return F.concat(F.lit("W"), _col(week).cast("string"))


@F.pandas_udf(T.StringType())
def _nfc_upper_stripped(values: pd.Series) -> pd.Series:
    def canon(v):
        if v is None:
            return None
        return unicodedata.normalize("NFC", v).strip(" \t").upper()
    return values.map(canon)


def canonical_text(c: Column | str) -> Column:
    """Unicode NFC, surrounding spaces and tabs removed, upper case.

    Spark has no Unicode normalisation function, so this is a vectorised
    pandas UDF; apply it to distinct attribute values, not to fact rows.
    """
    return _nfc_upper_stripped(_col(c))
