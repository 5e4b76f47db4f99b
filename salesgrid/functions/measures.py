"""Parsing of the text measures of sales lines.

A measure text is valid when, after removing leading and trailing spaces, it
is an optional sign, digits, and optionally a point and more digits. Any
other text (empty, null, ``N/A``, ``1,234.50``, letters, tabs, line breaks) is
invalid and counts as 0. Money is kept as an exact decimal until the last step,
so totals do not depend on the order in which partitions are added up. A number
too large for its type counts as 0 in sums; it never stops a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Optional sign, digits, then optionally a point and digits.
VALID_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?\z"

# Exact type for money while summing: 32 digits before the point, 6 after it.
MONEY = T.DecimalType(38, 6)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def measure_text(c: Column | str) -> Column:
    """The text with leading and trailing U+0020 spaces removed."""
    return F.btrim(_col(c), F.lit(" "))


def is_valid_number(c: Column | str) -> Column:
    """True when the text spells a number; false for null and junk."""
    return F.coalesce(measure_text(c).rlike(VALID_NUMBER), F.lit(False))


def is_valid_count(c: Column | str) -> Column:
    """True when the text spells a number that fits a count of units."""
    return is_valid_number(c) & measure_text(c).try_cast(MONEY).try_cast(T.LongType()).isNotNull()


def money_value(c: Column | str) -> Column:
    """Exact decimal value of a measure text, 0 when the text is invalid."""
    value = F.when(is_valid_number(c), measure_text(c).try_cast(MONEY))
    return F.coalesce(value, F.lit(0).cast(MONEY))


def number_value(c: Column | str) -> Column:
    """The number a measure text spells, with all its digits, as a double; 0 when invalid."""
    return F.when(is_valid_number(c), measure_text(c).try_cast(T.DoubleType())).otherwise(F.lit(0.0))


def units_value(c: Column | str) -> Column:
    """Whole units of a measure text (``3.0`` is 3, and ``2.7`` is cut to 2), 0 when invalid."""
    return F.coalesce(money_value(c).try_cast(T.LongType()), F.lit(0).cast(T.LongType()))


def without_thousands(c: Column | str) -> Column:
    """The measure text, without the commas of a number whose digits they part in threes."""
    text = measure_text(c)
    parted = text.rlike(r"^[+-]?[0-9]{1,3}(,[0-9]{3})+(\.[0-9]+)?\z")
    return F.when(parted, F.replace(text, F.lit(","), F.lit(""))).otherwise(text)


def to_double(c: Column | str) -> Column:
    """Final conversion of an exact money total to double."""
    return _col(c).cast(T.DoubleType())
