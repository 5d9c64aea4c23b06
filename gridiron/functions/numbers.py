"""Numeric parsing of raw text columns.

Raw season files carry every value as text: ``12``, ``12.0``, `` 12 ``, ``NA`` or
``short`` may all appear in one numeric column. These helpers turn such text into
typed columns with the project's lenient rules, entirely with built-in Spark
expressions so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gridiron.functions._col import as_col

# Text that reads as a decimal number once surrounding blanks are removed:
# optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def int_or_zero(value) -> Column:
    """Read text as a decimal and round half away from zero to a long.

    NULL, blank or unparsable text (``NA``, ``6-2``, ``short``) gives 0, never NULL.
    Parsing goes through ``decimal(38,9)`` because a direct cast of ``'3.0'`` to a
    long is NULL in Spark.
    """
    parsed = as_col(value).cast("string").try_cast("decimal(38,9)")
    return F.round(F.coalesce(parsed, F.lit(0).cast("decimal(38,9)")), 0).cast("long")


def numeric_flag(value) -> Column:
    """A 0/1 text flag as a boolean: non-zero after :func:`int_or_zero` is true.

    Never NULL; ``'0.4'`` rounds to 0 and is false, ``'True'`` is unparsable and false.
    """
    return int_or_zero(value) != F.lit(0)


def safe_string(value) -> Column:
    """Cast to string, keeping NULL as NULL and never failing."""
    return as_col(value).try_cast("string")


def is_decimal_text(value) -> Column:
    """True where the blank-trimmed text is a decimal number; NULL stays NULL."""
    return F.trim(as_col(value)).rlike(DECIMAL_TEXT_PATTERN)
