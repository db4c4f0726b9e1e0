"""Lenient parsing of numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain finite decimal: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def decimal_or_null(text) -> Column:
    """Text read as a double when it is a plain finite decimal, else NULL.

    Empty text, "N/A", "null", "NaN", "." and numbers with thousands commas
    all give NULL.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))
