"""Strict parsers for numeric strings.

Spark's casts alone are too lenient for order entry: they accept ``NaN``, ``12.5d`` and tabs.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear on long invalid input.
# Unlike $, \z rejects a trailing newline.
_DECIMAL = r"\A[+-]?+([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?+[0-9]++)?+\z"
_INTEGER = r"\A[+-]?+[0-9]++\z"


def parse_double(text: Column) -> Column:
    """Parse a decimal, trimmed of spaces, to the nearest double; null if invalid or infinite."""
    number = _cast_if_matching(text, _DECIMAL, "double")
    return F.when(F.abs(number) < float("inf"), number)


def parse_int(text: Column) -> Column:
    """Parse a signed 32-bit integer, trimmed of spaces; null if invalid or out of range."""
    return _cast_if_matching(text, _INTEGER, "int")


def _cast_if_matching(text: Column, pattern: str, data_type: str) -> Column:
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(pattern), trimmed.try_cast(data_type))
