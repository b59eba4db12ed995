"""Convert binary columns to strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(column: str) -> Column:
    """Decode bytes as UTF-8, replacing malformed sequences with U+FFFD."""
    return F.expr(f"make_valid_utf8(string({column}))")


def to_hex_string(column: str) -> Column:
    return F.expr(f"lower(hex({column}))")
