"""Embed small lookup tables as literals to avoid a join or broadcast."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def typed_literal(value: list | tuple | dict, data_type: str) -> Column:
    """Build a collection literal, sent to the JVM in one call; ``lit`` makes one per element."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def bisect_right_index(sorted_array: Column, value: Column, max_length: int) -> Column:
    """Count elements <= ``value`` by binary search in a sorted array of at most ``max_length``."""

    def advance(index: Column, stride: Column) -> Column:
        candidate = index + stride
        return F.when(F.get(sorted_array, candidate - 1) <= value, candidate).otherwise(
            index
        )

    strides = [2**bit for bit in reversed(range(max_length.bit_length()))]
    return F.aggregate(typed_literal(strides, "array<int>"), F.lit(0), advance)
