"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_ID = 2**63 - 1
_SUM_BLOCK_SIZE = 256


def text_or_empty(column: Column | str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def compute_digest(*values: Column | str) -> Column:
    """Hash ``values`` to 16 bytes, enough to make accidental collisions in a corpus negligible."""
    hashes = (
        F.lpad(F.hex(F.xxhash64(F.lit(seed), *values)), 16, "0") for seed in (1, 2)
    )
    return F.unhex(F.concat(*hashes))


def id_sort_key(column: str = "doc_id") -> Column:
    """Return a sort key for an id column that orders nulls last."""
    return F.coalesce(F.col(column).cast("long"), F.lit(_MAX_ID))


def wrap_row(input_df: DataFrame, **temp_columns: Column) -> DataFrame:
    """Add ``temp_columns``, nesting the input columns in a ``row`` struct to avoid name clashes."""
    aliased = (column.alias(name) for name, column in temp_columns.items())
    return input_df.select(F.struct("*").alias("row"), *aliased)


def unwrap_row(wrapped_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Flatten the ``row`` struct and add ``new_columns``, replacing columns of the same name."""
    retained_names = [
        name
        for name in wrapped_df.schema["row"].dataType.names
        if name.lower() not in new_columns
    ]
    columns = {name: F.col("row")[name] for name in retained_names} | new_columns
    return wrapped_df.select(*(column.alias(name) for name, column in columns.items()))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def running_sums(numbers: Column) -> Column:
    """Return the cumulative sums of a non-empty integer array.

    Appending to an array copies it, so sums are computed in blocks to limit copying on long arrays.
    """

    def prefix_sums(initial: Column, values: Column) -> Column:
        return F.aggregate(
            values,
            F.array(initial),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(values), F.lit(_SUM_BLOCK_SIZE))
        return F.transform(
            starts, lambda start: F.slice(values, start, _SUM_BLOCK_SIZE)
        )

    def accumulate_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), lambda acc, x: acc + x)
        )
        return F.zip_with(
            blocks,
            F.slice(prefix_sums(F.lit(0), totals), 1, F.size(blocks)),
            lambda block, initial: F.slice(
                prefix_sums(initial, block), 2, _SUM_BLOCK_SIZE
            ),
        )

    return F.flatten(let(let(numbers, split_into_blocks), accumulate_blocks))
