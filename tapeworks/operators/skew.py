"""Detect hot keys that are too large for one task, and split them into ordered slices.

Sampling only determines the slice boundaries. Any boundaries give the same results, so a poor
sample can affect performance but never correctness.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeworks.functions.literals import typed_literal
from tapeworks.session import (
    HOT_KEY_ROWS,
    SLICE_ROWS,
    TASK_ROWS,
    estimate_input_bytes,
    is_small,
)
from tapeworks.sources.folders import get_shared_root

SLICE_COLUMN = "_slice"

# Maximum number of slices, regardless of input size. This bounds the sample, the list of hot
# keys and every table with one row per slice.
MAX_SLICES = 16_384
_MIN_SLICES = 64
_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 32
_SAMPLE_TASKS = 4

# An autoscaling cluster has few executors at planning time, so assume at least this many cores.
_MIN_CORES = 8

# Stored rows rarely exceed this size, so file size gives a lower bound on the row count.
_LARGE_ROW_BYTES = 1024


@dataclass(frozen=True)
class KeyOrder:
    """The sort order within each key, and the boundaries that split hot keys into slices.

    Each boundary in ``fences`` is a key hash followed by values of the order columns, which must
    be non-null numbers or timestamps. Keys without a boundary aren't split. ``tasks`` is the number
    of tasks needed, if the session's shuffle partitioning isn't sufficient. If ``even`` is set,
    the boundaries split all rows, not just those of hot keys, so that every slice number covers
    roughly the same number of rows.
    """

    keys: tuple[str, ...]
    columns: tuple[str, ...]
    fences: tuple[tuple, ...] = ()
    tasks: int | None = None
    even: bool = False

    @classmethod
    def measure(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        columns: Sequence[str],
        *,
        evenly: bool = False,
        drawn: DataFrame | None = None,
    ) -> "KeyOrder":
        """Compute slice boundaries in one pass over ``df``, or any similarly distributed data.

        ``evenly`` balances rows across tasks if any key is larger than a slice. Use it when several
        large keys may each be within one core's share of the rows but still hash to the same task.

        If an earlier pass has saved the rows matching ``is_sampled``, pass them as ``drawn`` to
        read only that sample.
        """
        # Only slicing needs the shared directory, but fail fast on small runs too if it is missing.
        get_shared_root(df.sparkSession)
        sort_exprs = _build_sort_key(df, keys, columns)
        sort_keys = df.selectExpr(*sort_exprs)
        drawn = None if drawn is None else drawn.selectExpr(*sort_exprs)
        boundaries, num_tasks = (
            ((), None)
            if is_small(sort_keys)
            else _compute_slice_boundaries(sort_keys, evenly, drawn)
        )
        return cls(
            tuple(keys),
            tuple(columns),
            boundaries,
            num_tasks,
            evenly and bool(boundaries),
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add the slice number, which increases in sort order, unless it exists or isn't needed.

        Label a DataFrame before chaining several operators so that they share one shuffle.
        """
        if not self.fences or SLICE_COLUMN in df.columns:
            return df
        sort_exprs = _build_sort_key(df, self.keys, self.columns)
        labelled = df.selectExpr("*", f"0 AS {SLICE_COLUMN}", *sort_exprs)
        sort_schema = labelled.schema[-len(sort_exprs) :]
        # Count the boundaries at or before each row by binary search, unrolled for codegen. Each
        # level determines one bit of the count and includes only the boundaries it can compare to.
        for bit in reversed(range(len(self.fences).bit_length())):
            level_boundaries = self.fences[2**bit - 1 :: 2 ** (bit + 1)]
            next_bit = F.when(
                _is_at_or_after_boundary(level_boundaries, sort_schema), 1
            ).otherwise(0)
            labelled = labelled.withColumn(
                SLICE_COLUMN, F.shiftleft(SLICE_COLUMN, 1).bitwiseOR(next_bit)
            )
        return labelled.drop(*sort_schema.names)

    def spread(self, labelled: DataFrame) -> DataFrame:
        """Repartition the slices into ``tasks`` partitions, replacing the window's own shuffle."""
        if self.even:
            # Assign slices round-robin: with so few, hashing would double the load on some tasks.
            return labelled.repartitionById(self.tasks, F.col(SLICE_COLUMN))
        return (
            labelled.repartition(self.tasks, *self.slice_keys)
            if self.tasks
            else labelled
        )

    def is_hot(self) -> Column:
        """Return a predicate matching rows whose key has slice boundaries."""
        return _has_hash(self.keys, sorted({boundary[0] for boundary in self.fences}))

    @property
    def slice_keys(self) -> list[str]:
        """The columns that identify one slice of a labelled DataFrame."""
        return [*self.keys, SLICE_COLUMN] if self.fences else list(self.keys)

    def window(self, descending: bool = False) -> WindowSpec:
        """Return an ordered window over each slice of a labelled DataFrame."""
        columns = map(F.desc, self.columns) if descending else self.columns
        return Window.partitionBy(*self.slice_keys).orderBy(*columns)

    def with_every_slice(self, per_slice: DataFrame) -> DataFrame:
        """Add a row of nulls for each missing slice of the keys in ``per_slice``."""
        hashes = typed_literal(
            [boundary[0] for boundary in self.fences], "array<bigint>"
        )
        key_hash = F.xxhash64(*self.keys)
        window = self.across_slices().window()
        first_slice = F.array_position(hashes, key_hash) - 1
        last_slice = (
            len(self.fences) + 1 - F.array_position(F.reverse(hashes), key_hash)
        )
        slice_range = F.sequence(
            F.when(F.row_number().over(window) == 1, first_slice).otherwise(
                F.col(SLICE_COLUMN)
            ),
            F.coalesce(F.lead(SLICE_COLUMN).over(window) - 1, last_slice),
        )
        value_cols = [name for name in per_slice.columns if name not in self.slice_keys]
        return (
            per_slice.withColumn("_covered", slice_range)
            .withColumn("_each", F.explode("_covered"))
            .selectExpr(
                *(f"`{name}`" for name in self.keys),
                f"int(_each) AS {SLICE_COLUMN}",
                *(
                    f"if(_each = {SLICE_COLUMN}, `{name}`, NULL) AS `{name}`"
                    for name in value_cols
                ),
            )
        )

    def across_slices(self) -> "KeyOrder":
        """Return the ordering for a DataFrame with one row per slice."""
        return KeyOrder(self.keys, (SLICE_COLUMN,))


def is_sampled(spark: SparkSession, id_cols: Sequence[str]) -> Column:
    """Return a predicate sampling enough rows for ``KeyOrder.measure``, by unique ``id_cols``."""
    return (
        F.pmod(F.xxhash64(*id_cols), F.lit(SLICE_ROWS.get(spark))) < _SAMPLES_PER_SLICE
    )


def get_salt_count(df: DataFrame, keys: Sequence[str]) -> Column:
    """Return the number of salt buckets for a row's key: 1 unless the key is hot in ``df``."""
    boundary_counts = Counter(
        boundary[0] for boundary in KeyOrder.measure(df, keys, ()).fences
    )
    # Rounding up to powers of two leaves only a few set lookups, however many keys are hot.
    hashes_by_salt_count = defaultdict(list)
    for key_hash, num_boundaries in boundary_counts.items():
        hashes_by_salt_count[2 ** num_boundaries.bit_length()].append(key_hash)
    cases = [
        F.when(_has_hash(keys, hashes), count)
        for count, hashes in hashes_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.lit(1))


def _has_hash(keys: Sequence[str], hashes: Sequence[int]) -> Column:
    in_list = ", ".join(f"{value}L" for value in hashes)
    return F.expr(f"{_key_hash_sql(keys)} IN ({in_list})")


def _key_hash_sql(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(f'`{name}`' for name in keys)})"


def _build_sort_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> list[str]:
    """Return SQL expressions for a numeric sort key: the key hash, then the order columns."""
    dtypes = dict(df.dtypes)
    exprs = [_key_hash_sql(keys)] + [
        f"unix_micros(`{name}`)" if dtypes[name] == "timestamp" else f"`{name}`"
        for name in columns
    ]
    return [f"{expr} AS _place{index}" for index, expr in enumerate(exprs)]


def _is_at_or_after_boundary(
    boundaries: Sequence[tuple], sort_schema: StructType
) -> Column:
    """Check whether a row's sort key is at or after the boundary indexed by ``SLICE_COLUMN``."""
    condition = None
    for field, values in reversed(list(zip(sort_schema, zip(*boundaries)))):
        col = F.col(field.name)
        boundary = F.get(
            typed_literal(values, f"array<{field.dataType.simpleString()}>"),
            SLICE_COLUMN,
        )
        condition = (
            col >= boundary
            if condition is None
            else (col > boundary) | ((col == boundary) & condition)
        )
    return condition


def _compute_slice_boundaries(
    sort_keys: DataFrame, evenly: bool, drawn: DataFrame | None
) -> tuple[tuple[tuple, ...], int | None]:
    """Return the boundaries (every nth row of a sorted sample or its hot keys) and task count."""
    spark = sort_keys.sparkSession
    slice_rows = SLICE_ROWS.get(spark)
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    num_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_slices = (
        MAX_SLICES
        if evenly
        else min(max(_SLICES_PER_TASK * num_tasks, _MIN_SLICES), MAX_SLICES)
    )
    sample, fraction = _sample(
        sort_keys, stride / slice_rows, stride * num_slices, drawn
    )

    num_cores = min(num_tasks, max(spark.sparkContext.defaultParallelism, _MIN_CORES))
    hot_threshold = (
        stride
        if evenly
        else min(len(sample) / num_cores, HOT_KEY_ROWS.get(spark) * fraction)
    )
    key_groups = (list(group) for _, group in groupby(sorted(sample), itemgetter(0)))
    hot_groups = (group for group in key_groups if len(group) > hot_threshold)
    boundaries = _truncate_boundaries(
        [boundary for group in hot_groups for boundary in group[stride::stride]]
    )
    required_tasks = min(
        math.ceil(len(sample) / fraction / TASK_ROWS.get(spark)), MAX_SLICES
    )
    if evenly and boundaries:
        boundaries = _truncate_boundaries(sorted(sample)[stride::stride])
        return boundaries, min(max(required_tasks, num_tasks), len(boundaries) + 1)
    return boundaries, required_tasks if required_tasks > num_tasks else None


def _sample(
    df: DataFrame, fraction: float, max_rows: int, drawn: DataFrame | None
) -> tuple[list[tuple], float]:
    """Sample up to ``fraction`` of ``df`` and return the rows with the effective fraction.

    At most ``max_rows`` are returned. ``drawn`` is an existing sample at ``fraction``, if any.
    """
    source, source_fraction = (df, 1) if drawn is None else (drawn, fraction)
    if input_bytes := estimate_input_bytes(df):
        fraction = min(fraction, max_rows * _LARGE_ROW_BYTES / input_bytes)
    # Each task in the final stage returns up to ``max_rows`` rows, so keep the task count low.
    sampled_df = source.sample(fraction / source_fraction, seed=1).repartition(
        _SAMPLE_TASKS
    )
    rows = sampled_df.withColumn("lot", F.rand(seed=2)).orderBy("lot").take(max_rows)
    return [row[:-1] for row in rows], fraction * (
        rows[-1].lot if len(rows) == max_rows else 1
    )


def _truncate_boundaries(boundaries: Sequence[tuple]) -> tuple[tuple, ...]:
    """Drop trailing order columns as long as the boundaries remain distinct."""
    while boundaries and len(boundaries[0]) > 2:
        truncated = [boundary[:-1] for boundary in boundaries]
        if len(set(truncated)) < len(truncated):
            break
        boundaries = truncated
    return tuple(boundaries)
