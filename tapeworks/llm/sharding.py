"""Size-balanced sharding by sampled range partitioning, using only built-in expressions.

Rows are ordered by a sort key. A size-weighted sample of keys gives quantile splitters, which
divide the key space into many more ranges than there are shards. The ranges are then measured
exactly, and oversized ones are resampled and split again. Each shard consists of contiguous
ranges, and no task ever holds more than a few ranges.
"""

from collections.abc import Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.literals import typed_literal, bisect_right_index
from tapeworks.llm.columns import wrap_row, unwrap_row
from tapeworks.sources.folders import materialize

# These bound the sample size and the number of splitters, regardless of row count.
MAX_SHARDS = 4096
_MAX_RANGES = 32_768
_RANGES_PER_SHARD = 128
_SAMPLES_PER_RANGE = 8

# A range is oversized if it exceeds this multiple of the target range size.
_OVERSIZE_FACTOR = 2

Key = tuple[int, ...]


class _Range(NamedTuple):
    number: int
    rows: int
    size: int
    one_group: bool


def assign_shards(
    df: DataFrame, num_shards: int, *, size: Column, group: Column, tie: Column
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's gapless zero-based index in that shard.

    Each shard's total ``size`` differs from the mean by at most the largest row or 1/64 of a
    shard (more above 256 shards). Rows with the same ``group`` are adjacent and share a shard,
    unless the group alone makes a range oversized, in which case it is split by ``tie``.

    A null group or tie is treated as a regular value, and a null size or one below 1 counts as 1.
    Duplicate rows get distinct slots.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be from 1 to {MAX_SHARDS}, not {num_shards}"
        )
    # The group hash is halved so that adding 1 cannot overflow. The row ID distinguishes duplicate
    # rows; it is materialized before use so that it is stable across task retries.
    row_id = F.monotonically_increasing_id()
    key = F.array(F.shiftright(F.xxhash64(group), 1), F.xxhash64(tie), row_id)
    keyed_df = materialize(
        wrap_row(df, size=F.greatest(size.cast("long"), F.lit(1)), key=key)
    )

    num_tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    total_size = keyed_df.agg(F.sum("size")).first()[0] or 1
    target_size = total_size / min(
        max(_RANGES_PER_SHARD * num_shards, 4 * num_tasks), _MAX_RANGES
    )
    splitters, ranges = _split_ranges(keyed_df, target_size)

    shard_ids, offsets = _assign_ranges_to_shards(
        ranges, len(splitters) + 1, num_shards, total_size
    )
    index_in_range = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    return unwrap_row(
        keyed_df.withColumn("range", _range_index(splitters)).withColumn(
            "place", index_in_range
        ),
        shard=F.get(typed_literal(shard_ids, "array<int>"), "range"),
        slot=F.get(typed_literal(offsets, "array<bigint>"), "range") + F.col("place"),
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``, with file names in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _split_ranges(
    keyed_df: DataFrame, target_size: float
) -> tuple[list[Key], list[_Range]]:
    """Start from a single range and split oversized ranges until no new splitters are found."""
    splitters: list[Key] = []
    while True:
        ranged_df = keyed_df.select(
            "key", "size", _range_index(splitters).alias("range")
        )
        ranges = _collect_range_stats(ranged_df)
        oversized = {
            r.number: r
            for r in ranges
            if r.rows > 1 and r.size > _OVERSIZE_FACTOR * target_size
        }
        new_splitters = (
            set(_quantile_splitters(ranged_df, oversized, target_size))
            if oversized
            else set()
        )
        if new_splitters <= set(splitters):
            return splitters, ranges
        splitters = sorted(new_splitters.union(splitters))


def _collect_range_stats(df: DataFrame) -> list[_Range]:
    group = F.col("key")[0]
    stats_df = df.groupBy("range").agg(
        F.count("*"), F.sum("size"), F.min(group) == F.max(group)
    )
    return sorted(_Range(*row) for row in stats_df.collect())


def _quantile_splitters(
    ranged_df: DataFrame, oversized: dict[int, _Range], target_size: float
) -> Iterator[Key]:
    """Yield splitters about every ``target_size`` bytes within the oversized ranges.

    Rows are sampled with probability proportional to size, and weighted by the larger of ``step``
    and their own size. A range with multiple groups is split before and after the selected row's
    group, so a group is only split internally when it fills a range by itself.
    """
    step = target_size / _SAMPLES_PER_RANGE
    is_single_group = F.col("range").isin(
        [range_id for range_id, r in oversized.items() if r.one_group]
    )
    sample_key = F.when(is_single_group, F.col("key")).otherwise(F.slice("key", 1, 2))
    uniform_hash = F.pmod(F.xxhash64(sample_key, "range"), F.lit(2**40)) / 2**40
    grouped = ranged_df.filter(F.col("range").isin(list(oversized))).groupBy(
        "range", sample_key.alias("unit"), uniform_hash.alias("lot")
    )
    sample_df = grouped.agg(F.sum("size").alias("size")).filter(
        F.col("lot") * step < F.col("size")
    )
    sample = sorted(sample_df.select("range", "unit", "size").collect())
    for range_id, range_sample in groupby(sample, lambda row: row.range):
        cumulative_size = 0.0
        for _, key, size in range_sample:
            cumulative_size += max(size, step)
            if cumulative_size >= target_size:
                cumulative_size = 0.0
                group_bounds = [(key[0],), (key[0] + 1,)]
                yield from (
                    [tuple(key)] if oversized[range_id].one_group else group_bounds
                )


def _range_index(splitters: Sequence[Key]) -> Column:
    splitters_col = typed_literal(splitters, "array<array<bigint>>")
    return bisect_right_index(splitters_col, F.col("key"), len(splitters))


def _assign_ranges_to_shards(
    ranges: Sequence[_Range], num_ranges: int, num_shards: int, total_size: int
) -> tuple[list[int], list[int]]:
    """Return each range's shard (the one containing its byte midpoint) and starting slot offset."""
    shard_ids = [0] * num_ranges
    offsets = [0] * num_ranges
    shard_row_counts = [0] * num_shards
    cumulative_size = 0
    for range_id, num_rows, size, _ in ranges:
        shard = (2 * cumulative_size + size) * num_shards // (2 * total_size)
        shard_ids[range_id], offsets[range_id] = shard, shard_row_counts[shard]
        shard_row_counts[shard] += num_rows
        cumulative_size += size
    return shard_ids, offsets
