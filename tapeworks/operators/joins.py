"""Skew-tolerant joins, mainly for current-state and point-in-time lookups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

from tapeworks.model import LOG_ORDER
from tapeworks.operators.scan import LastNonNull, scan
from tapeworks.operators.skew import KeyOrder, get_salt_count
from tapeworks.session import BROADCAST_BYTES, is_small

_FIELD_BYTES = 8
_ROW_OVERHEAD_BYTES = 32


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str] = ("msg_key",),
    how: str = "inner",
    *,
    lookup_key: Column | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which is expected to have few rows per key.

    The lookup table is broadcast if its measured size is small enough. Otherwise both sides are
    shuffled, with hot keys salted across several tasks. ``how`` is ``inner`` or ``left``.
    ``lookup_key`` is an optional expression that overrides the join key of ``df``. For a stream,
    call this on each micro-batch.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a lookup is an inner or a left join, not {how!r}")
    if lookup_key is not None:
        (key,) = keys
        df = df.withColumn("_key", lookup_key)
        lookup_df = lookup_df.withColumnRenamed(key, "_key")
        return lookup_join(df, lookup_df, ["_key"], how).drop("_key")
    if is_small(df) and is_small(lookup_df):
        # Either join strategy is cheap, so let Spark choose from its own size estimate.
        return df.join(lookup_df, list(keys), how)
    if _size_in_bytes(lookup_df) <= BROADCAST_BYTES.get(df.sparkSession):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return _salted_join(df, lookup_df, keys, how)


def grid_salted_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on either or both sides.

    Each hot key is spread over a grid of tasks. One side is salted across the grid's rows and the
    other across its columns, so each matching pair is joined in exactly one task.
    """
    num_left_salts = get_salt_count(left_df, keys)
    num_right_salts = get_salt_count(right_df, keys)
    left_df = _replicate_for_salts(
        _add_salt(left_df, num_left_salts, "_row"), num_right_salts, "_column"
    )
    right_df = _replicate_for_salts(
        _add_salt(right_df, num_right_salts, "_column"), num_left_salts, "_row"
    )
    return left_df.join(right_df.hint("merge"), [*keys, "_row", "_column"]).drop(
        "_row", "_column"
    )


def asof_join(
    df: DataFrame,
    versions_df: DataFrame,
    value_cols: Sequence[str],
    output_col: str,
    *,
    key: str = "msg_key",
    at: str = "ts",
    since: str = "valid_from",
    ties: Sequence[str] = LOG_ORDER,
    lookup_key: Column | None = None,
    like: tuple[DataFrame, DataFrame] | None = None,
) -> DataFrame:
    """Add ``value_cols`` from the latest version of each row's key with ``since <= at``.

    The values go in the struct ``output_col``, which is null if no version matches; null keys never
    match. Both sides must have the ``ties`` columns, which order versions with the same timestamp.
    ``lookup_key`` is an optional expression that overrides the join key of ``df``.

    Instead of forming row pairs, this unions both sides into one timeline per key and forward-fills
    the latest version. Detecting hot keys takes a pass over both sides, so if they are expensive to
    compute, pass two cheaper DataFrames with similar keys and timestamps as ``like``.
    """
    join_key = key if lookup_key is None else "_key"

    def build_timeline(
        left_df: DataFrame, right_df: DataFrame, *payload: Column
    ) -> DataFrame:
        left_df = left_df.withColumns({"_at": F.col(at), "_is_lookup": F.lit(1)})
        if lookup_key is not None:
            left_df = left_df.withColumn(join_key, lookup_key)
        sort_cols = [
            F.col(key).alias(join_key),
            F.col(since).alias("_at"),
            F.lit(0).alias("_is_lookup"),
        ]
        updates_df = right_df.filter(F.isnotnull(key)).select(
            *sort_cols, *ties, *payload
        )
        return left_df.unionByName(updates_df, allowMissingColumns=True)

    proxy_df = build_timeline(*(like or (df, versions_df)))
    order = KeyOrder.measure(proxy_df, [join_key], ["_at", "_is_lookup", *ties])
    timeline_df = build_timeline(
        df, versions_df, F.struct(*value_cols).alias("_version")
    )
    filled_df = scan(timeline_df, order, **{output_col: LastNonNull("_version")})
    return filled_df.filter("_is_lookup = 1").select(*df.columns, output_col)


def prefilter_by_keys(
    history_df: DataFrame, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Reduce shuffle volume by dropping ``history_df`` rows whose keys are not in ``batch_df``.

    Only hashes of the distinct keys are broadcast, and only if they fit the broadcast threshold,
    so unmatched rows may remain.
    """
    if is_small(history_df):
        return history_df
    hashes_df = batch_df.select(F.xxhash64(*keys).alias("_wanted")).distinct()
    hash_bytes = hashes_df.count() * (_FIELD_BYTES + _ROW_OVERHEAD_BYTES)
    if hash_bytes > BROADCAST_BYTES.get(batch_df.sparkSession):
        return history_df
    return history_df.join(
        F.broadcast(hashes_df), F.xxhash64(*keys) == F.col("_wanted"), "left_semi"
    )


def _size_in_bytes(df: DataFrame) -> int:
    """Estimate the uncompressed size. File sizes understate it, as long keys compress very well."""
    size_exprs = [str(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0L)")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0L)")
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").first()[0]


def _salted_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a shuffle join that salts hot keys and replicates their lookup rows for each salt."""
    num_salts = get_salt_count(df, keys)
    replicated_df = _replicate_for_salts(lookup_df, num_salts, "_salt").hint("merge")
    return (
        _add_salt(df, num_salts, "_salt")
        .join(replicated_df, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _add_salt(df: DataFrame, num_salts: Column, salt_col: str) -> DataFrame:
    # Unlike a random salt, a hash-based salt is deterministic across task retries.
    return df.withColumn(
        salt_col, F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
    )


def _replicate_for_salts(df: DataFrame, num_salts: Column, salt_col: str) -> DataFrame:
    return df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), num_salts - 1)))
