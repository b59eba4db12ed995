"""Operators for transforming keyed changelogs and materializing them as tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.model import ENVELOPE_COLUMNS, LOG_ORDER
from tapeworks.operators.scan import Lead, RunningMax, scan_by


def map_values(df: DataFrame, *value_cols: Column | str) -> DataFrame:
    """Replace each record's value columns, preserving its key and log position."""
    return df.select(*ENVELOPE_COLUMNS, *value_cols)


def rekey(df: DataFrame, key: Column) -> DataFrame:
    """Replace ``msg_key``, keeping the previous key as ``original_key``.

    Records with the same new key may span partitions, whose offsets aren't comparable, so reduce
    them in ``TIME_ORDER``. No shuffle occurs until an operator groups rows by the new key.
    """
    return df.withColumns({"original_key": F.col("msg_key"), "msg_key": key})


def drop_null_keys(df: DataFrame) -> DataFrame:
    """Drop records with a null key, which a table cannot store. An empty key is valid."""
    return df.filter("msg_key IS NOT NULL")


def latest_by_key(
    df: DataFrame, keys: Sequence[str] = ("msg_key",), order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Return the full latest record for each key, using partial aggregation before the shuffle."""
    value_cols = [name for name in df.columns if name not in (*keys, *order)]
    latest = F.max(F.struct(*order, *value_cols)).alias("_last")
    return df.groupBy(*keys).agg(latest).select(*keys, "_last.*").select(*df.columns)


def materialize_changelog(
    changelog_df: DataFrame, value_cols: Sequence[str] | None = None
) -> DataFrame:
    """Return a changelog's current snapshot, optionally limiting its values to ``value_cols``.

    Tombstones are dropped after deduplication, since older records would otherwise reappear.
    """
    if value_cols is not None:
        changelog_df = changelog_df.select(
            "msg_key", *LOG_ORDER, "deleted", *value_cols
        )
    return (
        latest_by_key(drop_null_keys(changelog_df))
        .filter("NOT deleted")
        .drop("deleted")
    )


def with_effective_time(df: DataFrame, into: str = "valid_from") -> DataFrame:
    """Add each record's effective time, dropping records with a null key.

    The effective time is the running maximum of ``ts`` per key, which preserves log order even
    when the producer's clock goes backwards.
    """
    return scan_by(
        drop_null_keys(df), ["msg_key"], LOG_ORDER, **{into: RunningMax("ts")}
    )


def with_validity_interval(
    df: DataFrame, order: Sequence[str] = LOG_ORDER
) -> DataFrame:
    """Drop null keys and add ``valid_from`` and ``valid_to`` (the next record's effective time)."""
    scanned_df = scan_by(
        drop_null_keys(df),
        ["msg_key"],
        order,
        valid_from=RunningMax("ts"),
        valid_to=Lead("ts"),
    )
    return scanned_df.withColumn(
        "valid_to", F.expr("if(valid_to < valid_from, valid_from, valid_to)")
    )


def get_live_intervals(changelog_df: DataFrame) -> DataFrame:
    """Return non-deleted records with a non-empty interval from ``valid_from`` to ``valid_to``."""
    intervals_df = with_validity_interval(changelog_df)
    return intervals_df.filter(
        "NOT deleted AND (valid_to IS NULL OR valid_to > valid_from)"
    )
