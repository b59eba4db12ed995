"""Jobs for position snapshots, change feeds, history and valuation."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.model import POSITION
from tapeworks.operators.changelog import materialize_changelog, drop_null_keys
from tapeworks.operators.messages import decode_messages
from tapeworks.plans import positions
from tapeworks.sources.backlog import Backlog
from tapeworks.sources.folders import get_or_create_folder
from tapeworks.sources.inputs import (
    read_registry,
    read_table,
    read_tables,
    stream_table,
)
from tapeworks.sources.outputs import SnapshotTable
from tapeworks.streaming import changes, tables
from tapeworks.streaming.replay import run_in_any_order, run_in_log_order

INCREMENT_START = datetime(2025, 3, 27, 12, tzinfo=timezone.utc)

_TABLE_COLUMNS = ("msg_key", "partition_no", "seq", "ts", *POSITION.columns)


def current_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position for each key in log order, excluding deleted keys.

    The latest record replaces the whole row, so null fields are not filled from older records.
    Zero-quantity and short positions are included.
    """
    return materialize_changelog(read_table(spark, data_dir, "positions")).select(
        *_TABLE_COLUMNS
    )


def maintain_position_table(
    spark: SparkSession, data_dir: str, job_dir: str | None = None, min_batches: int = 3
) -> DataFrame:
    """Upsert the raw changelog stream into a table of current positions and return its rows.

    Other jobs can read the ``KeyedTable`` in ``job_dir/output`` at any time. The latest record in
    log order wins, so file order and replayed batches do not affect the result. Messages with null
    keys are ignored, and undecodable messages are quarantined.
    """
    registry = read_registry(spark, data_dir)

    def build_job(messages_df, folder):
        return tables.position_table(
            decode_messages(messages_df, registry, POSITION), folder
        )

    job = run_in_any_order(
        build_job, spark, data_dir, "position_messages", job_dir, min_batches
    )
    return job.output.read().select(*_TABLE_COLUMNS)


def merge_position_changes(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    increment_start: datetime = INCREMENT_START,
) -> DataFrame:
    """Snapshot positions at ``increment_start``, merge later changes and report per-key outcomes.

    This is the incremental batch alternative to streaming: each run merges new log records into
    the ``KeyedTable`` in ``job_dir``. Records that precede the stored one in log order are ignored,
    so the merge is idempotent. ``outcome`` is the cumulative result of all increments:
    ``inserted``, ``updated``, ``deleted``, ``kept`` or ``absent``. ``old_qty`` is the quantity in
    the base snapshot, and the other columns describe the merged position.
    """
    folder = get_or_create_folder(spark, job_dir)
    backlog = Backlog(spark, data_dir, "positions", (folder / "_bookmarks").last_note())
    changes_df = drop_null_keys(backlog.rows)
    base_table, target_table = (
        tables.declare_position_table(location, changes_df)
        for location in (folder / "_base", folder)
    )
    in_base = F.col("ts") < F.lit(increment_start)
    target_table.merge_next(base_table.merge_next(changes_df.filter(in_base)))
    target_table.merge_next(changes_df.filter(~in_base))
    (folder / "_bookmarks").add_note(backlog.bookmark())
    return positions.build_merge_report(
        base_table.read(), target_table.read(), target_table.known_keys()
    )


def position_change_feed(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    min_batches: int | None = None,
) -> DataFrame:
    """Stream the changelog as a CDC feed of inserts, updates and deletes with old and new values.

    Consumers can apply deltas without maintaining their own state. Records identical to their
    predecessor and deletes of absent keys are no-ops and emit no rows.
    """
    job = run_in_log_order(
        changes.position_changes, spark, data_dir, "positions", job_dir, min_batches
    )
    return job.output.read()


def position_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 position history for point-in-time lookups.

    Validity intervals include ``valid_from`` and exclude ``valid_to``, which is null for current
    positions. Deletes leave gaps, and records superseded at the same timestamp are omitted.
    """
    history_df = positions.build_position_history(
        read_table(spark, data_dir, "positions")
    )
    return (
        SnapshotTable(get_or_create_folder(spark, out_dir)).replace(history_df).read()
    )


def compact_position_log(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a compacted changelog with the same final state so new consumers catch up faster.

    For each key, all records from its first in the log's last seven days onward are retained,
    including tombstones. Of its earlier records, only the latest is retained, and only if it is not
    a tombstone. The source is not modified.
    """
    compacted_df = positions.compact(read_table(spark, data_dir, "positions"))
    return (
        SnapshotTable(get_or_create_folder(spark, out_dir)).replace(compacted_df).read()
    )


def end_of_day_positions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write end-of-day position snapshots, partitioned by day.

    Only days present in the changelog are included. ``updates`` counts the key's records that took
    effect that day. Unchanged positions are carried forward with ``updates`` set to 0.
    """
    snapshots_df = positions.get_end_of_day_positions(
        read_table(spark, data_dir, "positions")
    )
    output_table = SnapshotTable(get_or_create_folder(spark, out_dir))
    return output_table.replace(snapshots_df.hint("rebalance", "day"), ["day"]).read()


def position_table_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position table's daily change counts and end-of-day size.

    Helps estimate when the table will outgrow broadcast joins, which give the fastest lookups.
    Each day on which records took effect has ``inserts``, ``overwrites`` and ``deletes`` counts,
    plus the resulting ``live_keys`` and ``live_bytes`` (the size of keys and field values).
    """
    return positions.compute_table_growth(read_table(spark, data_dir, "positions"))


def daily_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day count and market value of long and short positions.

    Positions are marked at their key's last valid trade price before midnight, regardless of its
    age. Keys without a price count as ``unpriced_keys`` and contribute no value. Long and short
    values are both reported as positive amounts.
    """
    return positions.compute_exposure(
        *read_tables(spark, data_dir, "trades", "positions")
    )


def daily_profit_and_loss(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write daily P&L for every key that traded or had an opening position.

    The close is the price of the key's latest fill as of day end. ``holding_gain`` is the gain on
    ``opening_qty`` from ``previous_close`` to ``close_price``, or null if it had no price yet.
    ``trading_profit`` and ``trading_loss`` come from marking the day's fills to the close.
    """
    pnl_df = positions.compute_profit_and_loss(
        *read_tables(spark, data_dir, "trades", "positions")
    )
    output_table = SnapshotTable(get_or_create_folder(spark, out_dir))
    return output_table.replace(pnl_df.hint("rebalance", "day"), ["day"]).read()


def reconcile_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return position updates that do not reconcile with trades since the previous update.

    Breaks indicate transfers, missing trades or booking errors. Each pair of consecutive upserts
    with non-null quantities is compared with the key's trades in ``(from_ts, to_ts]``.
    ``break_qty`` is ``position_change`` minus net ``traded_qty``; only nonzero breaks are returned.
    """
    return positions.find_position_breaks(
        *read_tables(spark, data_dir, "trades", "positions")
    )


def stream_position_values(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream both logs into a table of current positions marked to market.

    ``market_value`` uses the last valid trade price in log order, and ``revaluation`` is the gain
    over the booked price; both are null while an input is missing. A delete removes the row, but
    the price is retained in case the position is reinserted.
    """
    streams = [
        stream_table(spark, data_dir, table) for table in ("trades", "positions")
    ]
    return (
        tables.maintain_position_values(*streams, get_or_create_folder(spark, job_dir))
        .drain()
        .output.read()
    )
