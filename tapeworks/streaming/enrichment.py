"""Enrich trades with positions to produce opportunities. Jobs differ in which version they join.

In every job only trades trigger output: a later position update never creates or revises an
opportunity.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.avro_schema import Registry
from tapeworks.model import (
    ENVELOPE_COLUMNS,
    LOG_ORDER,
    OPPORTUNITY,
    TOPICS,
    TRADE,
    Topics,
)
from tapeworks.operators.changelog import drop_null_keys
from tapeworks.operators.joins import prefilter_by_keys
from tapeworks.operators.screening import filter_valid, require_fields, mark_rejected
from tapeworks.plans.opportunities import (
    HOLDING_COLUMNS,
    match_against_table,
    to_opportunities,
)
from tapeworks.plans.trades import filter_keyed_trades, route_by_side
from tapeworks.sources.folders import Folder
from tapeworks.sources.offsets import StartPoint
from tapeworks.sources.outputs import AppendTable
from tapeworks.sources.topics import MessageSink, file_sink
from tapeworks.streaming.faults import with_error_policy
from tapeworks.streaming.job import (
    StreamJob,
    fan_out,
    build_foreach_batch_job,
    with_batch_cache,
)
from tapeworks.streaming.lookups import ArrivalTimeTracker, VersionStore
from tapeworks.streaming.publishing import to_messages

_ORIGIN_COLUMNS = ("partition_no", "seq", "ts")

# Columns of the merged stream that are available to lookups.
_LOOKUP_COLUMNS = (
    "source",
    *ENVELOPE_COLUMNS,
    *TRADE.columns,
    "deleted",
    *HOLDING_COLUMNS,
)


def merged(trades: DataFrame, changelog: DataFrame) -> DataFrame:
    """Union the trade and position streams so that one checkpoint tracks the offsets of both."""
    return trades.withColumn("source", F.lit("trades")).unionByName(
        changelog.withColumn("source", F.lit("positions")), allowMissingColumns=True
    )


def key_clocks(merged_stream: DataFrame, home: Folder) -> ArrivalTimeTracker:
    return ArrivalTimeTracker(home / "clocks", merged_stream, ["source", "msg_key"])


def partition_clocks(merged_stream: DataFrame, home: Folder) -> ArrivalTimeTracker:
    return ArrivalTimeTracker(
        home / "clocks", merged_stream, ["source", "partition_no"]
    )


def enrich_from_snapshot(
    trades: DataFrame,
    home: Folder,
    positions: DataFrame,
    lookup_key: Column | None = None,
) -> StreamJob:
    """Join trades to a static snapshot of ``positions``, written in full before the first batch."""
    home.publish("positions", positions)
    snapshot = home.spark.read.schema(positions.schema).parquet(
        (home / "positions").path
    )
    output = AppendTable(home / "output")

    def enrich(batch: DataFrame, batch_id: int) -> None:
        keys_df = (
            batch if lookup_key is None else batch.select(lookup_key.alias("msg_key"))
        )
        candidate_positions = prefilter_by_keys(snapshot, keys_df, ["msg_key"])
        output.append(
            match_against_table(batch, candidate_positions, lookup_key), batch_id
        )

    return build_foreach_batch_job(trades, home, output, enrich)


def as_delivered(
    merged_stream: DataFrame, home: Folder, lookup_key: Column | None = None
) -> StreamJob:
    """Join each trade to its key's latest position by arrival time, without waiting for updates.

    ``merged_stream`` is the result of ``merged`` on the decoded streams. Arrival time is tracked
    per partition, and positions sort first on ties. Each opportunity identifies its source position
    record in ``position_partition_no``, ``position_seq`` and ``position_ts``.
    """
    lineage_columns = [
        F.col(f"position.origin.{name}").alias(f"position_{name}")
        for name in _ORIGIN_COLUMNS
    ]
    output = AppendTable(home / "output")
    arrival_tracker = partition_clocks(merged_stream, home)

    def to_opportunities_with_lineage(matches: DataFrame) -> DataFrame:
        return to_opportunities(matches, *lineage_columns)

    return _enrich_on_arrival(
        merged_stream,
        home,
        arrival_tracker,
        output,
        to_opportunities_with_lineage,
        lookup_key,
    )


def in_arrival_order(
    merged_stream: DataFrame,
    home: Folder,
    registry: Registry,
    topics: Topics = TOPICS,
    sink: MessageSink | None = None,
) -> StreamJob:
    """Join like ``as_delivered``, but track arrival time per key and emit encoded messages."""

    def encode_opportunities(matches: DataFrame) -> DataFrame:
        return to_messages(
            to_opportunities(matches), registry, OPPORTUNITY, topics.opportunities
        )

    output = sink or file_sink(home / "output")
    return _enrich_on_arrival(
        merged_stream,
        home,
        key_clocks(merged_stream, home),
        output,
        encode_opportunities,
    )


def at_trade_time(
    merged_stream: DataFrame, home: Folder, start: StartPoint, topics: Topics = TOPICS
) -> StreamJob:
    """Route typed trades from ``start`` onward and join each to its position as of trade time.

    ``merged_stream`` is the result of ``merged`` on the typed streams. Lookup times are clamped to
    no earlier than ``start.time``, when the existing changelog was loaded. Position updates must be
    delivered no later than the trades they apply to. ``start`` applies only to the first run; later
    runs resume from the checkpoint.
    """
    start = start.pinned(home)
    history = VersionStore(
        home / "positions", merged_stream, HOLDING_COLUMNS, since=start.time
    )
    output = AppendTable(home / "output", partition_by=["topic"])

    def enrich(new_trades: DataFrame, batch_id: int) -> None:
        lookup_trades = filter_keyed_trades(new_trades).withColumn(
            "seen_at", F.greatest("ts", F.lit(start.time))
        )
        matches = history.look_up(
            lookup_trades, "seen_at", "position", before=batch_id + 1
        )
        opportunities = to_opportunities(
            matches.filter("NOT position.deleted"),
            F.lit(topics.opportunities).alias("topic"),
        )
        records = route_by_side(new_trades, topics).unionByName(
            opportunities, allowMissingColumns=True
        )
        output.append(records, batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        trades, changes = _part(batch)
        history.record(changes, batch_id)
        with_error_policy(home, enrich)(
            require_fields(trades.filter(start.reached()), TRADE), batch_id
        )

    return build_foreach_batch_job(merged_stream, home, output, process_batch)


def _enrich_on_arrival(
    merged_stream: DataFrame,
    home: Folder,
    arrival_tracker: ArrivalTimeTracker,
    output: MessageSink,
    transform: Callable[[DataFrame], DataFrame],
    lookup_key: Column | None = None,
) -> StreamJob:
    """Join as of arrival time. Batch boundaries have no effect if batches are in arrival order."""

    def to_versions(changes: DataFrame) -> DataFrame:
        return changes.withColumns(
            {"origin": F.struct(*_ORIGIN_COLUMNS), "ts": F.col("arrival")}
        )

    schema_template = to_versions(merged_stream.withColumn("arrival", F.col("ts")))
    history = VersionStore(
        home / "positions",
        schema_template,
        [*HOLDING_COLUMNS, "origin"],
        order=["ts", *LOG_ORDER],
    )

    def enrich(timestamped: DataFrame, batch_id: int) -> None:
        trades, changes = _part(timestamped, "arrival")
        lookup_trades = drop_null_keys(trades) if lookup_key is None else trades
        matches = history.look_up(
            lookup_trades,
            "arrival",
            "position",
            batch_id,
            lookup_key,
            newer=to_versions(changes),
        )
        output.append(transform(matches.filter("NOT position.deleted")), batch_id)

    def store_versions(timestamped: DataFrame, batch_id: int) -> None:
        history.record(to_versions(_part(timestamped, "arrival")[1]), batch_id)

    def process_timestamped(timestamped: DataFrame, batch_id: int) -> None:
        # Run this first to materialize the cache; concurrent readers would each compute the batch.
        arrival_tracker.advance(filter_valid(timestamped), batch_id)
        with_error_policy(
            home, fan_out(enrich, store_versions), quarantined="original.*"
        )(timestamped, batch_id)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        # Each pass over a micro-batch rescans its entire source, so invalid messages are included
        # in this pass. Only they need to retain all of their columns.
        validated = mark_rejected(batch, F.col("reason"), batch.columns)
        projected = validated.select(*_LOOKUP_COLUMNS, "reason", "original")
        with_batch_cache(process_timestamped)(
            arrival_tracker.stamp(projected, before=batch_id, counts="reason IS NULL"),
            batch_id,
        )

    return build_foreach_batch_job(merged_stream, home, output, process_batch)


def _part(batch: DataFrame, *extra_columns: str) -> tuple[DataFrame, DataFrame]:
    """Split a batch of the merged stream into trades and position records with non-null keys."""
    trades = batch.filter("source = 'trades'").select(
        *ENVELOPE_COLUMNS, *TRADE.columns, *extra_columns
    )
    changes = drop_null_keys(batch.filter("source = 'positions'"))
    return trades, changes.select(
        *ENVELOPE_COLUMNS, "deleted", *HOLDING_COLUMNS, *extra_columns
    )
