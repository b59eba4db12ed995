"""Publish one stream of decoded trades to any number of output topics.

A *branch* converts a micro-batch of trades into messages and keeps any cached inputs until they
are sent. All branches of a job share one read of the batch and one write, so with a file sink the
topics are always consistent with each other.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.avro_schema import Registry
from tapeworks.model import (
    LOG_ORDER,
    OPPORTUNITY,
    PRICE,
    TOPICS,
    TRADE,
    RecordType,
    Topics,
)
from tapeworks.operators.changelog import drop_null_keys
from tapeworks.operators.messages import encode_messages
from tapeworks.operators.screening import require_fields
from tapeworks.plans.opportunities import HOLDING_COLUMNS, match_against_table
from tapeworks.plans.trades import to_price_records, route_by_side
from tapeworks.sources.folders import Folder
from tapeworks.sources.offsets import StartPoint
from tapeworks.sources.outputs import AppendTable, KeyedTable
from tapeworks.sources.topics import MESSAGE_COLUMNS, MessageSink, file_sink
from tapeworks.streaming.faults import with_error_policy
from tapeworks.streaming.job import (
    StreamJob,
    build_foreach_batch_job,
    with_batch_cache,
    with_batch_transform,
)
from tapeworks.streaming.tables import advance, declare_position_table

Branch = Callable[[DataFrame, int], AbstractContextManager[DataFrame]]

PRICE_TABLE = "latest_prices"


def to_messages(
    records: DataFrame,
    registry: Registry,
    record_type: RecordType,
    topic: str | Column | None = None,
) -> DataFrame:
    """Encode typed records for a fixed or computed ``topic``, defaulting to their topic column."""
    routed = records if topic is None else records.withColumn("topic", F.lit(topic))
    return encode_messages(routed, registry, record_type).select(*MESSAGE_COLUMNS)


def side_branch(registry: Registry, topics: Topics = TOPICS) -> Branch:
    """Build a branch that routes each trade, unchanged, to the buy or sell topic."""
    return lambda trades, _: nullcontext(
        to_messages(route_by_side(trades, topics), registry, TRADE)
    )


def opportunity_branch(registry: Registry, positions: KeyedTable, topic: str) -> Branch:
    """Build a branch that emits an opportunity per trade matching ``positions`` at batch time."""

    @contextmanager
    def build_opportunity_messages(trades: DataFrame, _: int) -> Iterator[DataFrame]:
        # Cache the positions because the lookup checks the table's size before joining it.
        cached_positions = (
            positions.read_for(trades).select("msg_key", *HOLDING_COLUMNS).persist()
        )
        try:
            yield to_messages(
                match_against_table(trades, cached_positions),
                registry,
                OPPORTUNITY,
                topic,
            )
        finally:
            cached_positions.unpersist()

    return build_opportunity_messages


def price_branch(registry: Registry, home: Folder, topic: str) -> Branch:
    """Build a branch that emits changes to the latest-price table in ``home / PRICE_TABLE``."""

    @contextmanager
    def build_price_messages(trades: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        prices = to_price_records(trades)
        table = KeyedTable(home / PRICE_TABLE).declare(prices, ["msg_key"], LOG_ORDER)
        yield to_messages(advance(table, prices, batch_id), registry, PRICE, topic)

    return build_price_messages


def publish(
    trades: DataFrame,
    home: Folder,
    branches: Sequence[Branch],
    sink: MessageSink | None = None,
    strict: bool = False,
    decode: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamJob:
    """Send the messages of all ``branches`` to ``sink``, by default a message table in ``home``.

    If given, ``decode`` is applied to each batch; otherwise ``trades`` must already be decoded.
    """
    output = sink or file_sink(home / "output")

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            messages = [
                stack.enter_context(branch(batch, batch_id)) for branch in branches
            ]
            output.append(reduce(DataFrame.unionByName, messages), batch_id)

    return build_foreach_batch_job(
        trades,
        home,
        output,
        with_batch_transform(
            decode, with_batch_cache(with_error_policy(home, publish_batch, strict))
        ),
    )


def router(
    trades: DataFrame, home: Folder, registry: Registry, topics: Topics = TOPICS
) -> StreamJob:
    """Publish only the buy and sell topics."""
    return publish(trades, home, [side_branch(registry, topics)])


def publish_from_snapshot(
    trades: DataFrame,
    home: Folder,
    registry: Registry,
    changelog: DataFrame,
    sink: MessageSink,
) -> StreamJob:
    """Publish buys, sells and opportunities for typed trades, using a preloaded position changelog.

    Opportunity fields are not nullable, so a position's missing price defaults to NaN and its
    missing quantity to 0.
    """
    positions = declare_position_table(home / "positions", changelog)
    fill_values = {"last_trade_price": math.nan, "position_qty": 0}
    positions.merge_next(drop_null_keys(changelog).fillna(fill_values))
    opportunities = opportunity_branch(registry, positions, TOPICS.opportunities)
    branches = [side_branch(registry), opportunities]
    return publish(require_fields(trades, TRADE), home, branches, sink)


def pricer(
    trades: DataFrame, home: Folder, registry: Registry, topics: Topics = TOPICS
) -> StreamJob:
    """Publish only the prices topic."""
    return publish(trades, home, [price_branch(registry, home, topics.prices)])


def typed_router(
    trades: DataFrame, home: Folder, start: StartPoint, topics: Topics = TOPICS
) -> StreamJob:
    """Route typed trades from ``start`` on the first run; later runs resume from the checkpoint."""
    trades_from_start = trades.filter(start.pinned(home).reached())
    output = AppendTable(home / "output", partition_by=["topic"])

    def publish_batch(batch: DataFrame, batch_id: int) -> None:
        output.append(route_by_side(batch, topics), batch_id)

    return build_foreach_batch_job(
        require_fields(trades_from_start, TRADE),
        home,
        output,
        with_error_policy(home, publish_batch),
    )
