"""Trade application that reads raw trades and positions and emits buys, sells and opportunities."""

from contextlib import ExitStack
from threading import Event

from pyspark.sql import DataFrame, SparkSession

from tapeworks.model import POSITION, TRADE
from tapeworks.operators.messages import decode_messages
from tapeworks.sources.folders import Folder
from tapeworks.sources.inputs import LiveRegistry
from tapeworks.sources.topics import file_sink
from tapeworks.streaming.publishing import (
    opportunity_branch,
    price_branch,
    publish,
    side_branch,
)
from tapeworks.streaming.settings import Settings
from tapeworks.streaming.tables import position_table

_POLL_SECONDS = 0.5


class TradeApplication:
    """Run two queries: ``positions`` maintains the position table and ``trades`` publishes topics.

    In every run mode, the table first catches up with its entire changelog, so that no trade
    misses a position logged before startup. Each batch is decoded with the schemas registered
    when it runs, so a new producer schema version does not require a restart.
    """

    def __init__(self, spark: SparkSession, settings: Settings):
        self.interval = settings.interval
        home = Folder(spark, settings.home)
        topics = settings.topics
        live_registry = LiveRegistry(Folder(spark, settings.registry))
        registry = live_registry.current()

        def decode_positions(messages: DataFrame) -> DataFrame:
            return decode_messages(messages, live_registry.current(), POSITION)

        def decode_trades(messages: DataFrame) -> DataFrame:
            return decode_messages(messages, live_registry.current(), TRADE)

        changelog = settings.positions.stream(home / "positions")
        self.positions = position_table(
            changelog, home / "positions", settings.strict, decode_positions
        )

        branches = [
            side_branch(registry, topics),
            opportunity_branch(registry, self.positions.output, topics.opportunities),
        ]
        if settings.publish_prices:
            branches.append(price_branch(registry, home / "trades", topics.prices))
        sink = settings.output
        if isinstance(sink, str):
            sink = file_sink(Folder(spark, sink))
        trades = settings.trades.stream(home / "trades", settings.from_latest)
        self.trades = publish(
            trades, home / "trades", branches, sink, settings.strict, decode_trades
        )

    def drain(self) -> "TradeApplication":
        """Process all available input, then stop."""
        self.positions.drain()
        self.trades.drain()
        return self

    def run(self, stop_event: Event) -> None:
        """Run until ``stop_event`` is set. If either query fails, stop the other and raise."""
        self.positions.drain()
        with ExitStack() as stack:
            queries = []
            for job in (self.positions, self.trades):
                queries.append(job.start(processingTime=self.interval))
                stack.callback(queries[-1].stop)
            while all(query.isActive for query in queries) and not stop_event.wait(
                _POLL_SECONDS
            ):
                pass
            for query in queries:
                if error := query.exception():
                    raise error
