"""Run the trade application as a scheduled job and record each run's output totals in a ledger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.avro_schema import Registry
from tapeworks.model import OPPORTUNITY, TOPICS, Topics
from tapeworks.operators.messages import decode_messages
from tapeworks.sources.outputs import AppendTable
from tapeworks.streaming.application import TradeApplication


class ScheduledRuns:
    """Scheduled runner for an application that writes to files and quarantines bad messages.

    Each ``ledger`` entry is aggregated from the output files and stored under the run's last batch ID.
    An interrupted run is therefore completed by the next, and a run with no new trades adds no entry.
    """

    def __init__(
        self, application: TradeApplication, registry: Registry, topics: Topics = TOPICS
    ):
        self.application = application
        self.registry = registry
        self.topics = topics
        self.ledger = AppendTable(application.trades.home / "ledger")

    def drain(self) -> "ScheduledRuns":
        """Run once: apply new positions, process new trades and append the totals to the ledger."""
        job = self.application.drain().trades
        ledger_batch_ids = self.ledger.folder.numbers("batch")
        output_batch_ids = job.output.folder.numbers("batch")
        new_batch_ids = range(
            max(ledger_batch_ids, default=-1) + 1, max(output_batch_ids, default=-1) + 1
        )
        if new_batch_ids:
            totals = self._totals(
                job.output.read(new_batch_ids), job.quarantine.read(new_batch_ids)
            )
            entry = totals.select(F.lit(len(ledger_batch_ids) + 1).alias("run_no"), "*")
            self.ledger.append(entry, new_batch_ids[-1])
        return self

    def _totals(self, published: DataFrame, quarantined: DataFrame) -> DataFrame:
        topic = F.col("topic")
        is_opportunity = topic == self.topics.opportunities
        offset_columns = ["partition_no", "seq"]
        opportunities = decode_messages(
            published.filter(is_opportunity), self.registry, OPPORTUNITY
        )
        processed = (
            opportunities.select(*offset_columns, "topic", "position_quantity")
            .union(
                published.filter(~is_opportunity).select(
                    *offset_columns, "topic", F.lit(0)
                )
            )
            .union(quarantined.select(*offset_columns, F.lit(None), F.lit(0)))
        )
        return processed.groupBy("partition_no").agg(
            (F.max("seq") + 1).alias("next_seq"),
            F.count_if(topic.isNull()).alias("quarantined"),
            F.count_if(topic == self.topics.buys).alias("buys"),
            F.count_if(topic == self.topics.sells).alias("sells"),
            F.count_if(is_opportunity).alias("opportunities"),
            F.sum("position_quantity").alias("position_units"),
        )
