"""Publish topics as partitioned logs whose offsets preserve per-key ordering."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from tapeworks.model import LOG_ORDER
from tapeworks.operators.placement import assign_partitions_and_offsets
from tapeworks.sources.folders import Folder
from tapeworks.sources.outputs import AppendTable, KeyedTable

_TOPIC_PARTITION_COLUMNS = ["topic", "partition_no"]


@dataclass(frozen=True)
class PartitionedLogSink:
    """A message sink that splits each topic into a fixed number of ``partitions``, like Kafka.

    Each message is assigned a ``partition_no`` by key and the next ``seq`` in that partition. Its
    source partition and offset are kept as ``original_partition_no`` and ``original_seq``. If
    batches preserve each input partition's order, so do the new offsets. Delivery is exactly once.
    """

    folder: Folder
    partitions: int

    def append(self, messages: DataFrame, batch_id: int) -> None:
        # The messages aren't cached: only the last pass over them needs their encoded values.
        offset_table = KeyedTable(self.folder / "_ends").declare(
            messages.select(*_TOPIC_PARTITION_COLUMNS, "seq"),
            _TOPIC_PARTITION_COLUMNS,
            ["seq"],
        )
        last_offsets = offset_table.read(before=batch_id)
        partitioned = assign_partitions_and_offsets(
            messages,
            self.partitions,
            order=LOG_ORDER,
            logs=["topic"],
            after=last_offsets,
        )
        self._messages.append(partitioned, batch_id)
        offset_table.merge(self.read(range(batch_id, batch_id + 1)), batch_id)

    def read(self, batches: range | None = None) -> DataFrame:
        return self._messages.read(batches)

    @property
    def _messages(self) -> AppendTable:
        return AppendTable(self.folder, partition_by=["topic"])
