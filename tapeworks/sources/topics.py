"""Message sources and sinks backed by Kafka topics or Parquet message tables.

A message row is ``topic, partition_no, seq, ts, msg_key, msg_value`` with a binary key and value.
The Kafka classes require Spark's Kafka connector on the classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.model import ENVELOPE_COLUMNS, LOG_ORDER
from tapeworks.sources.folders import Folder
from tapeworks.sources.inputs import MESSAGE_SCHEMA, stream_files
from tapeworks.sources.offsets import StartPoint
from tapeworks.sources.outputs import AppendTable

MESSAGE_COLUMNS = ("topic", *ENVELOPE_COLUMNS, "msg_value")


class MessageSource(Protocol):
    def stream(self, home: Folder, from_latest: bool = False) -> DataFrame:
        """Stream from the earliest offsets, or the latest when the job in ``home`` first ran."""


class MessageSink(Protocol):
    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write each message of a micro-batch to the topic in its ``topic`` column."""


@dataclass(frozen=True)
class FileSource:
    """A Parquet message table; ``options`` are file source options, e.g. ``maxBytesPerTrigger``."""

    path: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, home: Folder, from_latest: bool = False) -> DataFrame:
        messages = stream_files(home.spark, self.path, MESSAGE_SCHEMA, **self.options)
        if not from_latest:
            return messages
        start = StartPoint.saved(home) or StartPoint.at_end(
            self.read(home.spark)
        ).pinned(home)
        return messages.filter(start.reached())


@dataclass(frozen=True)
class StreamSource:
    """A source that wraps an existing streaming DataFrame and ignores ``from_latest``."""

    messages: DataFrame

    def stream(self, home: Folder, from_latest: bool = False) -> DataFrame:
        return self.messages


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka topic source. Connector ``options`` contain secrets, so ``repr`` omits them.

    With ``origins``, messages produced by this library have the partition, offset and timestamp of
    their source trade restored from the headers.
    """

    topic: str
    options: Mapping[str, str] = field(repr=False)
    origins: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def stream(self, home: Folder, from_latest: bool = False) -> DataFrame:
        starting_offsets = "latest" if from_latest else "earliest"
        return self._load(
            home.spark.readStream.option("startingOffsets", starting_offsets)
        )

    def _load(self, reader) -> DataFrame:
        overrides = {"subscribe": self.topic, "includeHeaders": self.origins}
        records = (
            reader.format("kafka").options(**self.options).options(**overrides).load()
        )
        return from_kafka(records, self.origins)


@dataclass(frozen=True)
class KafkaSink:
    """A Kafka sink with at-least-once delivery: a retried micro-batch is sent again."""

    options: Mapping[str, str] = field(repr=False)

    def append(self, df: DataFrame, batch_id: int) -> None:
        to_kafka(partition_and_sort_by_key(df)).write.format("kafka").options(
            **self.options
        ).save()


def file_sink(folder: Folder) -> AppendTable:
    """Return a message table sink partitioned by topic, with exactly-once delivery."""
    return AppendTable(folder, partition_by=["topic"])


def from_kafka(records: DataFrame, origins: bool = False) -> DataFrame:
    """Convert Kafka records to message rows.

    With ``origins``, the partition, offset and timestamp come from the headers when present.
    """

    def origin_header_sql(name: str) -> str:
        header = f"try_element_at(filter(headers, header -> header.key = '{name}'), -1)"
        return (
            f"try_cast(string({header}.value) AS BIGINT)" if origins else "bigint(NULL)"
        )

    return records.selectExpr(
        "topic",
        f"coalesce({origin_header_sql('partition_no')}, partition) AS partition_no",
        f"coalesce({origin_header_sql('seq')}, offset) AS seq",
        f"coalesce(timestamp_micros({origin_header_sql('ts')}), timestamp) AS ts",
        "key AS msg_key",
        "value AS msg_value",
    )


def partition_and_sort_by_key(messages: DataFrame) -> DataFrame:
    """Repartition by topic, input partition and key, so one task sends each group in log order.

    Kafka guarantees order only per producer, so a hot key can't be split further; the micro-batch
    size bounds its task. Messages with a null key need no ordering and are distributed evenly.
    """
    null_key_salt = F.when(F.isnull("msg_key"), F.col("seq"))
    partitioned_df = messages.repartition(
        "topic", "partition_no", "msg_key", null_key_salt
    )
    return partitioned_df.sortWithinPartitions(*LOG_ORDER)


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert message rows to Kafka records.

    Kafka assigns a new partition, offset and timestamp, so the originals are preserved as headers.
    """
    headers = ", ".join(
        f"named_struct('key', '{name}', 'value', binary(string({value_sql})))"
        for name, value_sql in [
            ("partition_no",) * 2,
            ("seq",) * 2,
            ("ts", "unix_micros(ts)"),
        ]
    )
    return messages.selectExpr(
        "topic", "msg_key AS key", "msg_value AS value", f"array({headers}) AS headers"
    )
