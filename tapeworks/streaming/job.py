"""Shared streaming job infrastructure: home folder, checkpoint, quarantine and query execution."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tapeworks.session import run_concurrently, session_defaults
from tapeworks.sources.folders import WRITE_DEFAULTS, Folder
from tapeworks.sources.outputs import AppendTable, KeyedTable, SnapshotTable
from tapeworks.sources.topics import MessageSink
from tapeworks.streaming.faults import Handler, get_quarantine_table

Output = AppendTable | KeyedTable | SnapshotTable | MessageSink

# State retained for late data outgrows the heap, so use RocksDB unless the user overrides it.
_ROCKSDB_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_DEFAULTS = {**_ROCKSDB_CONFIG, **WRITE_DEFAULTS}

# These are set only on a query's cloned session. On a shared session, changing them between
# planning and execution would break writes in other threads.
_BATCH_DEFAULTS = {
    # A task that writes to a few topics keeps one file open per topic instead of sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # A cached batch is read only two or three times, so compression isn't worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}

# A query copies the session config at startup, so a concurrent start must not revert it meanwhile.
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start.

    Its checkpoint and state are stored in ``home``. When restarted, or rebuilt with the same
    ``home`` by another process, it resumes where it stopped without data loss or duplicates.
    """

    home: Folder
    writer: DataStreamWriter
    output: Output

    @property
    def quarantine(self) -> AppendTable:
        return get_quarantine_table(self.home)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with a trigger such as ``processingTime="5 seconds"``."""
        writer = self.writer.option(
            "checkpointLocation", (self.home / "checkpoint").path
        )
        with _START_LOCK, session_defaults(
            self.home.spark, _get_query_defaults(self.home.spark)
        ):
            return writer.trigger(**trigger).start()

    def drain(self) -> "StreamJob":
        """Process all available input, then stop."""
        query = self.start(availableNow=True)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self


def waiting(stream: DataFrame, max_delay: str | None) -> DataFrame:
    """Apply a ``max_delay`` watermark to bound state by dropping late rows. None disables it."""
    return stream if max_delay is None else stream.withWatermark("ts", max_delay)


def build_append_job(stream: DataFrame, home: Folder) -> StreamJob:
    """Build a job that appends the rows of a stream to its output table."""
    output = AppendTable(home / "output")
    return StreamJob(home, output.sink(stream), output)


def build_upsert_job(
    aggregate: DataFrame, home: Folder, keys: Sequence[str]
) -> StreamJob:
    """Build a job that upserts the updated rows of a streaming aggregate into a keyed table."""
    table = KeyedTable(home / "output").declare(aggregate, keys)
    return build_update_job(aggregate, home, table, table.merge)


def build_update_job(
    aggregate: DataFrame,
    home: Folder,
    output: AppendTable | KeyedTable,
    handler: Handler,
) -> StreamJob:
    """Build a job that writes a streaming aggregate's updated rows exactly once via ``handler``."""

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        if output.has_batch(batch_id):
            # Spark commits the aggregation state only when the rows are consumed.
            changes.write.format("noop").mode("append").save()
        handler(changes, batch_id)

    return StreamJob(
        home,
        aggregate.writeStream.outputMode("update").foreachBatch(process_batch),
        output,
    )


def build_foreach_batch_job(
    stream: DataFrame, home: Folder, output: Output, handler: Handler
) -> StreamJob:
    """Build a job that processes each micro-batch with batch operators.

    A batch may be replayed after a failure, so ``handler`` must be idempotent: it must read state
    as it was before the batch and write under the batch ID.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with session_defaults(batch.sparkSession, _BATCH_DEFAULTS):
            handler(batch, batch_id)

    return StreamJob(home, stream.writeStream.foreachBatch(process_batch), output)


def fan_out(*handlers: Handler) -> Handler:
    """Run handlers concurrently on each batch. They must not read each other's output for it."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch.sparkSession,
            *(partial(handler, batch, batch_id) for handler in handlers)
        )

    return process_batch


def with_batch_cache(handler: Handler) -> Handler:
    """Cache each batch while ``handler`` runs. Worthwhile for decoded messages, not for Parquet."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return process_batch


def with_batch_transform(
    transform: Callable[[DataFrame], DataFrame] | None, handler: Handler
) -> Handler:
    """Apply ``transform`` to each batch before ``handler``, for logic that may change at runtime."""
    return (
        handler
        if transform is None
        else lambda batch, batch_id: handler(transform(batch), batch_id)
    )


def _get_query_defaults(spark: SparkSession) -> dict[str, str]:
    sc = spark.sparkContext
    if not sc.master.startswith("local"):
        return _QUERY_DEFAULTS
    # Stateful stages aren't coalesced, and the default 200 state stores would overload one machine.
    return {
        **_QUERY_DEFAULTS,
        "spark.sql.shuffle.partitions": str(sc.defaultParallelism),
    }
