"""Delivery guarantees: deduplicate resent messages and stop at the first invalid message."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.operators.joins import prefilter_by_keys
from tapeworks.operators.screening import filter_valid
from tapeworks.sources.folders import Folder
from tapeworks.sources.outputs import AppendTable, collect_days
from tapeworks.streaming.faults import with_error_policy, get_quarantine_table
from tapeworks.streaming.job import (
    StreamJob,
    build_foreach_batch_job,
    with_batch_cache,
    build_update_job,
    waiting,
)


def drop_resends(
    records: DataFrame, home: Folder, max_delay: str | None = None
) -> StreamJob:
    """Deduplicate rows that differ only in ``seq``, however far apart, keeping the first.

    Batches must arrive in log order. This uses an aggregation because ``dropDuplicates`` would keep
    an arbitrary copy within a batch and shuffle all copies to one task. A later duplicate re-emits
    its group, but the group then spans two batch timestamps and is filtered out.
    """
    output = AppendTable(home / "output")
    first_occurrences = (
        waiting(records, max_delay)
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*_get_dedup_columns(records))
        .agg(
            F.min("seq").alias("seq"),
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
        )
    )

    def write_new_records(groups: DataFrame, batch_id: int) -> None:
        output.append(groups.filter("is_new").select(*records.columns), batch_id)

    return build_update_job(first_occurrences, home, output, write_new_records)


def drop_resends_over_history(records: DataFrame, home: Folder) -> StreamJob:
    """Deduplicate like ``drop_resends``, for cases where state must never expire by watermark.

    A state store would hold a second copy of the entire log, so batches are checked against the
    output table instead. A duplicate has the same timestamp as its original, so each batch reads
    only the date partitions it covers.
    """
    output = AppendTable(home / "output", dated_by="ts").declare(records)

    def write_new_records(batch: DataFrame, batch_id: int) -> None:
        history = output.read(range(batch_id), collect_days(batch))
        candidates = prefilter_by_keys(history, batch, ["partition_no", "ts"])
        groups = (
            batch.withColumn("fresh", F.lit(True))
            .unionByName(candidates.withColumn("fresh", F.lit(False)))
            .groupBy(*_get_dedup_columns(records))
            .agg(F.min("seq").alias("seq"), F.bool_and("fresh").alias("is_new"))
        )
        output.append(groups.filter("is_new").select(*records.columns), batch_id)

    return build_foreach_batch_job(records, home, output, write_new_records)


def build_reader_job(
    decoded: DataFrame, home: Folder, strict: bool = True
) -> StreamJob:
    """Write valid messages; if ``strict``, stop at the first invalid one. See ``with_error_policy``."""
    output = AppendTable(home / "output").declare(filter_valid(decoded))
    get_quarantine_table(home).declare(decoded)
    return build_foreach_batch_job(
        decoded,
        home,
        output,
        with_batch_cache(with_error_policy(home, output.append, strict)),
    )


def _get_dedup_columns(records: DataFrame) -> list[str]:
    """Return the deduplication key: every column except ``seq``."""
    return [name for name in records.columns if name != "seq"]
