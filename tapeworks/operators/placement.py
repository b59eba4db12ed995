"""Assign partitions and offsets to records for a new partitioned log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.partitioning import partition_for_key
from tapeworks.model import TIME_ORDER
from tapeworks.operators.joins import lookup_join
from tapeworks.operators.scan import RunningSum, scan
from tapeworks.operators.skew import KeyOrder
from tapeworks.sources.folders import reusable


def assign_partitions_and_offsets(
    records: DataFrame,
    num_partitions: int,
    order: Sequence[str] = TIME_ORDER,
    logs: Sequence[str] = (),
    after: DataFrame | None = None,
) -> DataFrame:
    """Assign each record its ``partition_no`` and ``seq`` in a new log.

    Keys are partitioned as Kafka producers partition them, so producers can keep appending to the
    log. Records with null keys are distributed evenly. Offsets are contiguous from 0 and follow
    time order by default, since offsets from different partitions aren't comparable. Each distinct
    value of the ``logs`` columns is a separate log. The source partition and offset are preserved
    as ``original_partition_no`` and ``original_seq``.

    To append to an existing log, pass the last ``seq`` of each of its partitions as ``after``.
    Each task's output is sorted by the new partition and offset.
    """
    if num_partitions < 1:
        raise ValueError(f"a log has at least one partition, not {num_partitions}")
    keys = records.select("msg_key").distinct()
    targets = reusable(
        keys.withColumn("_target", partition_for_key(F.col("msg_key"), num_partitions))
    )
    null_key_partition = F.pmod(
        F.xxhash64("partition_no", "seq"), F.lit(num_partitions)
    )
    assigned = lookup_join(records, targets, how="left").withColumn(
        "_target", F.coalesce("_target", null_key_partition)
    )
    partition_order = KeyOrder.measure(assigned, [*logs, "_target"], order, evenly=True)
    numbered = scan(
        partition_order.label(assigned), partition_order, _count=RunningSum(F.lit(1))
    )
    last_seq = F.lit(-1)
    if after is not None:
        last_offsets = after.select(
            *logs, F.expr("partition_no AS _target"), F.expr("seq AS _last_seq")
        )
        numbered = lookup_join(numbered, last_offsets, partition_order.keys, "left")
        last_seq = F.coalesce("_last_seq", last_seq)
    # Offsets increase in scan order. Sorting by offset would make each task buffer its rows twice,
    # whereas Spark can skip this sort unless the lookup join has shuffled them.
    sorted_df = numbered.sortWithinPartitions(*partition_order.slice_keys, *order)
    return sorted_df.withColumns(
        {
            "original_partition_no": F.col("partition_no"),
            "original_seq": F.col("seq"),
            "partition_no": F.col("_target"),
            "seq": last_seq + F.col("_count"),
        }
    ).select(*records.columns, "original_partition_no", "original_seq")
