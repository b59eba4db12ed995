"""Co-locate items that share a join key without enumerating their pairs.

Both similarity joins assign keys to each item so that similar items share at least one. A self-join
on those keys would emit every pair in a large group of near-duplicates many times. Instead, each
item is a member of one home *cell* of bounded size, usually with the items it shares keys with, and
is replicated as a *visitor* to other cells that contain one of its keys. A task holds one cell in
memory at a time and streams its visitors for comparison.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.llm.tables import Store

CELL_COLUMNS = ["leader", "part"]


class CellAssignments(NamedTuple):
    """Cell assignments for items that share a key with another item.

    ``homes`` has each item's ``id``, ``weight`` and cell, and the number of ``parts`` its leader's
    group was split into. ``postings`` has a row for each shared ``key`` and ``id``, with its cell.
    """

    homes: DataFrame
    postings: DataFrame


def assign_cells(postings: DataFrame, capacity: int, store: Store) -> CellAssignments:
    """Assign home cells to the items in a materialized ``(key, id, weight)`` table.

    Items are grouped by leader: the minimum id they share a key with. A group whose total weight
    exceeds ``capacity`` is hash-partitioned into several parts.
    """
    key_stats = postings.groupBy("key").agg(
        F.min("id").alias("first"), F.count("*").alias("size")
    )
    shared = store(
        postings.join(store(key_stats.filter("size > 1").drop("size")), "key")
    )

    with_leaders = store(
        shared.groupBy("id", "weight").agg(F.min("first").alias("leader"))
    )
    num_parts = F.ceil(F.sum(F.least("weight", F.lit(capacity))) / capacity).alias(
        "parts"
    )
    oversized_groups = store(
        with_leaders.groupBy("leader").agg(num_parts).filter("parts > 1")
    )
    with_part_counts = with_leaders.join(oversized_groups, "leader", "left").fillna(
        {"parts": 1}
    )
    homes = store(
        with_part_counts.withColumn("part", F.pmod(F.xxhash64("id"), "parts"))
    )
    return CellAssignments(
        homes, shared.select("key", "id").join(homes.select("id", *CELL_COLUMNS), "id")
    )


def partition_by_cell(
    items: DataFrame, members: DataFrame, visitors: DataFrame
) -> DataFrame:
    """Partition ``items`` by cell as ``(leader, part, is_visitor, id, ...)``, members first.

    ``members`` and ``visitors`` map each ``id`` to its target cells.
    """
    assignments = members.select(
        *CELL_COLUMNS, F.lit(False).alias("is_visitor"), "id"
    ).union(visitors.select(*CELL_COLUMNS, F.lit(True), "id"))
    value_columns = [name for name in items.columns if name != "id"]
    routed = assignments.join(items, "id").select(*assignments.columns, *value_columns)
    # Cells are compute-heavy for their size, so Spark must not coalesce these partitions.
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return routed.repartition(num_partitions, *CELL_COLUMNS).sortWithinPartitions(
        *assignments.columns
    )
