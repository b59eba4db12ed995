"""Test output tables under reruns, retries and failures."""

import time
from contextlib import ExitStack
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from tapeworks.jobs.positions import end_of_day_positions
from tapeworks.jobs.topics import backfill_output_topics
from tapeworks.model import TOPICS
from tapeworks.session import collect_bounded, run_concurrently, session_defaults
from tapeworks.sources.folders import materialize, new_folder, reusable, scratch_folder
from tapeworks.sources.outputs import (
    AppendTable,
    KeyedTable,
    ScreenedTable,
    SnapshotTable,
)
from tests import desk


def changes(spark, *rows):
    return spark.createDataFrame(rows, "key string, seq int, deleted boolean")


def test_append_is_idempotent_per_batch_id(spark, home):
    table = AppendTable(home)
    for batch_id in (0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id)
    assert sorted(AppendTable(home).read().collect()) == [(0,), (1,)]
    assert table.read(range(1)).collect() == [(0,)]
    assert table.read(range(0)).collect() == []


def test_read_by_batch_range_handles_batches_without_data_files(spark, home):
    table = AppendTable(home, partition_by=["deleted"])
    table.append(changes(spark), 0)
    assert table.read(range(1)).collect() == []
    table.append(changes(spark, ("a", 1, True)), 1)
    assert table.read(range(1, 2)).collect() == [("a", 1, True)]


def test_failed_append_commits_nothing_and_can_be_retried(spark, home):
    table = AppendTable(home)
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        table.append(
            spark.range(8).filter("id < 7 OR raise_error('made-up failure')"), 0
        )
    assert table.read().count() == 0
    table.append(spark.range(8), 0)
    assert spark.read.parquet(home.path).count() == 8


def test_replaced_snapshot_is_retained_but_hidden_from_default_reads(spark, home):
    SnapshotTable(home).replace(spark.range(1))
    SnapshotTable(home).replace(spark.sql("SELECT 'other' AS shape"))
    assert SnapshotTable(home).read().collect() == [("other",)]
    assert spark.read.parquet(home.path).select("shape").collect() == [("other",)]
    assert SnapshotTable(home).read(retired=1).collect() == [(0,)]


def test_failed_replace_preserves_previous_snapshot_and_unmanaged_directories(
    spark, home
):
    unmanaged_dir = (home / "version=0").create()
    SnapshotTable(home).replace(spark.range(3))
    with pytest.raises(SparkRuntimeException, match="made-up failure"):
        SnapshotTable(home).replace(
            spark.range(8).filter("raise_error('made-up failure') IS NULL")
        )
    assert spark.read.parquet(home.path).count() == 3 and unmanaged_dir.exists()


def test_tombstone_suppresses_older_records_after_compaction(spark, home, as_if_large):
    table = KeyedTable(home).declare(changes(spark), ["key"], ["seq"])
    assert table.read().collect() == []
    batches = [
        ("a", 5, False),
        ("a", 9, True),
        ("b", 1, False),
        ("a", 7, False),
        ("a", 10, False),
    ]
    for batch_id, row in enumerate(batches):
        table.merge(changes(spark, row), batch_id)
    assert home.numbers("full") == [2, 4]
    assert table.read(before=1).collect() == [("a", 5)]
    assert table.read(before=4).collect() == [("b", 1)]
    assert sorted(KeyedTable(home).read().collect()) == [("a", 10), ("b", 1)]


def test_merge_is_idempotent(spark, home):
    table = KeyedTable(home).declare(changes(spark), ["key"], ["seq"])
    table.merge(changes(spark, ("a", 1, False), ("b", 2, False)), 0)
    for batch_id in (1, 1, 2):
        table.merge(changes(spark, ("a", 3, True), ("b", 4, False)), batch_id)
        assert table.read().collect() == [("b", 4)]


def test_merge_prefers_latest_batch_without_ordering_columns(spark, home, as_if_large):
    table = KeyedTable(home).declare(changes(spark), ["key"])
    batches = [("a", 9, False), ("b", 9, False), ("b", 0, True), ("a", 1, False)]
    for batch_id, row in enumerate(batches):
        table.merge(changes(spark, row), batch_id)
    assert table.read().collect() == [("a", 1)]


def test_backfill_is_idempotent_and_partitioned_by_topic(spark, tmp_path, home):
    trades = [desk.trade(0, 5, "A"), desk.trade(1, 6, "A", side=None)]
    data_dir = desk.write(tmp_path, trades=trades, positions=[desk.position(0, 0, "A")])
    first, second = (
        backfill_output_topics(spark, data_dir, home.path).collect() for _ in range(2)
    )
    assert sorted(first) == sorted(second) and [row.records for row in second] == [
        1,
        1,
        1,
    ]
    assert spark.read.parquet(home.path).count() == 4

    output = ScreenedTable(home)
    topic_dir = (
        output.table.current() / "outcome=accepted" / f"topic={TOPICS.opportunities}"
    )
    assert spark.read.parquet(topic_dir.path).first().position_quantity == 1
    assert output.quarantined().select("seq", "reason").collect() == [
        (1, "missing:buy_sell")
    ]


def test_rerun_overwrites_daily_snapshots(spark, tmp_path, home):
    data_dir = desk.write(tmp_path, positions=[desk.position(0, 0, "A", quantity=1)])
    end_of_day_positions(spark, data_dir, home.path)
    desk.add(data_dir, "positions", [desk.position(1, 1, "A", quantity=2)])
    end_of_day_positions(spark, data_dir, home.path)
    day_df = spark.read.parquet((SnapshotTable(home).current() / "day=2025-03-03").path)
    assert day_df.select("position_qty", "updates").collect() == [(2, 2)]
    assert spark.read.parquet(home.path).count() == 1


def test_temporary_files_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in path for path in materialize(spark.range(3)).inputFiles()
    )
    with scratch_folder(spark) as scratch_dir:
        assert scratch_dir.exists() and Path(scratch_dir.path).parent == Path(
            checkpoint_dir
        )
    assert not scratch_dir.exists()


def test_cluster_without_checkpoint_dir_raises():
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    stub_session = SimpleNamespace(conf={}, sparkContext=stub_context)
    stub_df = SimpleNamespace(sparkSession=stub_session)
    for operation in (partial(new_folder, stub_session), partial(reusable, stub_df)):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            operation()


def test_session_defaults_persist_until_last_overlapping_context_exits(spark):
    with ExitStack() as stack:
        with session_defaults(spark, {"made.up": "yes"}):
            stack.enter_context(session_defaults(spark, {"made.up": "yes"}))
        assert spark.conf.get("made.up") == "yes"
    assert spark.conf.get("made.up", None) is None


def test_session_defaults_respect_user_config_and_are_unset_on_exit(spark):
    with session_defaults(
        spark, {"spark.sql.shuffle.partitions": "3", "made.up": "yes"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("made.up") == "yes"
    assert spark.conf.get("made.up", None) is None


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_concurrent_actions_inherit_job_group_and_finish_before_error_propagates(spark):
    sc, job_group_ids = spark.sparkContext, []

    def record_job_group_after_delay():
        time.sleep(0.2)
        job_group_ids.append(sc.getLocalProperty("spark.jobGroup.id"))

    sc.setLocalProperty("spark.jobGroup.id", "shared")
    try:
        with pytest.raises(ZeroDivisionError):
            run_concurrently(spark, lambda: 1 / 0, record_job_group_after_delay)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert job_group_ids == ["shared"]
