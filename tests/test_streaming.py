"""Test streaming jobs across micro-batches, restarts and crashes using synthetic data."""

import time
from itertools import pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tapeworks.jobs import monitoring, prices, topics
from tapeworks.jobs.definitions import all_jobs
from tapeworks.model import OPPORTUNITY, POSITION, TOPICS, TRADE
from tapeworks.operators.messages import decode_messages
from tapeworks.operators.screening import rejected
from tapeworks.session import BATCH_BYTES, session_defaults
from tapeworks.sources.folders import Folder
from tapeworks.sources.inputs import read_table, stream_table
from tapeworks.sources.offsets import StartPoint
from tapeworks.streaming import (
    activity,
    changes,
    delivery,
    enrichment,
    publishing,
    surveillance,
)
from tapeworks.streaming.job import StreamJob
from tapeworks.streaming.lookups import ArrivalTimeTracker, VersionStore
from tapeworks.streaming.replay import STEP_COLUMN, split_by_offset, run_in_log_order
from tests import desk
from tests.comparing import assert_matches_reference
from tests.desk import position, trade

# Jobs whose batches must follow log order.
LOG_ORDERED_JOBS = [
    "position_change_feed",
    "stream_buy_sell_crosses",
    "stream_drop_resends",
    "stream_position_limit_alerts",
    "stream_price_jumps",
]


@pytest.fixture
def data_dir(tmp_path):
    return desk.write(tmp_path / "data")


@pytest.fixture
def feed(spark, data_dir, home):
    """Return a helper that appends rows, rebuilds the job in the same directory and drains it."""

    def append_and_run(build_job, options=None, **tables):
        for name, rows in tables.items():
            desk.add(data_dir, name, rows)
        streams = [stream_table(spark, data_dir, name) for name in tables]
        return build_job(*streams, home, **(options or {})).drain().output.read()

    return append_and_run


@pytest.fixture
def crashes(monkeypatch):
    """Inject a crash after each new micro-batch write and restart the job every time."""
    original_publish = Folder.publish
    original_drain = StreamJob.drain
    crash_paths = []

    def publish_then_crash(folder, name, *args):
        is_new = not (folder / name).exists()
        original_publish(folder, name, *args)
        if is_new:
            crash_paths.append((folder / name).path)
            raise RuntimeError("made-up crash")

    def drain_with_restarts(job):
        while True:
            try:
                return original_drain(job)
            except StreamingQueryException as exc:
                if "RuntimeError: made-up crash" not in str(exc):
                    raise

    monkeypatch.setattr(Folder, "publish", publish_then_crash)
    monkeypatch.setattr(StreamJob, "drain", drain_with_restarts)
    return crash_paths


def test_deduplication_state_survives_crashes(
    spark, awkward_data, home, file_by_file, crashes
):
    job = run_in_log_order(
        delivery.drop_resends, spark, awkward_data, "trades", home.path, steps=2
    )
    assert_matches_reference(job.output.read(), "stream_drop_resends", awkward_data)
    assert len(crashes) > 1


@pytest.mark.parametrize("job", LOG_ORDERED_JOBS)
def test_backlog_above_batch_size_limit_is_split_into_multiple_batches(
    spark, awkward_data, home, as_if_large, side_by_side, job
):
    def assert_runs_in_multiple_batches(job):
        result_df = all_jobs()[job](spark, awkward_data, (home / job).path)
        assert_matches_reference(result_df, job, awkward_data)
        assert len((home / job / "output").numbers("batch")) > 1

    side_by_side(assert_runs_in_multiple_batches)


def test_log_ordered_files_are_read_in_place_in_bounded_batches(spark, data_dir, home):
    for seq, price in enumerate([10.0, 20.0, 10.0]):
        desk.add(data_dir, "trades", [trade(seq, 0, "A", price)])
        time.sleep(0.02)
    with session_defaults(spark, {BATCH_BYTES.key: "1"}):
        jumps_df = monitoring.stream_price_jumps(spark, data_dir, home.path)
    assert sorted(jumps_df.select("seq", "direction").collect()) == [
        (1, "up"),
        (2, "down"),
    ]
    assert (
        len((home / "output").numbers("batch")) >= 3 and not (home / "replay").exists()
    )


def test_directory_is_read_in_place_and_rerun_processes_new_files(
    spark, data_dir, home
):
    for seq in (0, 1):
        desk.add(data_dir, "trades", [trade(seq, 0, "A"), trade(9 + seq, seq, "B")])
        desk.add(data_dir, "trade_messages", [desk.message(trade(seq, 0, "A"))])
        deduplicated_df = monitoring.stream_drop_resends(
            spark, data_dir, (home / "resends").path
        )
        latest_prices_df = topics.publish_prices(
            spark, data_dir, (home / "prices").path
        )
    assert sorted(deduplicated_df.select("seq").collect()) == [(0,), (9,), (10,)]
    assert latest_prices_df.select("seq").collect() == [(1,)]
    assert not any((home / job / "replay").exists() for job in ("resends", "prices"))


@pytest.mark.parametrize("steps_done", [0, 1])
def test_interrupted_replay_resumes_and_is_idempotent(
    spark, sample_data, home, monkeypatch, steps_done
):
    original_drain = StreamJob.drain
    allowed_steps = iter(range(steps_done))
    single_file_data = sample_data("0.001")

    def drain_or_interrupt(job):
        if next(allowed_steps, None) is None:
            raise InterruptedError("made-up outage")
        return original_drain(job)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StreamJob, "drain", drain_or_interrupt)
        topics.resume_from_commits(spark, single_file_data, home.path)
    for _ in range(2):
        routed_df = topics.resume_from_commits(spark, single_file_data, home.path)
        assert_matches_reference(routed_df, "resume_from_commits", single_file_data)


def test_streaming_lookup_supports_custom_lookup_key(spark, home, as_if_large):
    initial_df = desk.make_df(spark, "positions", [position(0, 50, "A", quantity=1)])
    store = VersionStore(home, initial_df, ["position_qty"])
    store.record(initial_df, 0)
    store.record(
        desk.make_df(spark, "positions", [position(1, 70, "A", quantity=2)]), 1
    )
    rows = [
        trade(seq, seconds, None, symbol="A") for seq, seconds in enumerate([60, 70, 0])
    ]
    trades_df = desk.make_df(spark, "trades", rows)
    arrivals_df = ArrivalTimeTracker(home / "clocks", trades_df, ["msg_key"]).stamp(
        trades_df
    )
    result_df = store.look_up(
        arrivals_df, "arrival", "held", before=2, lookup_key=F.col("symbol")
    )
    assert dict(result_df.select("seq", "held.position_qty").collect()) == {
        0: 1,
        1: 2,
        2: 2,
    }


def test_streaming_lookup_reads_each_message_once_including_invalid(
    spark, data_dir, registry, home
):
    # If these synthetic corrupt messages advanced the arrival time, different positions would match.
    corrupted = {"msg_value": b"\x07"}
    trade_messages = [
        desk.message(trade(0, 90, "A"), **corrupted),
        desk.message(trade(1, 20, "A")),
    ] * 2
    trade_messages.append(desk.message(trade(2, 20, None, symbol="A")))
    position_messages = [
        desk.message(position(0, 99, "A"), **corrupted),
        desk.message(position(1, 10, "A", quantity=1)),
        desk.message(position(2, 50, "A", quantity=2)),
        desk.message(position(3, 10, None, symbol="A")),
    ]

    def read_merged_feeds(reader):
        return enrichment.merged(
            decode_messages(reader(spark, data_dir, "trade_messages"), registry, TRADE),
            decode_messages(
                reader(spark, data_dir, "position_messages"), registry, POSITION
            ),
        )

    job = enrichment.in_arrival_order(read_merged_feeds(stream_table), home, registry)
    for new_trades, new_positions in [
        (trade_messages, position_messages),
        ([desk.message(trade(3, 5, "A"))], []),
    ]:
        desk.add(data_dir, "trade_messages", new_trades)
        desk.add(data_dir, "position_messages", new_positions)
        query = job.start(availableNow=True)
        query.awaitTermination()
        rows_read = sum(progress.numInputRows for progress in query.recentProgress)
        assert rows_read == len(new_trades) + len(new_positions)

    result_df = decode_messages(job.output.read(), registry, OPPORTUNITY)
    assert sorted(result_df.select("seq", "position_quantity").collect()) == [
        (1, 1),
        (1, 1),
        (3, 1),
    ]
    quarantined_df = job.quarantine.read()
    rejected_df = rejected(read_merged_feeds(read_table))
    assert quarantined_df.dtypes == rejected_df.dtypes and quarantined_df.count() == 3
    assert (
        quarantined_df.orderBy("source").collect()
        == rejected_df.orderBy("source").collect()
    )


def test_time_ordered_version_store_writes_only_changed_keys(spark, home):
    initial_df = desk.make_df(
        spark, "positions", [position(0, 10, "A"), position(1, 10, "B")]
    )
    updates = [
        position(2, 20, "A", quantity=2),
        *[position(3, 20, "A", quantity=3)] * 2,
    ]
    store = VersionStore(
        home, initial_df, ["position_qty"], order=["ts", "seq", "partition_no"]
    )
    store.record(initial_df, 0)
    store.record(desk.make_df(spark, "positions", [*updates, position(4, 30, None)]), 1)
    assert store.current.changes(1).select("msg_key").collect() == [("A",)]
    current_df = store.current.read().select("msg_key", "version.position_qty")
    assert sorted(current_df.collect()) == [("A", 3), ("B", 1)]


def test_restart_from_checkpoint_processes_only_new_files(spark, data_dir, home):
    for seq in (0, 1):
        desk.add(data_dir, "trades", [trade(seq, 0, "A")])
        prices.trade_price_feed(spark, data_dir, home.path)
    output_df = prices.trade_price_feed(spark, data_dir, home.path)
    assert sorted(output_df.select("seq").collect()) == [(0,), (1,)]


def test_routed_and_quarantined_counts_sum_to_input_count(
    spark, awkward_data, registry, home
):
    trades_df = decode_messages(
        stream_table(spark, awkward_data, "trade_messages"), registry, TRADE
    )
    job = publishing.router(trades_df, home, registry).drain()
    routed_count = job.output.read().count()
    quarantined_count = job.quarantine.read().count()
    assert routed_count > 0 and quarantined_count > 0
    assert (
        routed_count + quarantined_count
        == read_table(spark, awkward_data, "trade_messages").count()
    )


def test_late_trade_merges_two_bursts(feed):
    bursts_df = feed(activity.bursts, trades=[trade(0, 100, "A"), trade(1, 700, "A")])
    assert bursts_df.select("trades").collect() == [(1,), (1,)]
    assert feed(activity.bursts, trades=[trade(2, 400, "A")]).select(
        "trades"
    ).collect() == [(3,)]
    assert feed(activity.bursts, trades=[trade(3, 0, "A")]).select(
        "trades"
    ).collect() == [(4,)]
    assert feed(activity.bursts, trades=[trade(4, 1000, "A")]).select(
        "trades"
    ).collect() == [(5,)]


def test_late_booking_retracts_unbooked_trade_alert(feed):
    def run_and_get_alerts(trades, positions):
        open_alerts_df = feed(
            surveillance.unbooked_trades, trades=trades, positions=positions
        )
        return sorted(row.seq for row in open_alerts_df.collect())

    assert run_and_get_alerts(
        [trade(0, 99, "A"), trade(1, 100, "A")], [position(0, 98, "A")]
    ) == [0, 1]
    assert run_and_get_alerts([], [position(1, 3700, "A")]) == [0]
    assert run_and_get_alerts([trade(2, 98, "A"), trade(3, 3701, "A")], []) == [0, 3]


def test_late_trade_matches_position_asof_trade_time_clamped_to_start(
    feed, as_if_large
):
    def build_enrichment_job(trades_df, changelog_df, job_dir, start):
        return enrichment.at_trade_time(
            enrichment.merged(trades_df, changelog_df), job_dir, start
        )

    def run_and_get_matches(start_seconds, trades, positions):
        options = {"start": StartPoint({0: 1}, desk.at(start_seconds))}
        output_df = feed(
            build_enrichment_job, options, trades=trades, positions=positions
        )
        opportunities_df = output_df.filter(output_df.topic == TOPICS.opportunities)
        return dict(opportunities_df.select("seq", "position_quantity").collect())

    event_times = [0, 10, 20, 30, 4000, 25, 9000]
    history = [
        position(seq, seconds, "A", quantity=seq)
        for seq, seconds in enumerate(event_times)
    ]
    assert run_and_get_matches(15, [], history[:5]) == {}
    assert run_and_get_matches(15, [], history[5:]) == {}
    late_trades = [
        trade(seq, seconds, "A") for seq, seconds in enumerate([20, 5, 26, 3700, 8000])
    ]
    assert run_and_get_matches(9999, late_trades, []) == {1: 1, 2: 2, 3: 3, 4: 5}


def test_salted_stream_join_emits_each_cross_once(
    spark, awkward_data, file_by_file, home
):
    job = surveillance.crosses(
        stream_table(spark, awkward_data, "trades"), home, lanes=3
    )
    assert_matches_reference(
        job.drain().output.read(), "stream_buy_sell_crosses", awkward_data
    )


def test_large_log_is_split_into_extra_replay_steps(spark, sample_data, file_by_file):
    steps_df = split_by_offset(
        read_table(spark, sample_data("0.001"), "trades"), steps=2
    )
    offset_ranges = sorted(
        steps_df.groupBy(STEP_COLUMN).agg(F.min("seq"), F.max("seq")).collect()
    )
    assert len(offset_ranges) > 2
    assert all(earlier[2] < later[1] for earlier, later in pairwise(offset_ranges))


def test_state_survives_restarts_and_compaction(feed, as_if_large):
    for seq, price in enumerate([10.0, 10.5, 12.0, 12.0, 11.0]):
        alerts_df = feed(changes.price_jumps, trades=[trade(seq, -seq, "A", price)])
    assert sorted(alerts_df.select("seq", "direction").collect()) == [
        (2, "up"),
        (4, "down"),
    ]


@pytest.mark.parametrize(
    "build",
    [
        activity.price_bars,
        activity.side_imbalance,
        delivery.drop_resends,
        surveillance.crosses,
    ],
)
def test_watermark_evicts_expired_state(spark, feed, home, build):
    for day in range(3):
        feed(build, {"max_delay": "1 hour"}, trades=[trade(day, day * 86_400, "A")])
    reader = spark.read.format("statestore")
    if build is surveillance.crosses:
        reader = reader.option("joinSide", "left")
    state_rows = reader.load((home / "checkpoint").path).toJSON().collect()
    assert state_rows and not any("2025-03-02" in row for row in state_rows)


def test_unaligned_feeds_match_reference_in_single_batch(spark, awkward_data):
    result_df = topics.opportunities_in_arrival_order(spark, awkward_data, steps=1)
    assert_matches_reference(result_df, "opportunities_in_arrival_order", awkward_data)


def test_detects_hot_keys_when_cardinality_exceeds_sketch_capacity(
    spark, data_dir, file_by_file
):
    key_counts = {"third": 40_000, "half a percent": 600, "": 700, "just too few": 479}
    keys = [key for key, count in key_counts.items() for _ in range(count)]
    keys += [f"rare {i}" for i in range(120_000 - len(keys))]
    for file_index in range(2):
        desk.add(data_dir, "trades", [trade(0, 0, key) for key in keys[file_index::2]])
    hot_keys = monitoring.approx_hot_keys(spark, data_dir).collect()
    assert {row.total_records for row in hot_keys} == {120_000}
    assert {row.msg_key for row in hot_keys} == key_counts.keys() - {"just too few"}
    assert all(
        abs(row.est_records - key_counts[row.msg_key]) <= 120 for row in hot_keys
    )
