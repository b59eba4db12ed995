"""Tests for incremental job runs after appends to the input logs. All rows are synthetic."""

import pyarrow.parquet as pq
import pytest

from tapeworks.jobs import messages, monitoring, topics
from tapeworks.jobs.definitions import all_jobs
from tapeworks.sources.backlog import Backlog
from tests import desk
from tests.comparing import assert_matches_reference
from tests.desk import message, position, trade

LOGS = ("trades", "positions", "trade_messages", "position_messages")
DAY = 86_400


def make_incremental_rows():
    """Build rows with offsets past the edge-case data in every partition, including late trades."""
    tables = desk.generate_edge_case_tables(seed=2, size=300)
    for name in LOGS:
        for row in {id(row): row for row in tables[name]}.values():
            is_late = name.startswith("trade") and row["seq"] % 5 == 1
            row["seq"] += 10_000
            row["ts"] += desk.at(0 if is_late else 30 * DAY) - desk.START
    return {name: tables[name] for name in LOGS}


def test_resumed_router_processes_new_trades_and_ignores_new_commits(
    spark, tmp_path, home
):
    commit = {"commit_id": 1, "app_name": "router", "partition_no": 0, "next_seq": 1}
    trades = [trade(0, 0, "A"), trade(1, 0, "A")]
    data_dir = desk.write(tmp_path, trades=trades, offset_commits=[commit])
    topics.resume_from_commits(spark, data_dir, home.path)
    desk.add(data_dir, "trades", [trade(2, 0, "A")])
    desk.add(data_dir, "offset_commits", [{**commit, "commit_id": 2, "next_seq": 9}])
    for _ in range(2):
        routed_df = topics.resume_from_commits(spark, data_dir, home.path)
        assert sorted(routed_df.select("seq").collect()) == [(1,), (2,)]


def test_blocked_consumer_reports_new_errors_in_other_partitions(spark, tmp_path, home):
    initial_messages = [
        message(trade(0, 0, "A"), msg_value=None),
        message(trade(0, 0, "B", partition_no=1)),
    ]
    data_dir = desk.write(tmp_path, trade_messages=initial_messages)
    topics.stop_at_bad_message(spark, data_dir, home.path)
    desk.add(
        data_dir,
        "trade_messages",
        [message(trade(1, 0, "B", partition_no=1), msg_value=b"")],
    )
    report_df = topics.stop_at_bad_message(spark, data_dir, home.path)
    assert sorted(report_df.collect()) == [
        (0, 0, "null_value", 0, 1),
        (1, 1, "bad_header", 1, 1),
    ]


def test_catch_up_writes_one_ledger_entry_per_non_empty_run(spark, tmp_path, home):
    data_dir = desk.write(tmp_path, trade_messages=[message(trade(0, 0, "A"))])
    topics.scheduled_catch_up_runs(spark, data_dir, home.path)
    desk.add(data_dir, "position_messages", [message(position(0, 9, "A", quantity=7))])
    desk.add(data_dir, "trade_messages", [message(trade(4, 1, "A", side="S"))])
    for _ in range(2):
        ledger_df = topics.scheduled_catch_up_runs(spark, data_dir, home.path)
        assert sorted(ledger_df.collect()) == [
            (1, 0, 1, 0, 1, 0, 0, 0),
            (4, 0, 5, 0, 0, 1, 1, 7),
        ]


def test_pending_message_is_replayed_once_after_schema_is_registered(
    spark, tmp_path, home
):
    pending = message(
        trade(0, 0, "A"), msg_value=desk.header(99) + desk.body(1, trade(0, 0, "A"))
    )
    data_dir = desk.write(
        tmp_path, trade_messages=[pending, pending, message(trade(1, 0, "B"))]
    )

    def load_outcomes():
        loaded_df = messages.load_typed_logs(spark, data_dir, home.path)
        return sorted(loaded_df.select("seq", "outcome", "symbol").collect())

    assert load_outcomes() == [(0, "waiting", None), (1, "direct", "B")]
    for _ in range(2):
        writer_schema = {
            "schema_id": 99,
            "schema_json": desk.schema_json(*desk.WRITER_SCHEMAS[1]),
        }
        desk.add(data_dir, "writer_schemas", [writer_schema])
        assert load_outcomes() == [(0, "replayed", "A"), (1, "direct", "B")]


def test_file_overwritten_with_more_rows_resumes_from_saved_offsets(
    spark, tmp_path, home
):
    rows = [
        trade(seq, 0, "A", price) for seq, price in enumerate([10.0, 20.0, 10.0, 10.0])
    ]
    for count in (2, 4, 4):
        pq.write_table(desk.table("trades", rows[:count]), tmp_path / "trades.parquet")
        jumps_df = monitoring.stream_price_jumps(spark, str(tmp_path), home.path)
    assert sorted(jumps_df.select("seq", "direction").collect()) == [
        (1, "up"),
        (2, "down"),
    ]


def test_backlog_reads_new_files_regardless_of_offsets_or_spaces_in_path(
    spark, tmp_path
):
    data_dir = desk.write(tmp_path / "with space", trades=[trade(5, 0, "A")])
    bookmark = Backlog(spark, data_dir, "trades").bookmark()
    assert Backlog(spark, data_dir, "trades", bookmark).rows.collect() == []
    desk.add(data_dir, "trades", [trade(3, 0, "A")])
    backlog = Backlog(spark, data_dir, "trades", bookmark)
    assert (
        backlog.rows.select("seq").collect() == [(3,)]
        and len(backlog.rows.inputFiles()) == 1
    )
    assert backlog.bookmark()["ends"] == [(0, 6)]


@pytest.mark.parametrize(
    "job",
    [
        "first_start_at_latest",
        "stream_buy_sell_crosses",
        "stream_drop_resends",
        "stream_trading_bursts",
        "stream_unbooked_trades",
    ],
)
def test_batch_prunes_day_partitions_and_handles_late_data(
    spark, tmp_path, side_by_side, job
):
    def make_daily_tables(day, first_seq):
        noon = (day + 0.5) * DAY
        trades = [("A", "B"), ("A", "S"), ("UNBOOKED", "B")]
        return {
            "trades": [
                trade(seq, noon, k, side=s)
                for seq, (k, s) in enumerate(trades, first_seq)
            ],
            "positions": [
                position(first_seq + i, noon + i, "A", quantity=i) for i in (0, 9)
            ],
        }

    def assert_partition_pruning(job):
        data_dir = desk.write(tmp_path / job / "data", **make_daily_tables(20, 0))
        work_dir = tmp_path / job / "home"

        def append_and_run(**tables):
            for name, rows in tables.items():
                desk.add(data_dir, name, rows)
            return all_jobs()[job](spark, data_dir, str(work_dir))

        append_and_run()
        # Corrupt the first day's files so the job fails if it does not prune that partition.
        backups = {
            file: file.read_bytes() for file in work_dir.glob("**/day_no=*/*.parquet")
        }
        assert backups
        for file in backups:
            file.write_bytes(b"corrupted for the test")
        append_and_run(**make_daily_tables(45, 10))
        for file, content in backups.items():
            file.write_bytes(content)
        assert_matches_reference(
            append_and_run(trades=make_daily_tables(20, 20)["trades"]), job, data_dir
        )

    side_by_side(assert_partition_pruning)
