"""Tests for log repair, rekeying and rewind. All messages, valid or corrupt, are synthetic."""

from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tapeworks.functions.partitioning import murmur2
from tapeworks.jobs import audits, messages, opportunities, positions, topics
from tapeworks.jobs.definitions import with_shared_ctes
from tapeworks.model import TRADE
from tapeworks.operators.placement import assign_partitions_and_offsets
from tapeworks.session import (
    BROADCAST_BYTES,
    SLICE_ROWS,
    SMALL_INPUT_BYTES,
    TASK_ROWS,
    session_defaults,
)
from tapeworks.sources.outputs import ScreenedTable
from tapeworks.streaming.ordered_logs import PartitionedLogSink
from tests import desk
from tests.comparing import assert_matches_reference, run_sql
from tests.desk import message, position, tombstone, trade


def reference_murmur2(data: bytes) -> int:
    multiplier, mask = 0x5BD1E995, 2**32 - 1
    state = 0x9747B28C ^ len(data)
    tail_start = len(data) // 4 * 4
    for start in range(0, tail_start, 4):
        word = int.from_bytes(data[start : start + 4], "little") * multiplier & mask
        state = (state * multiplier ^ (word ^ word >> 24) * multiplier) & mask
    if data[tail_start:]:
        state = (
            state ^ int.from_bytes(data[tail_start:], "little")
        ) * multiplier & mask
    state = (state ^ state >> 13) * multiplier & mask
    return state ^ state >> 15


def test_murmur2_matches_kafka_producer_hashes(spark):
    # Signed hashes computed by Kafka clients for these keys.
    kafka_hashes = {
        b"21": -973932308,
        b"abc": 479470107,
        b"a-little-bit-long-string": -985981536,
    }
    assert all(
        reference_murmur2(key) == signed % 2**32 for key, signed in kafka_hashes.items()
    )

    keys = [
        *kafka_hashes,
        *(b"\xff\x00\x80" * size for size in range(9)),
        "\uff22".encode() * 700,
    ]
    df = spark.createDataFrame([(key,) for key in keys], "key binary")
    hashes = dict(df.select("key", murmur2(F.col("key"))).collect())
    assert hashes == {key: reference_murmur2(key) for key in keys}


def test_publish_preserves_input_order_and_contiguous_offsets_across_runs(
    spark, tmp_path, home
):
    tables = desk.generate_edge_case_tables(seed=1, size=300)
    trades = sorted(tables["trades"], key=lambda row: row["seq"])
    changelog = [
        *tables["positions"],
        position(9999, 0, "HOT", price=None, quantity=None),
    ]
    data_dir = desk.write(tmp_path, trades=trades[:200], positions=changelog)
    topics.publish_in_key_order(spark, data_dir, home.path)
    desk.add(data_dir, "trades", trades[200:])
    actual = (
        topics.publish_in_key_order(spark, data_dir, home.path)
        .orderBy("out_seq")
        .collect()
    )

    expected_sql = """SELECT topic, partition_no, seq FROM complete_trades UNION ALL
        SELECT 'trades.stream.opportunities', partition_no, seq FROM complete_trades
        WHERE msg_key IN (SELECT msg_key FROM held_positions)"""
    expected = run_sql(with_shared_ctes(expected_sql), data_dir).to_pylist()
    assert sorted(row[:3] for row in actual) == sorted(
        tuple(row.values()) for row in expected
    )
    next_offsets = Counter()
    key_counts = Counter()
    last_seq = {}
    for row in actual:
        topic_partition = (row.topic, row.out_partition)
        source_key = (row.topic, row.msg_key, row.partition_no)
        assert row.out_seq == next_offsets[topic_partition] and row.seq > last_seq.get(
            (topic_partition, row.partition_no), -1
        )
        next_offsets[topic_partition], last_seq[topic_partition, row.partition_no] = (
            next_offsets[topic_partition] + 1,
            row.seq,
        )
        key_counts[source_key] += 1
        if row.msg_key is None:
            assert row.key_place is None and row.out_partition in range(12)
        else:
            assert (
                row.out_partition
                == reference_murmur2(row.msg_key.encode()) % 2**31 % 12
            )
            assert row.key_place == key_counts[source_key]


def test_publish_splits_large_partitions_and_keys_across_tasks(spark, tmp_path, home):
    key_by_partition = {
        reference_murmur2(b"K%d" % i) % 2**31 % 12: f"K{i}" for i in range(200)
    }
    trades = [trade(seq, 0, key_by_partition[seq % 12]) for seq in range(12 * 600)]
    data_dir = desk.write(tmp_path, trades=trades)
    limits = {SMALL_INPUT_BYTES.key: "1", SLICE_ROWS.key: "8", TASK_ROWS.key: "100"}
    with session_defaults(spark, limits):
        published_df = topics.publish_in_key_order(spark, data_dir, home.path)
        actual = published_df.withColumn("task", F.spark_partition_id()).collect()

    assignments = sorted(
        (row.seq, row.out_partition, row.out_seq, row.key_place) for row in actual
    )
    assert assignments == [
        (seq, seq % 12, seq // 12, seq // 12 + 1) for seq in range(len(trades))
    ]
    files = (
        spark.read.parquet((home / "output").path).select(F.input_file_name()).collect()
    )
    assert max(Counter(files).values()) < 250
    assert max(Counter(row.task for row in actual).values()) < 250


def test_offset_assignment_limits_task_skew_with_hot_key(spark):
    df = spark.range(0, 200_000, numPartitions=4).selectExpr(
        "0L AS partition_no",
        "id AS seq",
        "if(id % 5 = 0, 'HOT', string(id % 999)) AS msg_key",
    )
    limits = {SMALL_INPUT_BYTES.key: "1", SLICE_ROWS.key: "400", TASK_ROWS.key: "4000"}
    with session_defaults(spark, limits):
        assigned_df = assign_partitions_and_offsets(df, 12, order=["seq"])
        task_counts = (
            assigned_df.groupBy(F.spark_partition_id()).agg(F.count("seq")).collect()
        )
    assert max(row_count for _, row_count in task_counts) < 1.25 * 4000


@pytest.mark.parametrize("limits", [{}, {BROADCAST_BYTES.key: "-1"}])
def test_log_files_are_sorted_by_offset_with_null_keys_duplicates_and_empty_batches(
    spark, home, as_if_large, limits
):
    keys = ["HOT", None, "HOT", "", "A"]
    trades = [trade(seq, 0, keys[seq % 5]) for seq in range(60)]
    batches = [trades[:30] + trades[:10], [], trades[30:]]
    sink = PartitionedLogSink(home, 3)
    with session_defaults(spark, limits):
        for batch_id, batch in enumerate(batches):
            batch_df = desk.make_df(spark, "trades", batch)
            sink.append(
                batch_df.withColumn("topic", F.expr("if(seq % 3 = 0, 'a', 'b')")),
                batch_id,
            )

    next_offsets, last_seq = Counter(), {}
    for row in sink.read().orderBy("seq").collect():
        topic_partition = row.topic, row.partition_no
        assert row.seq == next_offsets[
            topic_partition
        ] and row.original_seq >= last_seq.get(topic_partition, 0)
        next_offsets[topic_partition], last_seq[topic_partition] = (
            next_offsets[topic_partition] + 1,
            row.original_seq,
        )
    assert next_offsets.total() == sum(map(len, batches))
    files = [
        pq.ParquetFile(path)
        for path in Path(home.path).glob("batch=*/topic=*/*.parquet")
    ]
    file_offsets = [
        [(row["partition_no"], row["seq"]) for row in f.read().to_pylist()]
        for f in files
    ]
    assert file_offsets and all(offsets == sorted(offsets) for offsets in file_offsets)


def test_rekeyed_log_matches_single_producer_output(
    spark, awkward_data, as_if_large, home
):
    trades = run_sql(
        "FROM trades ORDER BY ts, partition_no, seq", awkward_data
    ).to_pylist()
    next_offsets, expected = Counter(), []
    for row in trades:
        if all(row[name] is not None for name in TRADE.columns):
            partition = reference_murmur2(row["symbol"].encode()) % 2**31 % 5
            lineage = (row["partition_no"], row["seq"], row["msg_key"])
            expected.append(
                (
                    partition,
                    next_offsets[partition],
                    row["symbol"],
                    row["quantity"],
                    *lineage,
                )
            )
            next_offsets[partition] += 1

    rekeyed_df = messages.rekey_trade_log(spark, awkward_data, home.path, partitions=5)
    lineage = ["original_partition_no", "original_seq", "original_key"]
    actual = rekeyed_df.select(
        "partition_no", "seq", "msg_key", "quantity", *lineage
    ).collect()
    assert sorted(actual) == sorted(expected)
    assert ScreenedTable(home).quarantined().count() == len(trades) - len(expected) > 0


def test_null_key_records_are_distributed_across_partitions(spark):
    df = desk.make_df(spark, "trades", [trade(seq, 0, None) for seq in range(60)])
    stats_df = (
        assign_partitions_and_offsets(df, 3)
        .groupBy("partition_no")
        .agg(F.count("*"), F.max("seq") + 1)
    )
    assert [
        (partition, count == end_offset)
        for partition, count, end_offset in sorted(stats_df.collect())
    ] == [(partition, True) for partition in range(3)]
    with pytest.raises(ValueError, match="at least one partition"):
        assign_partitions_and_offsets(df, 0)


def test_dead_letters_are_repaired_only_when_unambiguous(spark, tmp_path, home):
    relaxed_fields = {
        **desk.WRITER_SCHEMAS[1][1],
        "symbol": ["null", "string"],
        "price": "string",
    }

    def encode_with_relaxed_schema(symbol, price):
        return desk.header(50) + b"".join(
            map(desk.avro, relaxed_fields.values(), [symbol, price, "B", 1])
        )

    row = trade(0, 0, "A", price=12.5)
    overflow_row = trade(0, 0, "A", quantity=2**31)
    valid_payload = message(row)["msg_value"]
    repairable = [
        b"\x01" + valid_payload[1:],
        b"\x07" + desk.header(desk.REORDERED)[1:] + desk.body(desk.REORDERED, row),
        desk.header(desk.LONG_QUANTITY) + desk.body(desk.LONG_QUANTITY, row),
        encode_with_relaxed_schema("A", " 1.25e1 "),
    ]
    unrepairable = [
        None,
        b"",
        b'{"made": "up"}',
        valid_payload[:-1],
        desk.header(99) + valid_payload[5:],
        desk.header(desk.NO_QUANTITY) + desk.body(desk.NO_QUANTITY, row),
        desk.header(desk.LONG_QUANTITY) + desk.body(desk.LONG_QUANTITY, overflow_row),
        encode_with_relaxed_schema("A", "12,5"),
        encode_with_relaxed_schema(None, "12.5"),
    ]
    position_message = message(position(0, 0, "A"))
    data_dir = desk.write(
        tmp_path,
        trade_messages=[
            message(row, seq=seq, msg_key=b"A\xff", msg_value=value)
            for seq, value in enumerate([*repairable, *unrepairable, valid_payload])
        ],
        position_messages=[
            {
                **position_message,
                "msg_value": b"\x01" + position_message["msg_value"][1:],
            },
            message(tombstone(1, 0, "A")),
        ],
    )
    writer_schema = {
        "schema_id": 50,
        "schema_json": desk.schema_json("Trade", relaxed_fields),
    }
    desk.add(data_dir, "writer_schemas", [writer_schema])

    repaired_df = messages.repair_dead_letters(spark, data_dir, home.path)
    assert sorted(
        repaired_df.select("topic", "seq", "key_hex", "value_hex", "fault").collect()
    ) == [
        ("positions", 0, "41", position_message["msg_value"].hex(), "bad_header"),
        ("trades", 0, "41ff", valid_payload.hex(), "bad_header"),
        ("trades", 1, "41ff", valid_payload.hex(), "bad_header"),
        ("trades", 2, "41ff", valid_payload.hex(), "incompatible_schema"),
        ("trades", 3, "41ff", valid_payload.hex(), "incompatible_schema"),
    ]
    quarantined_df = (
        ScreenedTable(home).quarantined().orderBy("seq").select("original.msg_value")
    )
    assert [value for (value,) in quarantined_df.collect()] == unrepairable


def test_resume_after_bad_message_is_idempotent(spark, awkward_data, home):
    for _ in range(2):
        result_df = topics.resume_after_bad_message(spark, awkward_data, home.path)
    assert_matches_reference(result_df, "resume_after_bad_message", awkward_data)


def test_out_of_order_timestamp_lowers_rewind_offset(spark, tmp_path):
    days = [0, 2, 0, 1, 2]
    rows = [trade(10 * seq, day * 86_400, "A") for seq, day in enumerate(days)]
    offsets_df = audits.rewind_offsets(spark, desk.write(tmp_path, trades=rows))
    assert sorted(offsets_df.drop("partition_no").collect()) == [
        (date(2025, 3, 3), 0, 5, 0),
        (date(2025, 3, 4), 10, 4, 1),
        (date(2025, 3, 5), 10, 4, 2),
    ]


def test_trade_matches_later_position_only_within_grace_period(spark, tmp_path):
    changelog = [
        position(0, 100, "A", quantity=1),
        tombstone(1, 200, "A"),
        position(2, 250, "A", quantity=2),
        tombstone(3, 240, "A"),
        position(4, 255, "A", quantity=3),
    ]
    trades = [
        trade(seconds, seconds, "A") for seconds in (89, 90, 199, 200, 244, 245, 300)
    ]
    data_dir = desk.write(tmp_path, trades=trades, positions=changelog)
    matched_df = opportunities.opportunities_with_grace(
        spark, data_dir, grace_seconds=10
    )
    assert sorted(
        matched_df.select("seq", "position_quantity", "waited_micros").collect()
    ) == [
        (90, 1, 10_000_000),
        (199, 1, 0),
        (245, 3, 10_000_000),
        (300, 3, 0),
    ]


def test_zero_grace_period_matches_asof_join(spark, awkward_data):
    matched_df = opportunities.opportunities_with_grace(
        spark, awkward_data, grace_seconds=0
    )
    assert_matches_reference(
        matched_df.drop("waited_micros"), "asof_opportunities", awkward_data
    )


def test_final_live_key_count_matches_current_positions(spark, awkward_data):
    last_day = max(positions.position_table_growth(spark, awkward_data).collect())
    assert (
        last_day.live_keys == positions.current_positions(spark, awkward_data).count()
    )
