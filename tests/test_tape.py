"""Test consolidation of two trade feeds. All data, including corrupt messages, is synthetic."""

import math
from collections import Counter

import pytest

from tapeworks.jobs import messages
from tapeworks.model import TRADE
from tapeworks.operators.messages import decode_messages
from tapeworks.operators.screening import rejected, require_fields
from tapeworks.operators.skew import KeyOrder, is_sampled
from tapeworks.plans import tape
from tapeworks.session import SLICE_ROWS, SMALL_INPUT_BYTES, TASK_ROWS, session_defaults
from tapeworks.sources.inputs import read_tables
from tapeworks.sources.outputs import ScreenedTable
from tests import desk
from tests.comparing import assert_matches_reference
from tests.desk import message, trade


@pytest.fixture
def sampled(spark):
    """Configure hot key detection to sample 10% of the rows."""
    with session_defaults(spark, {SMALL_INPUT_BYTES.key: "1", SLICE_ROWS.key: "320"}):
        yield


@pytest.fixture
def data_dir(tmp_path):
    valid = [
        trade(seq, seq // 7, "HOT" if seq % 3 else f"K{seq % 50}", seq)
        for seq in range(1000)
    ]
    duplicates = [trade(seq, 5, None, math.nan, symbol="") for seq in (1000, 1001)]
    incomplete = [trade(1002, 5, None), trade(1003, 5, "HOT", price=None)]
    raw = [
        *map(message, valid[::2] + duplicates),
        message(trade(1004, 5, "HOT"), msg_value=b"\x07"),
    ]
    return desk.write(
        tmp_path / "data",
        trades=valid + duplicates + incomplete,
        trade_messages=raw + raw[-2:],
    )


def test_consolidation_avoids_materializing_typed_feed_and_rescanning_for_rejects(
    spark, data_dir, registry, sampled
):
    typed_df, raw_df = read_tables(spark, data_dir, "trades", "trade_messages")
    consolidated_df = tape.consolidate_feeds(
        require_fields(typed_df, TRADE), decode_messages(raw_df, registry, TRADE)
    )
    assert set(typed_df.inputFiles()) <= set(consolidated_df.inputFiles())
    rows_scanned_for_rejects = spark.read.parquet(
        *rejected(consolidated_df).inputFiles()
    ).count()
    assert rows_scanned_for_rejects < (typed_df.count() + raw_df.count()) / 5


def test_consolidation_with_sampling_keeps_null_key_trades_and_duplicate_rejects(
    spark, data_dir, home, sampled
):
    output_df = messages.consolidate_trade_feeds(spark, data_dir, home.path)
    assert_matches_reference(output_df, "consolidate_trade_feeds", data_dir)
    quarantined_df = (
        ScreenedTable(home).quarantined().select("feed_no", "seq", "reason")
    )
    assert Counter(quarantined_df.collect()) == {
        (1, 1002, "missing:symbol"): 1,
        (1, 1003, "missing:price"): 1,
        (2, 1004, "bad_header"): 2,
    }


def test_key_order_extrapolates_from_precomputed_sample(spark, sampled):
    df = spark.range(32_000).selectExpr("if(id % 2 = 0, -1, id) AS key", "id AS seq")
    sample_df = df.filter(is_sampled(spark, ["seq"]))
    with session_defaults(spark, {TASK_ROWS.key: "1000"}):
        order = KeyOrder.measure(df, ["key"], ["seq"], drawn=sample_df)
        baseline_order = KeyOrder.measure(df, ["key"], ["seq"])
    assert order.fences and len(order.fences) == pytest.approx(
        len(baseline_order.fences), rel=0.15
    )
    assert order.tasks == pytest.approx(32, rel=0.15)
