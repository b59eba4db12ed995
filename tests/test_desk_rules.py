"""Tests for routing, lookup and table rules, using synthetic rows and hand-computed results."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tapeworks.jobs.messages import conform_trade_drafts
from tapeworks.model import TOPICS
from tapeworks.operators.changelog import materialize_changelog
from tapeworks.plans import audits, books, opportunities, positions, prices
from tapeworks.plans.trades import parse_drafts, to_price_records, route_by_side
from tapeworks.sources.outputs import ScreenedTable
from tests import desk
from tests.desk import position, tombstone, trade

POSITIONS = [
    position(0, 10, "AAA", 10.0, 100),
    position(1, 20, "BBB", 20.0, -5),
    position(2, 40, "AAA", 11.0, 150),
    tombstone(3, 60, "BBB"),
    position(4, 65, None, 30.0, 1, symbol="CCC"),
    position(5, 70, "DDD", 40.0, 0),
    position(6, 80, "EEE", 50.0, 1),
    position(7, 75, "EEE", 51.0, 2),
]
TRADES = [
    trade(0, 5, "AAA", 9.5, "B"),
    trade(1, 30, "AAA", 10.5, "B"),
    trade(2, 40, "AAA", 10.75, "S"),
    trade(3, 50, "BBB", 21.0, "b"),
    trade(4, 61, "BBB", 22.0, "S"),
    trade(5, 66, None, 10.0, "B", symbol="AAA"),
    trade(6, 67, "AAA", 1.0, "", symbol="ZZZ"),
    trade(7, 68, "CCC", 31.0, "B"),
    trade(8, 71, "DDD", 40.0, "B "),
    trade(9, 77, "EEE", 52.0, "S"),
    trade(10, 90, "EEE", 52.0, "B"),
    trade(11, 91, "EEE", 53.0, None),
]


@pytest.fixture
def trades(spark):
    return desk.make_df(spark, "trades", TRADES)


@pytest.fixture
def changelog(spark):
    return desk.make_df(spark, "positions", POSITIONS)


def collect_column_by_key(df, key_col, value_col):
    return dict(df.select(key_col, value_col).collect())


def test_routing_requires_exact_b_for_buys_and_drops_null_sides(trades):
    expected = {
        seq: TOPICS.buys if seq in (0, 1, 5, 7, 10) else TOPICS.sells
        for seq in range(11)
    }
    assert collect_column_by_key(route_by_side(trades), "seq", "topic") == expected


def test_materialize_changelog_orders_by_offset_and_applies_tombstones(changelog):
    snapshot_df = materialize_changelog(changelog)
    assert collect_column_by_key(snapshot_df, "msg_key", "position_qty") == {
        "AAA": 150,
        "DDD": 0,
        "EEE": 2,
    }
    rematerialized_df = materialize_changelog(
        snapshot_df.withColumn("deleted", F.lit(False))
    )
    assert sorted(rematerialized_df.collect()) == sorted(snapshot_df.collect())


def test_latest_prices_are_keyed_by_message_key_not_symbol(trades):
    latest = {
        row.msg_key: (row.symbol, row.price) for row in prices.latest(trades).collect()
    }
    assert latest["AAA"] == ("ZZZ", 1.0)
    assert latest["EEE"] == ("EEE", 52.0)
    assert to_price_records(trades).count() == 10


def test_snapshot_join_ignores_event_time(trades, changelog):
    matched_df = opportunities.match_against_table(
        trades, materialize_changelog(changelog)
    )
    expected = {0: 150, 1: 150, 2: 150, 6: 150, 8: 0, 9: 2, 10: 2}
    assert collect_column_by_key(matched_df, "seq", "position_quantity") == expected


def test_asof_join_uses_position_valid_at_trade_time(trades, changelog):
    matched_df = opportunities.match_at_trade_time(trades, changelog)
    expected = {1: 100, 2: 150, 3: -5, 6: 150, 8: 0, 10: 2}
    assert collect_column_by_key(matched_df, "seq", "position_quantity") == expected
    assert matched_df.filter("seq = 6").drop("ts").first() == (
        0,
        6,
        "AAA",
        "ZZZ",
        11.0,
        1.0,
        "",
        150,
    )


def test_unmatched_trades_report_reason(trades, changelog):
    expected = {0: "not_yet", 4: "deleted", 5: "no_key", 7: "unknown_key", 9: "not_yet"}
    assert (
        collect_column_by_key(
            opportunities.find_unmatched_trades(trades, changelog), "seq", "reason"
        )
        == expected
    )


@pytest.mark.parametrize("retain_seconds", [0, 15, 45])
def test_compaction_preserves_materialized_table(changelog, retain_seconds):
    compacted_df = positions.compact(changelog, retain_seconds)
    assert sorted(materialize_changelog(compacted_df).collect()) == sorted(
        materialize_changelog(changelog).collect()
    )


def test_fifo_and_average_cost_handle_long_to_short_reversal(spark):
    fills = [(10.0, "B", 4), (20.0, "B", 4), (30.0, "S", 10), (25.0, "B", 1)]
    rows = [trade(seq, 0, "A", *fill) for seq, fill in enumerate(fills)]
    trades_df = desk.make_df(spark, "trades", rows)
    lots_df = books.match_fifo_lots(trades_df).select(
        "buy_seq", "sell_seq", "matched_qty", "gain"
    )
    assert sorted(lots_df.collect()) == [
        (0, 2, 4, 80.0),
        (1, 2, 4, 40.0),
        (3, 2, 1, 5.0),
    ]
    assert books.compute_average_cost(trades_df).collect() == [
        ("A", -1, 30.0, 9, 145.0, 270.0)
    ]


def test_large_trade_does_not_affect_vwap_precision_in_later_windows(spark):
    rows = [trade(0, 10, "A", 1e12, quantity=2**31 - 1), trade(1, 310.000001, "A", 0.1)]
    vwap_df = prices.compute_trailing_vwap(desk.make_df(spark, "trades", rows))
    assert collect_column_by_key(vwap_df, "seq", "vwap")[1] == 0.1


def test_reconciliation_reports_both_lost_and_duplicate_messages(spark):
    def make_messages(topic, *offsets):
        rows = [desk.message(trade(seq, 0, "A"), topic=topic) for seq in offsets]
        return desk.make_df(spark, "trade_messages", rows)

    report_df = audits.reconcile_delivery(
        make_messages("trades", 0, 1, 2, 3, 3),
        make_messages(TOPICS.buys, 0, 0, 3, 3),
        make_messages("trades", 2),
    )
    assert report_df.collect() == [(0, 5, 4, 0, 1, 1, 1)]


def make_draft(draft_id, price, quantity):
    fields = {"symbol": "A", "price": price, "buy_sell": "", "quantity": quantity}
    return {"draft_id": draft_id, "ts": desk.START, **fields}


def test_draft_parsing_is_strict_and_reports_first_error(spark):
    cases = {
        (" .5 ", "+007"): (0.5, 7, None),
        ("12.", "-2147483648"): (12.0, -(2**31), None),
        ("1e999", None): (None, None, "invalid:price"),
        ("NaN", "1"): (None, 1, "invalid:price"),
        (None, "x"): (None, None, "missing:price"),
        ("1", "100.0"): (1.0, None, "invalid:quantity"),
        ("1", "1\n"): (1.0, None, "invalid:quantity"),
        ("1", "2147483648"): (1.0, None, "invalid:quantity"),
    }
    drafts_df = desk.make_df(
        spark,
        "trade_drafts",
        [make_draft(i, *raw_values) for i, raw_values in enumerate(cases)],
    )
    parsed_df = (
        parse_drafts(drafts_df)
        .orderBy("draft_id")
        .select("price", "quantity", "reason")
    )
    assert parsed_df.collect() == list(cases.values())


def test_invalid_drafts_are_quarantined_with_raw_values_or_raise_in_strict_mode(
    spark, tmp_path, home
):
    data_dir = desk.write(
        tmp_path, trade_drafts=[make_draft(1, "1", "1"), make_draft(2, "12,5", "1")]
    )
    with pytest.raises(
        SparkRuntimeException, match='"draft_id":2,"reason":"invalid:price"'
    ):
        conform_trade_drafts(spark, data_dir, home.path, strict=True)
    with pytest.raises(FileNotFoundError):
        ScreenedTable(home).read()

    conform_trade_drafts(spark, data_dir, home.path)
    assert collect_column_by_key(ScreenedTable(home).read(), "draft_id", "price") == {
        1: 1.0
    }
    assert collect_column_by_key(
        ScreenedTable(home).quarantined(), "draft_id", "original.price"
    ) == {2: "12,5"}
