"""Test the physical plan properties that job performance on large logs depends on."""

import re

import pytest

from tapeworks.jobs import books, opportunities, positions, prices, topics
from tapeworks.model import TRADE
from tapeworks.operators.changelog import drop_null_keys
from tapeworks.operators.messages import decode_messages, encode_messages
from tapeworks.operators.placement import assign_partitions_and_offsets
from tapeworks.operators.screening import filter_valid
from tapeworks.plans import backfill
from tapeworks.plans.trades import route_by_side
from tapeworks.session import SLICE_ROWS, SMALL_INPUT_BYTES, TASK_ROWS, session_defaults
from tapeworks.sources.inputs import read_table, read_tables
from tapeworks.streaming.publishing import opportunity_branch
from tapeworks.streaming.tables import declare_position_table


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(plan):
    """Return the hash partitioning columns of each shuffle, from the last shuffle to the first."""
    matches = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", columns) for columns in matches]


def test_routing_raw_messages_decodes_once_without_shuffle(
    spark, awkward_data, registry
):
    trades_df = decode_messages(
        read_table(spark, awkward_data, "trade_messages"), registry, TRADE
    )
    plan = get_executed_plan(
        encode_messages(route_by_side(filter_valid(trades_df)), registry, TRADE)
    )
    assert plan.count("EvalPython") == plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def test_latest_prices_partially_aggregates_before_single_shuffle(spark, awkward_data):
    plan = get_executed_plan(prices.latest_prices(spark, awkward_data))
    assert get_shuffle_keys(plan) == ["msg_key"]
    assert "partial_max" in plan and "PushedFilters: [IsNotNull" in plan


def test_small_position_table_uses_broadcast_join(spark, awkward_data, as_if_large):
    result_df = opportunities.snapshot_opportunities(spark, awkward_data)
    plan = get_executed_plan(result_df)
    assert "BroadcastHashJoin" in plan and get_shuffle_keys(plan) == []
    lookup_df = spark.read.parquet(
        *(path for path in result_df.inputFiles() if awkward_data not in path)
    )
    assert "last_trade_time" not in plan and "last_trade_time" not in lookup_df.columns


def test_asof_lookup_avoids_joins_and_python_udfs(spark, awkward_data):
    plan = get_executed_plan(opportunities.asof_opportunities(spark, awkward_data))
    assert get_shuffle_keys(plan) == ["msg_key", "msg_key"]
    assert not re.search("Join|Python|last_trade_time", plan)


@pytest.mark.parametrize(
    "job",
    [
        books.fifo_lot_matches,
        books.running_net_quantity,
        prices.smoothed_prices,
        prices.trailing_vwap,
    ],
)
def test_chained_scans_share_one_shuffle(spark, awkward_data, job):
    assert len(get_shuffle_keys(get_executed_plan(job(spark, awkward_data)))) == 1


@pytest.mark.parametrize("job", [books.running_net_quantity, prices.trailing_vwap])
def test_large_log_scans_use_more_partitions_in_single_shuffle(
    spark, awkward_data, job
):
    limits = {SMALL_INPUT_BYTES.key: "1", SLICE_ROWS.key: "4", TASK_ROWS.key: "10"}
    with session_defaults(spark, limits):
        plan = get_executed_plan(job(spark, awkward_data))
    (num_partitions,) = re.findall(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)
    assert int(num_partitions) > int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize(
    "job",
    [
        books.fifo_lot_matches,
        books.running_net_quantity,
        opportunities.asof_opportunities,
        prices.smoothed_prices,
        prices.trade_markouts,
        prices.trailing_vwap,
    ],
)
def test_hot_key_rows_are_partitioned_by_slice(spark, awkward_data, as_if_large, job):
    plan = get_executed_plan(job(spark, awkward_data))
    assert get_shuffle_keys(plan)[0].endswith("_slice")
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|SinglePartition", plan)


@pytest.mark.parametrize(
    "job",
    [
        books.average_cost_book,
        opportunities.asof_opportunities,
        positions.reconcile_positions,
        prices.smoothed_prices,
    ],
)
def test_slicing_does_not_duplicate_upstream_plan(
    spark, awkward_data, as_if_large, job
):
    with session_defaults(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(job(spark, awkward_data))
    assert (
        1 <= plan.count("trades.parquet") <= 2 and plan.count("positions.parquet") <= 2
    )
    assert plan.count("MapInArrow") <= 1


@pytest.mark.parametrize(
    "limits", [{}, {SMALL_INPUT_BYTES.key: "1", SLICE_ROWS.key: "4"}]
)
def test_assigning_offsets_after_existing_log_sorts_once(spark, awkward_data, limits):
    trades_df = read_table(spark, awkward_data, "trades")
    end_offsets_df = spark.range(3).selectExpr("id AS partition_no", "10 * id AS seq")
    with session_defaults(spark, limits):
        plan = get_executed_plan(
            assign_partitions_and_offsets(trades_df, 5, after=end_offsets_df)
        )
    assert plan.count("Sort [") == 1


def test_top_opportunities_applies_partial_group_limit_before_shuffle(
    spark, awkward_data
):
    plan = get_executed_plan(opportunities.top_opportunities(spark, awkward_data))
    assert re.search(r"WindowGroupLimit .* 20, Partial", plan)


def test_backfill_derives_sides_and_prices_from_one_scan(spark, awkward_data):
    records_df = backfill.build_output_records(
        *read_tables(spark, awkward_data, "trades", "positions")
    )
    with session_defaults(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(records_df)
    # The other scan is for the opportunities.
    assert plan.count("trades.parquet") == 2


def test_opportunity_branch_caches_positions_for_batch_duration(
    spark, awkward_data, registry, home, as_if_large
):
    trades_df, changelog_df = read_tables(spark, awkward_data, "trades", "positions")
    table = declare_position_table(home, changelog_df)
    table.merge_next(drop_null_keys(changelog_df))
    with opportunity_branch(registry, table, "chances")(trades_df, 0) as messages_df:
        assert "InMemoryTableScan" in get_executed_plan(messages_df.select("*"))
    assert "InMemoryTableScan" not in get_executed_plan(messages_df.select("*"))


def test_streaming_lookup_receives_decoded_messages(spark, awkward_data, home):
    topics.publish_opportunities(spark, awkward_data, home.path, steps=1)
    replay_df = spark.read.parquet(
        (home / "replay" / "inbox").path, recursiveFileLookup=True
    )
    assert "msg_value" not in replay_df.columns and set(TRADE.columns) <= set(
        replay_df.columns
    )
