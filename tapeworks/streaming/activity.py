"""Streaming trade aggregations: OHLCV bars, sliding windows, bursts (sessions) and hot keys.

Trades can arrive weeks late, so by default windows are never finalized and a late trade updates
the stored result. Jobs that accept ``max_delay`` use it as a watermark to bound their state, at
the cost of dropping trades that arrive later than that.
"""

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeworks.functions.market import (
    bought_quantity,
    is_buy,
    sold_quantity,
    trade_value,
)
from tapeworks.functions.timeline import MINUTE, interval_no, add_seconds
from tapeworks.operators.changelog import drop_null_keys
from tapeworks.plans.prices import closing_price, opening_price
from tapeworks.plans.trades import filter_fills, filter_keyed_trades
from tapeworks.sources.folders import Folder
from tapeworks.sources.outputs import KeyedTable, SnapshotTable, days_from, collect_days
from tapeworks.streaming.job import (
    StreamJob,
    build_foreach_batch_job,
    build_upsert_job,
    waiting,
)

# This many counters keeps the frequent-items sketch error below 0.03% of the total row count.
_MAX_TRACKED_KEYS = 10_000

_BURST_SUM_COLUMNS = ("trades", "buys", "quantity")


def price_bars(
    trades: DataFrame,
    home: Folder,
    length: str = "5 minutes",
    max_delay: str | None = None,
) -> StreamJob:
    """Maintain each symbol's open, high, low, close and volume per tumbling window."""
    bars_df = (
        waiting(filter_fills(trades), max_delay)
        .groupBy("symbol", F.window("ts", length))
        .agg(
            opening_price().alias("open_price"),
            F.max("price").alias("high_price"),
            F.min("price").alias("low_price"),
            closing_price().alias("close_price"),
            F.count("*").alias("trades"),
            F.sum("quantity").alias("volume"),
            (F.sum(trade_value()) / F.sum("quantity")).alias("vwap"),
        )
        .selectExpr("symbol", "window.start AS bar_start", "* EXCEPT (symbol, window)")
    )
    return build_upsert_job(bars_df, home, ["symbol", "bar_start"])


def side_imbalance(
    trades: DataFrame,
    home: Folder,
    length: str = "1 hour",
    slide_duration: str = "15 minutes",
    max_delay: str | None = None,
) -> StreamJob:
    """Maintain each key's buy and sell quantities and imbalance (-1 to 1) per sliding window."""
    imbalance_df = (
        waiting(filter_keyed_trades(trades).filter("quantity > 0"), max_delay)
        .groupBy("msg_key", F.window("ts", length, slide_duration))
        .agg(
            F.sum(bought_quantity()).alias("buy_qty"),
            F.sum(sold_quantity()).alias("sell_qty"),
        )
        .selectExpr(
            "msg_key",
            "window.start AS window_start",
            "buy_qty",
            "sell_qty",
            "(buy_qty - sell_qty) / (buy_qty + sell_qty) AS imbalance",
        )
    )
    return build_upsert_job(imbalance_df, home, ["msg_key", "window_start"])


def track_hot_keys(
    log: DataFrame, home: Folder, min_share: float = 0.0045
) -> StreamJob:
    """Track keys estimated to have at least ``min_share`` of all rows, using fixed-size state."""
    top_k_sql = f"approx_top_k(msg_key, {math.ceil(2 / min_share)}, {_MAX_TRACKED_KEYS}) AS candidates"
    summary_df = drop_null_keys(log).agg(
        F.expr(top_k_sql), F.count("*").alias("total_records")
    )
    output = SnapshotTable(home / "output")

    def write_hot_keys(batch_df: DataFrame, _: int) -> None:
        counts_df = batch_df.selectExpr(
            "inline(candidates) AS (msg_key, est_records)", "total_records"
        )
        output.replace(
            counts_df.filter(F.col("est_records") >= min_share * F.col("total_records"))
        )

    return StreamJob(
        home,
        summary_df.writeStream.outputMode("complete").foreachBatch(write_hot_keys),
        output,
    )


def bursts(trades: DataFrame, home: Folder, gap_seconds: int = 5 * MINUTE) -> StreamJob:
    """Sessionize each key's trades into bursts with at most ``gap_seconds`` between trades.

    Spark's session windows emit a session only after the watermark closes it. Instead, each batch
    is pre-aggregated into partial bursts, one per key and ``gap_seconds`` interval, which are merged
    with the stored bursts. Bursts bridged by a late trade are replaced by the merged burst.
    Partition pruning skips bursts that ended on a day before the batch's lookback range.
    """
    keyed_trades = filter_keyed_trades(trades).select(
        "msg_key", "ts", "buy_sell", "quantity"
    )
    template_df = _build_partial_bursts(keyed_trades, gap_seconds).withColumn(
        "deleted", F.lit(False)
    )
    table = KeyedTable(home / "output").declare(
        template_df, ["msg_key", "first_ts"], dated_by="last_ts"
    )

    def upsert_bursts(batch_df: DataFrame, batch_id: int) -> None:
        lookback_df = batch_df.groupBy(F.col("msg_key").alias("touched")).agg(
            F.min(add_seconds("ts", -gap_seconds)).alias("reach")
        )
        join_condition = F.expr("msg_key = touched AND last_ts >= reach")
        days = days_from(collect_days(batch_df, reach=gap_seconds))
        stored_df = table.read(
            batch_id, lambda df: df.join(lookback_df, join_condition, "left_semi"), days
        )
        table.merge(
            _merge_bursts(
                stored_df, _build_partial_bursts(batch_df, gap_seconds), gap_seconds
            ),
            batch_id,
        )

    return build_foreach_batch_job(keyed_trades, home, table, upsert_bursts)


def _build_partial_bursts(trades: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate trades into one partial burst per key and ``gap_seconds`` interval.

    Trades in the same interval are never more than the gap apart, so they belong to one burst.
    """
    return (
        trades.groupBy("msg_key", interval_no("ts", gap_seconds).alias("interval_no"))
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count("*").alias("trades"),
            F.count_if(is_buy()).alias("buys"),
            F.sum("quantity").alias("quantity"),
        )
        .drop("interval_no")
    )


def _merge_bursts(
    stored_df: DataFrame, partial_df: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return bursts created or extended by ``partial_df``, and tombstones for superseded bursts.

    Each key has at most two input rows per interval, regardless of its trade count.
    """
    combined_df = partial_df.withColumn("fresh", F.lit(True)).unionByName(
        stored_df.withColumn("fresh", F.lit(False))
    )
    key_window = Window.partitionBy("msg_key").orderBy("first_ts", "fresh")
    prev_session_end = F.max(add_seconds("last_ts", gap_seconds)).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_df = (
        combined_df.withColumn("after_gap", F.col("first_ts") > prev_session_end)
        .withColumn("burst_no", F.count_if("after_gap").over(key_window))
        .withColumn(
            "burst", _aggregate_burst(Window.partitionBy("msg_key", "burst_no"))
        )
        .filter("burst.touched")
        .withColumn("deleted", F.expr("struct(first_ts, fresh) != burst.opener"))
        .filter("NOT (deleted AND fresh)")
    )
    agg_cols = [f"burst.{name}" for name in ("last_ts", *_BURST_SUM_COLUMNS)]
    return merged_df.select("msg_key", "first_ts", *agg_cols, "deleted")


def _aggregate_burst(burst_window: WindowSpec) -> Column:
    return F.struct(
        F.min(F.struct("first_ts", "fresh")).over(burst_window).alias("opener"),
        F.max("fresh").over(burst_window).alias("touched"),
        F.max("last_ts").over(burst_window).alias("last_ts"),
        *(F.sum(name).over(burst_window).alias(name) for name in _BURST_SUM_COLUMNS),
    )
