"""Positions and gains derived from trades alone, for reconciliation with the position feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeworks.functions.market import (
    bought_quantity,
    when_buy_else,
    is_buy,
    signed_quantity,
    sold_quantity,
    trade_value,
)
from tapeworks.functions.timeline import utc_day
from tapeworks.model import LOG_ORDER
from tapeworks.operators.recurrence import linear_recurrence
from tapeworks.operators.scan import LastNonNull, RunningSum, scan
from tapeworks.operators.skew import KeyOrder
from tapeworks.plans.trades import complete, filter_fills, filter_keyed_trades
from tapeworks.sources.folders import materialize


def compute_daily_flow(trades: DataFrame) -> DataFrame:
    """Compute the count, quantity and value of buys and of sells, per symbol and day."""
    return (
        filter_fills(complete(trades))
        .groupBy("symbol", utc_day())
        .agg(
            F.count_if(is_buy()).alias("buy_trades"),
            F.count_if(~is_buy()).alias("sell_trades"),
            F.sum(bought_quantity()).alias("buy_qty"),
            F.sum(sold_quantity()).alias("sell_qty"),
            F.sum(when_buy_else(trade_value(), 0)).alias("buy_value"),
            F.sum(when_buy_else(0, trade_value())).alias("sell_value"),
        )
        .withColumn("net_qty", F.expr("buy_qty - sell_qty"))
    )


def compute_running_net(trades: DataFrame) -> DataFrame:
    """Return each trade with its key's cumulative bought, sold and net quantity, in log order."""
    keyed_trades = filter_keyed_trades(trades).filter("quantity > 0")
    return _with_running_totals(
        keyed_trades, KeyOrder.measure(keyed_trades, ["msg_key"], LOG_ORDER)
    ).selectExpr(
        "partition_no",
        "seq",
        "msg_key",
        "bought_qty",
        "sold_qty",
        "bought_qty - sold_qty AS net_qty",
    )


def match_fifo_lots(trades: DataFrame) -> DataFrame:
    """Build FIFO lots by matching each key's nth bought unit with its nth sold unit.

    Each trade covers an interval of its side's cumulative quantity. With the intervals of both
    sides sorted by start, each produces at most one lot: its overlap with the other side's latest
    interval. Matching therefore takes two scans and avoids joining each buy to all its key's sells.
    """
    fills = filter_fills(filter_keyed_trades(trades))
    log_order = KeyOrder.measure(fills, ["msg_key"], LOG_ORDER)
    interval_end = when_buy_else(F.col("bought_qty"), F.col("sold_qty"))
    intervals = _with_running_totals(fills, log_order).select(
        "msg_key",
        (interval_end - F.col("quantity")).alias("start"),
        when_buy_else(1, 0).alias("buying"),
        F.struct("partition_no", "seq", "price", interval_end.alias("reach")).alias(
            "span"
        ),
    )
    interval_order = KeyOrder(("msg_key",), ("start", "buying"))
    if log_order.fences:
        intervals = materialize(intervals)
        interval_order = KeyOrder.measure(
            intervals, interval_order.keys, interval_order.columns
        )
    latest_by_side = {
        "buy": LastNonNull(F.expr("if(buying = 1, span, NULL)")),
        "sell": LastNonNull(F.expr("if(buying = 0, span, NULL)")),
    }
    return (
        scan(intervals, interval_order, **latest_by_side)
        .filter("buy.reach > start AND sell.reach > start")
        .selectExpr(
            "msg_key",
            "buy.partition_no AS buy_partition_no",
            "buy.seq AS buy_seq",
            "sell.partition_no AS sell_partition_no",
            "sell.seq AS sell_seq",
            "least(buy.reach, sell.reach) - start AS matched_qty",
            "(sell.price - buy.price) * matched_qty AS gain",
        )
    )


def compute_average_cost(trades: DataFrame) -> DataFrame:
    """Compute each key's open position at average cost, and the cost and proceeds of closed units.

    The position is a running sum, which determines how many units each trade closes and opens.
    Given those quantities, the average cost is a linear recurrence.
    """
    fills = filter_fills(filter_keyed_trades(trades)).select(
        "msg_key", *LOG_ORDER, "price", signed_quantity().alias("moved")
    )
    order = KeyOrder.measure(fills, ["msg_key"], LOG_ORDER)
    opened_qty_sql = (
        "if(sign(holding) = sign(moved), least(abs(holding), abs(moved)), 0)"
    )
    steps = (
        scan(order.label(fills), order, holding=RunningSum("moved"))
        .withColumn("opened", F.expr(opened_qty_sql))
        .withColumns(
            {
                "closed": F.expr("abs(moved) - opened"),
                "factor": F.expr(
                    "if(opened = 0, 1D, (abs(holding) - opened) / abs(holding))"
                ),
                "addend": F.expr("if(opened = 0, 0D, opened / abs(holding) * price)"),
            }
        )
        .drop("holding", "opened")
    )
    closed_metrics = {
        "closed_qty": "closed",
        "closed_cost": "closed * if(moved > 0, price, before)",
        "closed_proceeds": "closed * if(moved > 0, before, price)",
    }
    # Within a partition the offset alone orders the trades, which avoids a sort-based aggregation.
    per_partition = (
        linear_recurrence(steps, order)
        .groupBy("msg_key", "partition_no")
        .agg(
            F.max("seq").alias("seq"),
            F.max_by("after", "seq").alias("after"),
            F.sum("moved").alias("moved"),
            *(
                F.expr(f"sum({expr}) AS {name}")
                for name, expr in closed_metrics.items()
            ),
        )
    )
    return per_partition.groupBy("msg_key").agg(
        F.sum("moved").alias("net_qty"),
        F.when(F.sum("moved") != 0, F.max_by("after", F.struct(*LOG_ORDER))).alias(
            "avg_cost"
        ),
        *(F.sum(name).alias(name) for name in closed_metrics),
    )


def _with_running_totals(trades: DataFrame, order: KeyOrder) -> DataFrame:
    return scan(
        trades,
        order,
        bought_qty=RunningSum(bought_quantity()),
        sold_qty=RunningSum(sold_quantity()),
    )
