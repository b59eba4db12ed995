"""Price series built from the trade log.

Plain per-key windows are used only after aggregating trades to one row per key and time
interval, so window size is bounded by the time range rather than the key's row count.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.market import is_valid_price, side, trade_value
from tapeworks.functions.timeline import (
    HOUR,
    MICROS,
    MINUTE,
    ceil_time,
    floor_time,
    interval_no,
    add_seconds,
    utc_day,
)
from tapeworks.model import LOG_ORDER, TIME_ORDER
from tapeworks.operators.changelog import latest_by_key, with_effective_time
from tapeworks.operators.joins import asof_join, lookup_join
from tapeworks.operators.recurrence import linear_recurrence
from tapeworks.operators.scan import (
    Lag,
    ReverseRunningMax,
    ReverseRunningSum,
    RunningSum,
    Total,
    scan,
)
from tapeworks.operators.skew import KeyOrder
from tapeworks.plans.trades import (
    complete,
    filter_fills,
    to_price_records,
    filter_priced_trades,
)
from tapeworks.sources.folders import reusable


def opening_price() -> Column:
    return F.min_by("price", F.struct(*TIME_ORDER))


def closing_price() -> Column:
    return F.max_by("price", F.struct(*TIME_ORDER))


def log_return(start: str, end: str) -> Column:
    """Compute the log return of two valid prices, even if their ratio overflows or underflows."""
    ratio = f"{end} / {start}"
    return F.expr(
        f"if({ratio} BETWEEN 1e-300 AND 1e300, ln({ratio}), ln({end}) - ln({start}))"
    )


def latest(trades: DataFrame) -> DataFrame:
    """Return each key's latest price record in log order, regardless of side, time or price."""
    return latest_by_key(to_price_records(trades))


def conflate_price_changes(trades: DataFrame, seconds: int = 30) -> DataFrame:
    """Return each key's last price per arrival-time interval, dropping consecutive duplicates."""
    arrivals = with_effective_time(to_price_records(trades), into="arrival").select(
        "msg_key",
        floor_time("arrival", seconds).alias("interval_start"),
        "partition_no",
        "seq",
        "symbol",
        "price",
    )
    value = F.struct("symbol", "price")
    previous = F.lag(value).over(
        Window.partitionBy("msg_key").orderBy("interval_start")
    )
    return (
        latest_by_key(arrivals, ["msg_key", "interval_start"])
        .withColumn("repeated", value.eqNullSafe(previous))
        .filter("NOT repeated")
        .drop("repeated")
    )


def resample_hourly(trades: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """Resample each key's latest price hourly, forward-filling while under ``max_age_hours`` old."""
    grid_ts = ceil_time("ts", HOUR).alias("due")
    ticks = filter_priced_trades(trades).select(
        "msg_key", grid_ts, "price", *TIME_ORDER
    )
    hour = interval_no("due", HOUR)
    hours_to_next = (
        F.lead(hour).over(Window.partitionBy("msg_key").orderBy("due")) - hour
    )
    return (
        latest_by_key(ticks, ["msg_key", "due"], TIME_ORDER)
        .withColumn("hours", F.least(hours_to_next, F.lit(max_age_hours)))
        .withColumn("age", F.expr("explode(sequence(0L, hours - 1))"))
        .select(
            "msg_key",
            F.timestamp_seconds((hour + F.col("age")) * HOUR).alias("grid_ts"),
            "price",
            F.col("ts").alias("price_ts"),
            F.expr("age > 0 AS carried"),
        )
    )


def compute_trailing_vwap(trades: DataFrame, seconds: int = 5 * MINUTE) -> DataFrame:
    """Add the symbol's trade count, volume and VWAP over the trailing ``seconds`` to each trade.

    Time is split into blocks of the window length, so each window is a prefix of the trade's
    block plus a suffix of the previous one. Each trade is replicated into the next block, then
    prefixes are summed forwards and suffixes backwards. Cost is independent of the rows per
    window, and since nothing is subtracted, a huge trade causes no precision loss in later sums.
    """
    replicated = (
        filter_fills(trades)
        .withColumn("echo", F.expr("explode(array(0, 1))"))
        .select(
            "partition_no",
            "seq",
            "symbol",
            "price",
            "quantity",
            "echo",
            (interval_no("ts", seconds) + F.col("echo")).alias("block"),
            F.expr(f"pmod(unix_micros(ts), {seconds * MICROS}L) AS moment"),
        )
    )
    order = KeyOrder.measure(
        replicated, ["symbol", "block"], ["moment", "echo", *LOG_ORDER]
    )
    metrics = {"trades": F.lit(1), "qty": F.col("quantity"), "value": trade_value()}
    is_replica = F.expr("echo = 1")
    prefix_sums = {
        f"head_{name}": RunningSum(F.when(~is_replica, x))
        for name, x in metrics.items()
    }
    suffix_sums = {
        f"tail_{name}": ReverseRunningSum(F.when(is_replica, x))
        for name, x in metrics.items()
    }
    # Trades with the same timestamp all use the prefix sums of the last of them.
    shared_prefix = ReverseRunningMax(F.struct(-F.col("moment"), *prefix_sums))
    summed = scan(
        scan(order.label(replicated), order, **prefix_sums),
        order,
        head=shared_prefix,
        **suffix_sums,
    )
    window_totals = [
        f"head.head_{name} + coalesce(tail_{name}, 0) AS window_{name}"
        for name in metrics
    ]
    return (
        summed.filter(~is_replica)
        .selectExpr("partition_no", "seq", "symbol", "price", *window_totals)
        .withColumn("vwap", F.expr("window_value / window_qty"))
        .drop("window_value")
    )


def compute_markouts(trades: DataFrame, seconds: int = 5 * MINUTE) -> DataFrame:
    """Compute each trade's markout against its symbol's last price within the next ``seconds``."""
    fills = filter_fills(complete(trades))
    matched = asof_join(
        fills.select(
            *TIME_ORDER,
            "symbol",
            "price",
            side(),
            add_seconds("ts", seconds).alias("due"),
        ),
        fills,
        ["ts", "price"],
        "mark",
        key="symbol",
        at="due",
        since="ts",
        ties=["partition_no", "seq"],
    )
    return matched.selectExpr(
        "partition_no",
        "seq",
        "symbol",
        "side",
        "price",
        "if(mark.ts > ts, mark.price, NULL) AS later_price",
        "if(side = 'buy', later_price - price, price - later_price) AS markout",
    )


def compute_daily_volatility(trades: DataFrame, seconds: int = 5 * MINUTE) -> DataFrame:
    """Compute realized volatility per symbol and day from intraday close-to-close log returns."""
    previous = F.lag("close").over(Window.partitionBy("symbol", "day").orderBy("start"))
    return (
        filter_fills(trades)
        .groupBy("symbol", utc_day(), floor_time("ts", seconds).alias("start"))
        .agg(closing_price().alias("close"))
        .withColumn("previous", previous)
        .filter("previous IS NOT NULL")
        .withColumn("move", log_return("previous", "close"))
        .groupBy("symbol", "day")
        .agg(
            F.count("*").alias("return_count"),
            F.expr("sqrt(sum(move * move)) AS volatility"),
            F.expr("max(abs(move)) AS largest_move"),
        )
    )


def find_price_outliers(trades: DataFrame, factor: float = 2.0) -> DataFrame:
    """Find trades whose price is invalid or off the symbol's daily median by over ``factor``."""
    quotes = trades.filter("symbol IS NOT NULL AND price IS NOT NULL").select(
        "partition_no", "seq", "symbol", "price", utc_day()
    )
    medians = reusable(
        _compute_lower_medians(quotes.filter(is_valid_price()), ["symbol", "day"])
    )
    reason = (
        F.when(~is_valid_price(), "unusable")
        .when(F.col("price") > F.col("median_price") * factor, "high")
        .when(F.col("price") < F.col("median_price") / factor, "low")
    )
    return (
        lookup_join(quotes, medians, ["symbol", "day"], "left")
        .select(
            "partition_no",
            "seq",
            "symbol",
            "price",
            "median_price",
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )


def compute_ema(trades: DataFrame, alpha: float = 0.1) -> DataFrame:
    """Add the key's exponential moving average, computed in log order, to each price update."""
    ticks = filter_priced_trades(trades).select(
        "partition_no", "seq", "msg_key", "price"
    )
    order = KeyOrder.measure(ticks, ["msg_key"], LOG_ORDER)
    row_alpha = F.when(F.isnull("previous"), 1.0).otherwise(alpha)
    steps = (
        scan(order.label(ticks), order, previous=Lag("price"))
        .withColumns({"factor": 1 - row_alpha, "addend": row_alpha * F.col("price")})
        .drop("previous")
    )
    return linear_recurrence(steps, order).selectExpr(
        *ticks.columns, "after AS smoothed_price"
    )


def _compute_lower_medians(quotes: DataFrame, keys: list[str]) -> DataFrame:
    """Compute exact lower medians from cumulative counts over each group's distinct prices."""
    order = KeyOrder.measure(quotes, keys, ["price"])
    price_counts = quotes.groupBy(*keys, "price").agg(F.count("*").alias("quotes"))
    return (
        scan(price_counts, order, reached=RunningSum("quotes"), total=Total("quotes"))
        .filter("2 * (reached - quotes) < total AND total <= 2 * reached")
        .selectExpr(*keys, "price AS median_price")
    )
