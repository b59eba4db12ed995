"""Approximate aggregations using mergeable sketches whose size is independent of row count."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.market import side, trade_value
from tapeworks.functions.timeline import utc_day
from tapeworks.operators.changelog import drop_null_keys
from tapeworks.plans.trades import complete, filter_fills

PERCENTILES = (50, 90, 99)

# The relative rank error of a quantile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000

# 2^14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14


def quantiles(value: Column) -> Column:
    """Aggregate ``value`` into a ``quantiles`` array of its approximate ``PERCENTILES``."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return F.percentile_approx(value, probabilities, _PERCENTILE_ACCURACY).alias(
        "quantiles"
    )


def quantile_columns(suffix: str = "") -> list[Column]:
    """Expand the ``quantiles`` array into the columns ``p50``, ``p90`` and ``p99``."""
    return [
        F.expr(f"quantiles[{i}] AS p{pct}{suffix}") for i, pct in enumerate(PERCENTILES)
    ]


def estimate_notional_quantiles(trades: DataFrame) -> DataFrame:
    """Estimate quantiles of notional value (price times quantity) per symbol and side."""
    return (
        filter_fills(complete(trades))
        .groupBy("symbol", side())
        .agg(F.count("*").alias("trades"), quantiles(trade_value()))
        .select("symbol", "side", "trades", *quantile_columns())
    )


def estimate_active_keys(log: DataFrame) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct keys in one pass with HLL sketches."""
    # Hash the keys because the sketch ignores empty strings, which are valid keys here.
    sketch = F.hll_sketch_agg(F.xxhash64("msg_key"), _HLL_LG_CONFIG_K)
    daily_sketches = (
        drop_null_keys(log)
        .groupBy(utc_day())
        .agg(F.count("*").alias("records"), sketch.alias("sketch"))
    )

    def estimate_keys_since(day_offset: int) -> Column:
        # An unpartitioned window is safe: the data is already aggregated to one row per day.
        window = Window.orderBy(F.unix_date("day")).rangeBetween(day_offset, 0)
        return F.hll_sketch_estimate(F.hll_union_agg("sketch").over(window))

    return daily_sketches.select(
        "day",
        "records",
        F.hll_sketch_estimate("sketch").alias("keys_day"),
        estimate_keys_since(-6).alias("keys_week"),
        estimate_keys_since(Window.unboundedPreceding).alias("keys_so_far"),
    )
