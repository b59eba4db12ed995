"""Price tables, feeds and statistics from the trade log."""

from pyspark.sql import DataFrame, SparkSession

from tapeworks.plans import prices
from tapeworks.plans.trades import to_price_records
from tapeworks.sources.folders import get_or_create_folder
from tapeworks.sources.inputs import read_table, stream_table
from tapeworks.sources.outputs import SnapshotTable
from tapeworks.streaming import activity, tables
from tapeworks.streaming.job import build_append_job


def trade_price_feed(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream one price record per keyed trade, without conflation.

    This is the full feed, for consumers that need every tick. Prices are not validated, so
    duplicate, negative and NaN prices all pass through.
    """
    feed_df = to_price_records(stream_table(spark, data_dir, "trades"))
    return (
        build_append_job(feed_df, get_or_create_folder(spark, job_dir))
        .drain()
        .output.read()
    )


def latest_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest trade price for each key in log order.

    Trade side and event time do not affect the ordering. Incomplete trades and null keys are
    excluded. Prices are not validated; use ``price_outliers`` to find invalid ones.
    """
    latest_df = prices.latest(read_table(spark, data_dir, "trades"))
    return latest_df.select("msg_key", "partition_no", "seq", "ts", "symbol", "price")


def latest_prices_by_symbol(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Stream trades, including those with null keys, into a table of latest prices by symbol.

    A symbol's trades span multiple partitions, so they are ordered by event time and a late trade
    never overwrites a newer one. ``original_key`` is the message key of the latest trade.
    """
    trades_df = stream_table(spark, data_dir, "trades")
    return (
        tables.maintain_prices_by_symbol(
            trades_df, get_or_create_folder(spark, job_dir)
        )
        .drain()
        .output.read()
    )


def coalesced_price_changes(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a conflated price feed with at most one change per key every 30 seconds.

    Dropping intermediate ticks reduces load on slow consumers. Each arrival-time window emits its
    last trade, unless the symbol and price are unchanged. A key's final price is always included.
    """
    feed_df = prices.conflate_price_changes(read_table(spark, data_dir, "trades"))
    return SnapshotTable(get_or_create_folder(spark, out_dir)).replace(feed_df).read()


def stream_price_bars(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Aggregate the trade stream into five-minute OHLC bars per symbol.

    Each bar has the open, high, low and close in event-time order, plus the fill count, ``volume``
    and ``vwap``. Late trades update existing bars, and a batch rewrites only the bars it changes.
    """
    trades_df = stream_table(spark, data_dir, "trades")
    return (
        activity.price_bars(trades_df, get_or_create_folder(spark, job_dir))
        .drain()
        .output.read()
    )


def hourly_price_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each key's latest price on the hour, forward-filling for up to one day.

    A regular grid makes keys that trade at different times comparable. ``price_ts`` is the source
    trade's timestamp, and ``carried`` flags prices that are at least one hour old.
    """
    return prices.resample_hourly(read_table(spark, data_dir, "trades"))


def smoothed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an exponential moving average per key, a more stable mark than the last trade.

    ``smoothed_price`` is seeded with the first valid price and updated for each subsequent one in
    log order, using a smoothing factor of 0.1 regardless of elapsed time.
    """
    return prices.compute_ema(read_table(spark, data_dir, "trades"))


def trailing_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trade with its symbol's trailing five-minute VWAP.

    VWAP is a standard execution benchmark. Both window bounds are inclusive, so the window contains
    the trade itself and all fills with the same timestamp. ``window_trades`` and ``window_qty`` are
    the window's fill count and volume.
    """
    return prices.compute_trailing_vwap(read_table(spark, data_dir, "trades"))


def trade_markouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each trade's five-minute markout (gain per unit).

    ``later_price`` comes from the symbol's last fill in the five minutes after the trade. A buy
    gains if it is higher and a sell if it is lower. ``markout`` is null if there is no such fill.
    """
    return prices.compute_markouts(read_table(spark, data_dir, "trades"))


def realized_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily realized volatility per symbol from five-minute closes.

    ``volatility`` is the square root of the sum of squared intraday log returns and is not
    annualized. Intervals without fills are skipped, and days with only one close are omitted.
    """
    return prices.compute_daily_volatility(read_table(spark, data_dir, "trades"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades with invalid or outlier prices that would corrupt a price table.

    ``reason`` is ``unusable``, ``high`` (more than double ``median_price``) or ``low`` (less than
    half). ``median_price`` is the exact lower median of the symbol's valid prices that day. Unlike
    the mean, it is robust to errors such as a misplaced decimal point.
    """
    return prices.find_price_outliers(read_table(spark, data_dir, "trades"))
