"""Streaming alerting and monitoring jobs over the stored logs.

Each job processes its backlog in bounded micro-batches. Rerunning with the same ``job_dir``
processes only new data. Where supported, ``min_batches`` sets a minimum number of micro-batches,
with a restart after each.
"""

from pyspark.sql import DataFrame, SparkSession

from tapeworks.sources.folders import get_or_create_folder
from tapeworks.sources.inputs import stream_table
from tapeworks.streaming import activity, changes, delivery, surveillance
from tapeworks.streaming.replay import run_in_log_order


def stream_drop_resends(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    min_batches: int | None = None,
) -> DataFrame:
    """Remove duplicate trades caused by at-least-once delivery.

    Rows that differ only by offset are duplicates, and the first is kept. Duplicates are detected
    however late they arrive. All other rows are retained, including incomplete ones.
    """
    job = run_in_log_order(
        delivery.drop_resends_over_history,
        spark,
        data_dir,
        "trades",
        job_dir,
        min_batches,
    )
    return job.output.read()


def stream_price_jumps(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    min_batches: int | None = None,
) -> DataFrame:
    """Alert on trades that move their key's price by more than 5%.

    Each valid price is compared with the previous one in log order, regardless of its age. Alerts
    include both prices and the ``direction`` (``up`` or ``down``).
    """
    return run_in_log_order(
        changes.price_jumps, spark, data_dir, "trades", job_dir, min_batches
    ).output.read()


def stream_position_limit_alerts(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    min_batches: int | None = None,
) -> DataFrame:
    """Alert when a position exceeds 10,000 units and when it returns within the limit.

    The limit applies to both long and short positions. A key's alerts alternate between ``breach``
    and ``clear``. A delete clears a breach, and updates with a null quantity are ignored.
    """
    job = run_in_log_order(
        changes.limit_alerts, spark, data_dir, "positions", job_dir, min_batches
    )
    return job.output.read()


def stream_side_imbalance(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Compute buy/sell imbalance per key over one-hour windows sliding every 15 minutes.

    ``imbalance`` is buy volume minus sell volume, divided by their sum: 1 for all buys and -1 for
    all sells. A late trade updates all four windows that contain it.
    """
    trades_df = stream_table(spark, data_dir, "trades")
    return (
        activity.side_imbalance(trades_df, get_or_create_folder(spark, job_dir))
        .drain()
        .output.read()
    )


def stream_trading_bursts(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Sessionize trades per key, splitting on inactivity gaps longer than five minutes.

    Each session has its first and last timestamps, trade count, buy count and volume. Open
    sessions are included, and a late trade that bridges two sessions merges them.
    """
    trades_df = stream_table(spark, data_dir, "trades")
    return (
        activity.bursts(trades_df, get_or_create_folder(spark, job_dir))
        .drain()
        .output.read()
    )


def approx_hot_keys(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """The keys with about half a percent of the trades or more, with estimated counts.

    These are the keys that overload a partition. A sketch of fixed size finds them, however many
    keys there are; ``est_records`` is off by under 0.03% of the exact ``total_records``.
    """
    trades_df = stream_table(spark, data_dir, "trades")
    return (
        activity.track_hot_keys(trades_df, get_or_create_folder(spark, job_dir))
        .drain()
        .output.read()
    )


def stream_buy_sell_crosses(
    spark: SparkSession,
    data_dir: str,
    job_dir: str | None = None,
    min_batches: int | None = None,
) -> DataFrame:
    """Detect offsetting trades within two seconds of each other, a sign of wash trading.

    Each row pairs a buy and a sell with the same key, price and quantity. ``gap_micros`` is the
    sell time minus the buy time. A trade can appear in multiple pairs, and late trades still match.
    """
    job = run_in_log_order(
        surveillance.crosses_over_history,
        spark,
        data_dir,
        "trades",
        job_dir,
        min_batches,
    )
    return job.output.read()


def stream_unbooked_trades(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Alert on trades with no position update within the following hour.

    A trade is booked by any position record with the same key, including a tombstone, timestamped
    between the trade time and ``due_ts``. If that record arrives late, the alert is retracted.
    Unbooked trades whose deadline has not yet passed are also included.
    """
    streams = [
        stream_table(spark, data_dir, table) for table in ("trades", "positions")
    ]
    return (
        surveillance.unbooked_trades(*streams, get_or_create_folder(spark, job_dir))
        .drain()
        .output.read()
    )
