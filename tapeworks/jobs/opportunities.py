"""Jobs that join trades to positions and report on the resulting opportunities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeworks.functions.timeline import HOUR
from tapeworks.operators.changelog import materialize_changelog
from tapeworks.plans import opportunities
from tapeworks.sources.folders import get_or_create_folder
from tapeworks.sources.inputs import read_table, read_tables, stream_table
from tapeworks.streaming import enrichment


def snapshot_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trade to the current position for its key.

    This is what the application would publish if it replayed all stored trades now. The join key is
    the message key, not the symbol. Incomplete trades and trades with no position are dropped.
    """
    return opportunities.match_at_log_end(*_read_logs(spark, data_dir))


def asof_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each trade to the position in effect at its event time.

    Unlike the live lookup, the result is independent of arrival order, so it suits audits and
    backtests. A position effective exactly at the trade's timestamp matches. Incomplete trades and
    trades whose position is missing or deleted are dropped.
    """
    return opportunities.match_at_trade_time(*_read_logs(spark, data_dir))


def opportunities_with_grace(
    spark: SparkSession, data_dir: str, grace_seconds: int = HOUR
) -> DataFrame:
    """Join as in ``asof_opportunities``, with a grace period for unmatched trades.

    A key's first position often lags its first trades, leaving them unmatched. These trades fall
    back to the first position that takes effect within ``grace_seconds``. ``waited_micros`` records
    the lag, showing how many matches a given delay in the live job would recover.
    """
    return opportunities.match_with_grace_period(
        *_read_logs(spark, data_dir), grace_seconds
    )


def opportunities_by_symbol(
    spark: SparkSession, data_dir: str, job_dir: str | None = None
) -> DataFrame:
    """Join the trade stream to current positions on symbol, recovering incorrectly keyed trades.

    Positions are a static snapshot loaded before the stream starts. ``key_differs`` flags trades
    whose key is null or differs from their symbol, which a lookup by key would miss or mismatch.
    """
    job = enrichment.enrich_from_snapshot(
        stream_table(spark, data_dir, "trades"),
        get_or_create_folder(spark, job_dir),
        materialize_changelog(
            read_table(spark, data_dir, "positions"), opportunities.HOLDING_COLUMNS
        ),
        lookup_key=F.col("symbol"),
    )
    enriched_df = job.drain().output.read()
    return enriched_df.drop("ts").withColumn(
        "key_differs", F.expr("NOT msg_key <=> symbol")
    )


def unmatched_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trades with no position at their event time, along with the reason.

    The lookup silently drops these trades. Together with ``asof_opportunities``, they account for
    all complete trades. ``reason`` is ``no_key``, ``unknown_key`` (never in the changelog),
    ``not_yet`` or ``deleted``.
    """
    return opportunities.find_unmatched_trades(*_read_logs(spark, data_dir))


def replay_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily opportunities that a replay against final positions would change, lose or gain.

    Check this before resetting the application's offsets, since a replay joins historical trades to
    the current table. Each keyed trade is classified as ``unchanged``, ``changed``, ``lost``,
    ``gained`` or ``never_matched`` by comparing its as-of and current position price and quantity.
    """
    return opportunities.compute_match_drift(*_read_logs(spark, data_dir))


def daily_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the gap between trade price and booked position price by key, day and side.

    Includes only opportunities where both prices are valid. ``above`` and ``below`` count trades on
    each side of the booked price; ``mean_gap`` and ``max_gap`` are unsigned gaps relative to it.
    """
    return opportunities.compute_daily_price_gaps(*_read_logs(spark, data_dir))


def top_opportunities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 keys per day, ranked by their highest-impact opportunity.

    ``impact`` is the absolute difference between the trade price and booked price, multiplied by
    the position size. Each key has at most one rank (``place``) per day. Ties are broken by lowest
    partition and offset.
    """
    return opportunities.rank_daily_opportunities(*_read_logs(spark, data_dir))


def approx_position_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily age percentiles for the positions matched to trades.

    Increasing ages indicate a stalled position feed. Age is the time in microseconds from the
    position's effective time to the trade. Percentiles have a rank error of at most 0.1%; the count
    and ``max_age`` are exact.
    """
    return opportunities.estimate_daily_staleness(*_read_logs(spark, data_dir))


def _read_logs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "trades", "positions")
