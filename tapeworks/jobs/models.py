"""Estimation and modeling jobs. Predictors train before ``cutoff`` and predict from it onward."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from tapeworks.plans import estimates, models
from tapeworks.sources.inputs import read_table

CUTOFF = datetime(2025, 3, 24, tzinfo=timezone.utc)


def learn_trade_side(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that each trade is a buy, for imputing invalid side codes.

    Trains a logistic regression on fills labeled ``B`` or ``S``, using recent price moves as
    features. Each fill from ``cutoff`` onward gets a ``p_buy`` independent of its own side code.
    """
    return models.side_scores(read_table(spark, data_dir, "trades"), cutoff)


def learn_next_price_move(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Predict the probability that the next trade in the same symbol has a higher price.

    Helps prioritize opportunities. ``p_up`` comes from a logistic regression on the fill's side and
    preceding price moves. ``went_up`` is the observed outcome, or null for a symbol's last fill.
    """
    return models.next_move_scores(read_table(spark, data_dir, "trades"), cutoff)


def forecast_key_load(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Forecast trade counts per key for the next five days to detect emerging hot keys.

    ``forecast`` is the key's recent share of all trades multiplied by the typical total for that
    weekday. The ``actual`` and ``week_before`` counts are included for comparison.
    """
    return models.key_load_forecast(
        read_table(spark, data_dir, "trades"), cutoff.date()
    )


def fit_price_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress hourly returns on order flow imbalance for each symbol.

    Each hour with at least two fills is one observation: net buy volume as a fraction of total
    volume, and the log return clipped to +/-0.1. Returns the least-squares ``slope``,
    ``intercept`` and ``rmse`` for symbols with at least ten observations.
    """
    return models.price_impact(read_table(spark, data_dir, "trades"))


def cluster_trading_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by intraday trading profile.

    Clusters show which markets a symbol follows and when its load peaks. A profile is the fraction
    of a symbol's trades in each UTC hour and requires at least twenty trades. ``distance`` is
    measured from the profile to its cluster centroid.
    """
    return models.cluster_hourly_profiles(read_table(spark, data_dir, "trades"))


def approx_trade_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate notional value quantiles per symbol and side.

    Useful for setting size limits. Notional value is price times quantity. ``p50``, ``p90`` and
    ``p99`` are observed values with a rank error of at most 0.1%.
    """
    return estimates.estimate_notional_quantiles(read_table(spark, data_dir, "trades"))
