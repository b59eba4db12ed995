"""Lightweight models of trading activity. Predictive models train only on data before a cutoff."""

from datetime import date, datetime
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeworks.functions.market import when_buy_else, is_buy, signed_quantity
from tapeworks.functions.timeline import HOUR, interval_no, utc_day
from tapeworks.model import TIME_ORDER
from tapeworks.operators.changelog import drop_null_keys
from tapeworks.operators.logistic import fit_logistic
from tapeworks.operators.scan import WindowFunction, Lead, LagArray, scan_by
from tapeworks.plans.prices import closing_price, log_return, opening_price
from tapeworks.plans.trades import complete, filter_fills
from tapeworks.session import collect_bounded, run_concurrently
from tapeworks.sources.folders import materialize

MAX_DAYS = 100_000

# Number of previous prices each price is compared with. Each move is bucketed by how many of
# these relative thresholds it exceeds, from -3 for a steep fall to 3 for a steep rise.
_NUM_LAGS = 3
_MOVE_THRESHOLDS = (0.0, 0.0003, 0.0015)
_MOVE_COLUMNS = [f"move_{lag}" for lag in range(_NUM_LAGS)]
_MOVE_FEATURES = [*_MOVE_COLUMNS, *(f"sign({move})" for move in _MOVE_COLUMNS)]

# Daily exponential decay factors. Keys churn within days, whereas weekly seasonality is
# stable.
_KEY_SHARE_DECAY = 0.75
_WEEKDAY_DECAY = 0.98

# About one initialization in five converges to a poor local optimum, so keep the best of several.
_KMEANS_STARTS = 3
_HOURS = range(24)


def side_scores(trades: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that each trade from ``cutoff`` on is a buy, using only prices.

    Buyers pay the ask and sellers get the bid, so a price above recent prices suggests a buy.
    """
    ticks = _with_lagged_moves(filter_fills(trades))
    ticks = materialize(ticks.select(*TIME_ORDER, "symbol", "buy_sell", *_MOVE_COLUMNS))
    before_cutoff = F.col("ts") < F.lit(cutoff)
    train_ticks = ticks.filter(before_cutoff).filter("buy_sell IN ('B', 'S')")
    p_buy = fit_logistic(train_ticks, _MOVE_FEATURES, is_buy()).alias("p_buy")
    return ticks.filter(~before_cutoff).select(
        "partition_no", "seq", "symbol", "buy_sell", p_buy
    )


def next_move_scores(trades: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability that each trade from ``cutoff`` on is followed by a higher price."""
    ticks = _with_lagged_moves(
        filter_fills(complete(trades)), following=Lead(F.struct("ts", "price"))
    )
    ticks = materialize(
        ticks.select(
            *TIME_ORDER,
            "symbol",
            *_MOVE_COLUMNS,
            when_buy_else(1, -1).alias("direction"),
            F.expr("following.price > price AS went_up"),
            F.expr("following.ts AS known_at"),
        )
    )
    train_ticks = ticks.filter(F.col("known_at") < F.lit(cutoff))
    p_up = fit_logistic(train_ticks, ["direction", *_MOVE_FEATURES], F.col("went_up"))
    test_ticks = ticks.filter(F.col("ts") >= F.lit(cutoff))
    return test_ticks.select(
        "partition_no", "seq", "symbol", "went_up", p_up.alias("p_up")
    )


def price_impact(
    trades: DataFrame, min_hours: int = 10, clip: float = 0.1
) -> DataFrame:
    """Fit a least-squares regression of hourly log return on order flow imbalance per symbol."""
    clipped_return = F.greatest(
        F.lit(-clip), F.least(F.lit(clip), log_return("open", "close"))
    )
    hourly_bars = (
        filter_fills(complete(trades))
        .groupBy("symbol", interval_no("ts", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("trades"),
            (F.sum(signed_quantity()) / F.sum("quantity")).alias("x"),
            opening_price().alias("open"),
            closing_price().alias("close"),
        )
        .filter("trades >= 2")
        .withColumn("y", clipped_return)
    )
    # Compute residuals per row, as sums of squares suffer catastrophic cancellation on a close
    # fit. The window is small: the data is already aggregated to one row per symbol and hour.
    symbol_window = Window.partitionBy("symbol")
    coefficients = {
        "slope": F.regr_slope("y", "x").over(symbol_window),
        "intercept": F.regr_intercept("y", "x").over(symbol_window),
    }
    return (
        hourly_bars.withColumns(coefficients)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("observations"),
            F.first("slope").alias("slope"),
            F.first("intercept").alias("intercept"),
            F.expr("sqrt(avg(pow(y - slope * x - intercept, 2))) AS rmse"),
            F.expr("min(x) < max(x) AS varied"),
        )
        .filter(F.col("varied") & (F.col("observations") >= min_hours))
        .drop("varied")
    )


def cluster_hourly_profiles(
    trades: DataFrame, num_clusters: int = 4, min_trades: int = 20
) -> DataFrame:
    """Cluster symbols with k-means on the distribution of their trades by UTC hour of day."""
    counts_sql = ", ".join(f"count_if(hour = {hour})" for hour in _HOURS)
    profiles = materialize(
        trades.filter("symbol IS NOT NULL")
        .withColumn("hour", F.pmod(interval_no("ts", HOUR), F.lit(len(_HOURS))))
        .groupBy("symbol")
        .agg(F.count("*").alias("trades"), F.expr(f"array({counts_sql}) AS counts"))
        .filter(F.col("trades") >= min_trades)
        .selectExpr(
            "symbol",
            "trades",
            "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
            "transform(counts, count -> count / trades) AS shares",
        )
    )
    if profiles.select("shares").distinct().limit(2).count() < 2:
        # MLlib's k-means fails with fewer than two distinct points.
        assignments = profiles.withColumn("cluster_no", F.lit(0))
    else:
        points = profiles.withColumn("features", array_to_vector("shares"))
        estimators = [
            KMeans(
                k=num_clusters,
                maxIter=100,
                tol=1e-6,
                seed=seed,
                predictionCol="cluster_no",
            )
            for seed in range(_KMEANS_STARTS)
        ]
        models = run_concurrently(
            trades.sparkSession, *(partial(kmeans.fit, points) for kmeans in estimators)
        )
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(points)
    centroid_sql = ", ".join(f"avg(shares[{hour}])" for hour in _HOURS)
    centroids = assignments.groupBy("cluster_no").agg(
        F.expr(f"array({centroid_sql}) AS mean")
    )
    squared_distance_sql = " + ".join(
        f"pow(shares[{hour}] - mean[{hour}], 2)" for hour in _HOURS
    )
    return assignments.join(F.broadcast(centroids), "cluster_no").selectExpr(
        "symbol",
        "trades",
        "peak_hour",
        "cluster_no",
        f"sqrt({squared_distance_sql}) AS distance",
    )


def key_load_forecast(log: DataFrame, first_day: date, days: int = 5) -> DataFrame:
    """Return forecast and actual row counts per known key for ``days`` days from ``first_day``.

    The forecast is the key's recent share of all rows times the expected total for that weekday.
    """
    daily_counts = materialize(
        drop_null_keys(log)
        .groupBy("msg_key", F.datediff(utc_day(), F.lit(first_day)).alias("day_no"))
        .agg(F.count("*").alias("records"))
    )
    history = daily_counts.filter("day_no < 0").groupBy("day_no").sum("records")
    totals = dict(sorted(collect_bounded(history, MAX_DAYS, "days")))
    latest_day = max(totals, default=0)
    weighted_total = sum(
        total * _KEY_SHARE_DECAY ** (latest_day - day) for day, total in totals.items()
    )
    expected_totals = F.lit(
        [_estimate_daily_total(totals, day_no) for day_no in range(days)]
    )

    weighted_sum_sql = f"sum(records * pow({_KEY_SHARE_DECAY}D, {latest_day} - day_no)) FILTER (WHERE day_no < 0)"
    actuals_sql = f"collect_list(struct(day_no, records)) FILTER (WHERE day_no BETWEEN -7 AND {days})"
    return (
        daily_counts.groupBy("msg_key")
        .agg(
            F.expr(f"{weighted_sum_sql} AS recent"),
            F.expr(f"map_from_entries({actuals_sql}) AS seen"),
        )
        .filter("recent IS NOT NULL")
        .select("*", F.posexplode(expected_totals).alias("day_no", "expected"))
        .select(
            "msg_key",
            F.date_add(F.lit(first_day), "day_no").alias("day"),
            F.expr("coalesce(seen[day_no], 0) AS actual"),
            F.expr("coalesce(seen[day_no - 7], 0) AS week_before"),
            (F.col("recent") / weighted_total * F.col("expected")).alias("forecast"),
        )
    )


def _estimate_daily_total(totals: dict[int, int], day_no: int) -> float:
    """Return the decay-weighted mean total for the same weekday, falling back to all days."""
    sample_days = [day for day in totals if (day_no - day) % 7 == 0] or list(totals)
    if not sample_days:
        return 0.0
    latest_day = max(sample_days)
    weights = {day: _WEEKDAY_DECAY ** (latest_day - day) for day in sample_days}
    return sum(totals[day] * weight for day, weight in weights.items()) / sum(
        weights.values()
    )


def _with_lagged_moves(
    ticks: DataFrame, **extra_functions: WindowFunction
) -> DataFrame:
    """Add bucketed moves relative to the symbol's lagged prices, or 0 where a lag is missing."""
    moves = {}
    for lag, name in enumerate(_MOVE_COLUMNS):
        change = f"price / recent[{lag}] - 1"
        bucket = " + ".join(
            f"int(abs({change}) > {threshold}D)" for threshold in _MOVE_THRESHOLDS
        )
        moves[name] = F.expr(
            f"if(size(recent) > {lag}, int(sign({change})) * ({bucket}), 0)"
        )
    lagged_prices = LagArray("price", _NUM_LAGS)
    return scan_by(
        ticks, ["symbol"], TIME_ORDER, recent=lagged_prices, **extra_functions
    ).withColumns(moves)
