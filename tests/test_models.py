"""Compare approximate aggregates with exact results and evaluate models on held-out data."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tapeworks.jobs import audits, models, opportunities
from tapeworks.jobs.definitions import with_shared_ctes
from tapeworks.jobs.models import CUTOFF
from tapeworks.plans import estimates
from tapeworks.plans.models import key_load_forecast, next_move_scores, side_scores
from tapeworks.sources.inputs import read_table
from tests import desk
from tests.comparing import assert_same_rows, run_sql

SCORING_FILTER = f"ts >= TIMESTAMPTZ '{CUTOFF}'"


@pytest.fixture(params=["sample", "awkward"])
def any_data(request, sample_data, awkward_data):
    return sample_data("0.01") if request.param == "sample" else awkward_data


def run_reference_query(query, data_dir):
    return run_sql(with_shared_ctes(query), data_dir)


def compute_roc_auc(scores, labels):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (~labels).sum()
    )


def assert_quantiles_near(quantiles, sorted_values, tolerance):
    for percentile, estimate in zip(estimates.PERCENTILES, quantiles, strict=True):
        min_rank = bisect_left(sorted_values, estimate) + 1
        max_rank = bisect_right(sorted_values, estimate)
        max_error = tolerance * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - max_error
            <= percentile / 100 * len(sorted_values)
            <= max_rank + max_error
        )


def test_trade_value_quantiles_are_within_rank_tolerance(spark, any_data):
    groups = run_reference_query(
        """SELECT symbol, if(buy_sell = 'B', 'buy', 'sell') AS side,
                  list_sort(list(price * quantity)) AS amounts
           FROM fills WHERE buy_sell IS NOT NULL GROUP BY ALL""",
        any_data,
    ).to_pylist()
    actual = {
        row[:2]: row
        for row in models.approx_trade_value_quantiles(spark, any_data).collect()
    }
    assert len(actual) == len(groups)
    for group in groups:
        row = actual[group["symbol"], group["side"]]
        assert row.trades == len(group["amounts"])
        assert_quantiles_near([row.p50, row.p90, row.p99], group["amounts"], 0.002)


def test_staleness_quantiles_are_within_rank_tolerance(spark, any_data):
    days = run_reference_query(
        """SELECT day, list_sort(list(epoch_us(ts) - epoch_us(valid_from))) AS ages
           FROM timely_matches GROUP BY day ORDER BY day""",
        any_data,
    ).to_pylist()
    actual = sorted(opportunities.approx_position_staleness(spark, any_data).collect())
    for row, day in zip(actual, days, strict=True):
        assert (row.day, row.opportunities) == (day["day"], len(day["ages"]))
        assert row.max_age == day["ages"][-1]
        assert_quantiles_near(
            [row.p50_age, row.p90_age, row.p99_age], day["ages"], 0.002
        )


def test_active_key_estimates_are_close_to_exact_distinct_counts(spark, any_data):
    days = run_reference_query(
        """SELECT CAST(ts AS DATE) AS day, count(*) AS records, list(DISTINCT msg_key) AS keys
           FROM trades WHERE msg_key IS NOT NULL GROUP BY day ORDER BY day""",
        any_data,
    ).to_pylist()
    actual = sorted(audits.approx_active_keys(spark, any_data).collect())
    for row, day in zip(actual, days, strict=True):
        assert (row.day, row.records) == (day["day"], day["records"])
        for estimate, window_days in [
            (row.keys_day, 1),
            (row.keys_week, 7),
            (row.keys_so_far, 999),
        ]:
            window_keys = [
                other["keys"]
                for other in days
                if 0 <= (row.day - other["day"]).days < window_days
            ]
            assert estimate == pytest.approx(len(set().union(*window_keys)), rel=0.03)


def test_active_key_estimate_stays_accurate_when_cardinality_exceeds_sketch_size(spark):
    df = spark.range(400_000).selectExpr(
        "string(id) AS msg_key", "timestamp_seconds(id) AS ts"
    )
    assert max(
        estimates.estimate_active_keys(df).collect()
    ).keys_so_far == pytest.approx(400_000, rel=0.03)


def test_all_valid_trades_at_or_after_cutoff_are_scored(spark, any_data):
    sides_df = models.learn_trade_side(spark, any_data).where("p_buy BETWEEN 0 AND 1")
    sides_sql = (
        f"SELECT partition_no, seq, symbol, buy_sell FROM fills WHERE {SCORING_FILTER}"
    )
    assert_same_rows(
        sides_df.drop("p_buy").toArrow(), run_reference_query(sides_sql, any_data)
    )

    moves_df = models.learn_next_price_move(spark, any_data).where(
        "p_up BETWEEN 0 AND 1"
    )
    moves_sql = f"""
        SELECT partition_no, seq, symbol,
               lead(price) OVER (PARTITION BY symbol ORDER BY ts, partition_no, seq) > price
                   AS went_up
        FROM fills WHERE buy_sell IS NOT NULL QUALIFY {SCORING_FILTER}"""
    assert_same_rows(
        moves_df.drop("p_up").toArrow(), run_reference_query(moves_sql, any_data)
    )


def test_trade_side_model_exceeds_auc_threshold_on_holdout(spark, sample_data):
    scores = models.learn_trade_side(spark, sample_data("0.01"))
    scores = scores.where("buy_sell IN ('B', 'S')").toPandas()
    assert compute_roc_auc(scores.p_buy, scores.buy_sell == "B") > 0.75


def test_price_move_model_exceeds_auc_threshold_on_holdout(spark, sample_data):
    scores = models.learn_next_price_move(spark, sample_data("0.01"))
    scores = scores.where("went_up IS NOT NULL").toPandas()
    assert compute_roc_auc(scores.p_up, scores.went_up) > 0.6


def test_side_scores_have_no_label_leakage(spark, awkward_data):
    trades_df = read_table(spark, awkward_data, "trades")
    masked_df = trades_df.withColumn(
        "buy_sell", F.when(F.col("ts") < F.lit(CUTOFF), F.col("buy_sell"))
    )
    scores_df, masked_scores_df = (
        side_scores(df, CUTOFF).drop("buy_sell") for df in (trades_df, masked_df)
    )
    assert_same_rows(scores_df.toArrow(), masked_scores_df.toArrow())


@pytest.mark.parametrize("score", [side_scores, next_move_scores])
def test_scores_have_no_lookahead_bias(spark, awkward_data, as_if_large, score):
    trades_df = read_table(spark, awkward_data, "trades")
    truncated_df = trades_df.where(F.col("ts") < F.lit(CUTOFF + timedelta(minutes=5)))
    truncated_scores, full_scores = (
        set(score(df, CUTOFF).drop("went_up").collect())
        for df in (truncated_df, trades_df)
    )
    assert truncated_scores and truncated_scores < full_scores


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_data):
    forecast_pdf = models.forecast_key_load(spark, sample_data("0.01")).toPandas()
    errors = (
        forecast_pdf[["forecast", "week_before"]]
        .sub(forecast_pdf.actual, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast < 0.9 * errors.week_before


def test_forecast_covers_known_keys_without_lookahead_bias(spark, any_data):
    forecast_df = models.forecast_key_load(spark, any_data).where(
        "forecast BETWEEN 0 AND 1e9"
    )
    counts_sql = f"""
        WITH daily AS (
            SELECT msg_key, CAST(ts AS DATE) AS day, count(*) AS n FROM trades GROUP BY ALL
        )
        SELECT k.msg_key, k.day, coalesce(a.n, 0) AS actual, coalesce(b.n, 0) AS week_before
        FROM (SELECT DISTINCT msg_key, DATE '{CUTOFF.date()}' + unnest([0, 1, 2, 3, 4]) AS day
              FROM trades WHERE msg_key IS NOT NULL AND NOT {SCORING_FILTER}) k
        LEFT JOIN daily a ON a.msg_key = k.msg_key AND a.day = k.day
        LEFT JOIN daily b ON b.msg_key = k.msg_key AND b.day = k.day - 7"""
    assert_same_rows(
        forecast_df.drop("forecast").toArrow(),
        run_reference_query(counts_sql, any_data),
    )

    train_df = read_table(spark, any_data, "trades").where(F.col("ts") < F.lit(CUTOFF))
    train_only_forecast_df = key_load_forecast(train_df, CUTOFF.date())
    assert_same_rows(
        train_only_forecast_df.drop("actual").toArrow(),
        forecast_df.drop("actual").toArrow(),
    )


def get_clusters_with_profiles(spark, data_dir):
    """Return the cluster assignments and exact hourly trade counts, aligned by symbol."""
    hours = run_reference_query(
        "SELECT symbol, hour(ts) AS hour FROM trades", data_dir
    ).to_pandas()
    counts = (
        hours.value_counts()
        .unstack(fill_value=0)
        .reindex(columns=range(24), fill_value=0)
    )
    counts = counts[counts.sum(axis=1) >= 20]
    clusters = (
        models.cluster_trading_profiles(spark, data_dir).toPandas().set_index("symbol")
    )
    assert sorted(clusters.index) == sorted(counts.index)
    return clusters.loc[counts.index], counts


def test_symbols_are_assigned_to_nearest_centroid(spark, any_data):
    clusters, counts = get_clusters_with_profiles(spark, any_data)
    assert list(clusters.trades) == list(counts.sum(axis=1))
    assert list(clusters.peak_hour) == list(counts.idxmax(axis=1))
    profiles = counts.div(clusters.trades, axis=0)
    centroids = profiles.groupby(clusters.cluster_no).mean()
    assert set(centroids.index) <= {0, 1, 2, 3}
    min_distances = np.min(
        [
            np.linalg.norm(profiles - centroid, axis=1)
            for centroid in centroids.to_numpy()
        ],
        axis=0,
    )
    np.testing.assert_allclose(clusters.distance, min_distances, atol=1e-12)


def test_clusters_explain_most_of_the_variance(spark, sample_data):
    clusters, counts = get_clusters_with_profiles(spark, sample_data("0.01"))
    profiles = counts.div(clusters.trades, axis=0)
    assert (clusters.distance**2).sum() < 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_single_profile_forms_one_cluster(spark, tmp_path):
    data_dir = desk.write(
        tmp_path, trades=[desk.trade(seq, 3600, "A") for seq in range(20)]
    )
    assert models.cluster_trading_profiles(spark, data_dir).collect() == [
        ("A", 20, 1, 0, 0.0)
    ]
