"""Test the generic operators against plain Python references across key slice boundaries."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tapeworks.operators import scan as folds
from tapeworks.operators.components import connected_components
from tapeworks.operators.joins import (
    asof_join,
    grid_salted_join,
    lookup_join,
    prefilter_by_keys,
)
from tapeworks.operators.recurrence import linear_recurrence
from tapeworks.operators.scan import scan
from tapeworks.operators.skew import SLICE_COLUMN, KeyOrder, get_salt_count
from tapeworks.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    SMALL_INPUT_BYTES,
    session_defaults,
)

KEYS = ["hot", "hot", "hot", None, "", "a"]


def generate_series_rows(seed, size=300):
    """Generate synthetic ``(key, seq, value, sparse)`` rows, where ``sparse`` is mostly null."""
    rng = random.Random(seed)
    values = [rng.randint(-50, 50) for _ in range(size)]
    return [
        (rng.choice(KEYS), seq, value, value if rng.random() < 0.1 else None)
        for seq, value in enumerate(values)
    ]


def make_arbitrary_order(spark, seed, num_boundaries):
    """Build a KeyOrder whose random boundaries may repeat, be out of range or leave empty slices."""
    rng = random.Random(seed)
    keys_df = spark.createDataFrame([("hot",), (None,), ("absent",)], "key string")
    hashes = [key_hash for (key_hash,) in keys_df.select(F.xxhash64("key")).collect()]
    boundaries = [
        (rng.choice(hashes), rng.randint(-20, 320)) for _ in range(num_boundaries)
    ]
    return KeyOrder(("key",), ("seq",), tuple(sorted(boundaries)))


@pytest.mark.parametrize("fences", [0, 1, 2, 7, 8, 400])
def test_scan_results_are_independent_of_slice_boundaries(spark, fences):
    rows = generate_series_rows(seed=fences)
    result_df = scan(
        spark.createDataFrame(rows, "key string, seq long, value int, sparse int"),
        make_arbitrary_order(spark, fences, fences),
        running_sum=folds.RunningSum("sparse"),
        remaining_sum=folds.ReverseRunningSum("sparse"),
        total=folds.Total("sparse"),
        running_max=folds.RunningMax("sparse"),
        remaining_max=folds.ReverseRunningMax("sparse"),
        previous=folds.Lag("value"),
        following=folds.Lead("value"),
        recent=folds.LagArray("value", 3),
    )
    result_df = scan(
        result_df,
        make_arbitrary_order(spark, 1, fences),
        last_known=folds.LastNonNull("sparse"),
    )

    def aggregate_non_null(agg_func, frame_rows):
        non_null_values = [sparse for *_, sparse in frame_rows if sparse is not None]
        return agg_func(non_null_values) if non_null_values else None

    expected = []
    for row in rows:
        key_rows = [other for other in rows if other[0] == row[0]]
        index = key_rows.index(row)
        previous_values = [other[2] for other in reversed(key_rows[:index])]
        expected.append(
            (
                *row,
                aggregate_non_null(sum, key_rows[: index + 1]),
                aggregate_non_null(sum, key_rows[index:]),
                aggregate_non_null(sum, key_rows),
                aggregate_non_null(max, key_rows[: index + 1]),
                aggregate_non_null(max, key_rows[index:]),
                next(iter(previous_values), None),
                next((other[2] for other in key_rows[index + 1 :]), None),
                previous_values[:3],
                aggregate_non_null(list.pop, key_rows[: index + 1]),
            )
        )
    assert sorted(map(tuple, result_df.collect()), key=lambda row: row[1]) == expected


@pytest.mark.parametrize("fences", [0, 3, 400])
def test_linear_recurrence_is_independent_of_slice_boundaries(
    spark, as_if_large, fences
):
    rows = [
        (key, seq, abs(value % 12) / 10, float(value))
        for key, seq, value, _ in generate_series_rows(fences)
    ]
    steps_df = spark.createDataFrame(
        rows, "key string, seq long, factor double, addend double"
    )
    actual = linear_recurrence(
        steps_df, make_arbitrary_order(spark, fences, fences)
    ).collect()

    state, expected = Counter(), {}
    for key, seq, factor, addend in rows:
        expected[seq] = state[key] = factor * state[key] + addend
    assert {row.seq: row.after for row in actual} == pytest.approx(expected, rel=1e-9)


def test_hot_key_is_split_evenly_despite_tied_timestamps(spark):
    df = spark.range(3_000_000).selectExpr(
        "if(id % 3 = 0, -1, id % 5000) AS key", "0 AS ts", "id"
    )
    order = KeyOrder.measure(df, ["key"], ["ts", "id"])
    slice_sizes_df = order.label(df).groupBy("key", SLICE_COLUMN).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 200_000
    assert slice_sizes_df.filter("key >= 0").count() == 5000
    salt_counts_df = df.select(F.col("key") < 0, get_salt_count(df, ["key"])).distinct()
    (_, regular_key_salts), (_, hot_key_salts) = sorted(salt_counts_df.collect())
    assert regular_key_salts == 1 and hot_key_salts >= 8


def test_key_within_per_core_share_is_split_only_above_hot_key_threshold(spark):
    df = spark.range(16 * 400_000).selectExpr("id % 16 AS key", "id")
    with session_defaults(spark, {SMALL_INPUT_BYTES.key: "1"}):
        assert not KeyOrder.measure(df, ["key"], ["id"]).fences
        with session_defaults(spark, {HOT_KEY_ROWS.key: "100000"}):
            assert KeyOrder.measure(df, ["key"], ["id"]).fences


def test_slice_count_is_bounded_for_large_inputs(spark, as_if_large):
    df = spark.range(200_000).withColumn("key", F.lit(0))
    assert 32 <= len(KeyOrder.measure(df, ["key"], ["id"]).fences) <= 64


def test_asof_join_matches_brute_force_search(spark, as_if_large):
    lookups = [(key, seq, value) for key, seq, value, _ in generate_series_rows(1)]
    versions = [
        (key, seq, value) for key, seq, value, _ in generate_series_rows(2, size=25)
    ]
    joined_df = asof_join(
        spark.createDataFrame(lookups, "name string, seq long, ts int"),
        spark.createDataFrame(versions, "msg_key string, seq long, valid_from int"),
        ["valid_from", "seq"],
        "found",
        ties=["seq"],
        lookup_key=F.col("name"),
    )

    def find_version_asof(name, ts):
        candidates = [
            (valid_from, seq)
            for key, seq, valid_from in versions
            if key == name and valid_from <= ts
        ]
        return max(candidates) if candidates and name is not None else None

    expected = {seq: find_version_asof(name, ts) for name, seq, ts in lookups}
    assert {row.seq: row.found for row in joined_df.collect()} == expected


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_join_uses_salting_when_too_large_to_broadcast(
    spark, as_if_large, no_broadcast, how
):
    rows = [(key, value) for key, _, value, _ in generate_series_rows(3)]
    lookup = {"hot": 1, "": 2, None: 3, "unused": 4}
    joined_df = lookup_join(
        spark.createDataFrame(rows, "msg_key string, value int"),
        spark.createDataFrame(lookup.items(), "msg_key string, found int"),
        how=how,
    )
    expected = [
        (key, value, None if key is None else lookup.get(key)) for key, value in rows
    ]
    assert Counter(joined_df.collect()) == Counter(
        row for row in expected if how == "left" or row[2]
    )
    plan = joined_df._jdf.queryExecution().executedPlan().toString()
    assert "_salt" in plan and "Broadcast" not in plan


def test_grid_salted_join_emits_each_pair_once_with_skew_on_either_side(
    spark, as_if_large
):
    left = [
        *enumerate(["both"] * 40 + ["left"] * 40 + ["right", "neither", "alone", None])
    ]
    right = [*enumerate(["both"] * 30 + ["right"] * 30 + ["left", "neither", None])]
    joined_df = grid_salted_join(
        spark.createDataFrame(left, "one int, key string"),
        spark.createDataFrame(right, "other int, key string"),
        ["key"],
    )
    expected = [
        (key, i, j)
        for i, key in left
        for j, right_key in right
        if key and key == right_key
    ]
    assert sorted(joined_df.collect()) == sorted(expected)


def test_prefilter_applies_broadcast_threshold_to_distinct_keys(spark, as_if_large):
    batch_df = spark.range(100_000).selectExpr("id % 2 AS id")
    with session_defaults(spark, {BROADCAST_BYTES.key: "1000"}):
        assert prefilter_by_keys(spark.range(100), batch_df, ["id"]).count() == 2


def test_prefilter_keeps_rows_matching_batch_keys(spark, as_if_large):
    history_df = spark.range(100)
    assert sorted(
        prefilter_by_keys(history_df, spark.range(98, 105), ["id"]).collect()
    ) == [(98,), (99,)]


def test_prefilter_is_skipped_when_batch_is_too_large(spark, as_if_large, no_broadcast):
    history_df = spark.range(100)
    assert prefilter_by_keys(history_df, spark.range(5), ["id"]) is history_df


def test_connected_components_handles_chain_star_and_cycle(spark):
    chain = random.Random(1).sample(range(100, 400), 300)
    components = {100: chain, 500: range(500, 550), 1: [1, 2, 3]}
    edges = [*zip(chain, chain[1:]), *((525, leaf) for leaf in components[500])]
    edges += [(1, 2), (2, 3), (3, 1), (2, 1), (7, 7), (8, None)]
    result_df = connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    expected = [(node, root) for root, nodes in components.items() for node in nodes]
    assert sorted(result_df.collect()) == sorted(expected)
