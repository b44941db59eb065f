"""Test the skew-safe operators against standard window functions and Python reference implementations."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_sort, asc, col, collect_list, desc, lead

from clickmart.operators.components import connected_components
from clickmart.operators.linear import solve_linear_systems
from clickmart.operators.pairs import find_frequent_pairs
from clickmart.operators.sequences import (
    merge_intervals,
    max_sliding_window_count,
    with_next_value,
    with_running_aggregates,
    with_prefix_sum,
)
from tests.compare import assert_rows

START = datetime(2025, 1, 6)
LINKS_SCHEMA = "state string, next string, weight double"
CONSTANTS_SCHEMA = "system string, state string, constant double"


@pytest.fixture(scope="module")
def timeline(spark):
    """Return events with one hot key and many small keys, including tied timestamps and null values."""
    rng = random.Random(0)
    rows = [
        (
            rng.choice(["hot", f"key{rng.randrange(60)}"]),
            START + timedelta(seconds=rng.randrange(400) * 30),
            row_id,
            rng.choice([None, rng.randrange(-9, 10)]),
        )
        for row_id in range(600)
    ]
    return spark.createDataFrame(
        rows, "key string, time timestamp_ntz, id bigint, value bigint"
    ).cache()


def test_with_next_value_matches_lead(timeline):
    expected_df = timeline.withColumn(
        "next", lead("value").over(Window.partitionBy("key").orderBy("time", "id"))
    )
    assert_rows(
        with_next_value(timeline, "key", ["time", "id"], "next", col("value")),
        expected_df,
    )


@pytest.mark.parametrize(("backwards", "direction"), [(False, asc), (True, desc)])
def test_with_running_aggregates_matches_standard_window(
    timeline, backwards, direction
):
    value = col("value")
    window = Window.partitionBy("key").orderBy(direction("time"), direction("id"))
    expected_df = timeline.withColumns(
        {"total": F.sum(value).over(window), "low": F.min(value).over(window)}
    )
    actual_df = with_running_aggregates(
        timeline,
        "key",
        ["time", "id"],
        backwards,
        total=(F.sum, value),
        low=(F.min, value),
    )
    assert_rows(actual_df, expected_df)


def test_with_prefix_sum_accumulates_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    actual_df = with_prefix_sum(
        spark.range(500).repartition(5), ["id"], "before", col("id")
    )
    assert_rows(actual_df, [(i, sum(range(i))) for i in range(500)])


@pytest.mark.parametrize("span", [timedelta(seconds=60), timedelta(minutes=70)])
def test_max_sliding_window_count_matches_brute_force(timeline, span):
    rows, max_counts = timeline.collect(), Counter()
    for start_row in rows:
        window_count = sum(
            row.key == start_row.key
            and start_row.time <= row.time < start_row.time + span
            for row in rows
        )
        max_counts[start_row.key] = max(max_counts[start_row.key], window_count)
    assert_rows(
        max_sliding_window_count(
            timeline.groupBy("key", "time").count(), "key", "time", "count", span
        ),
        max_counts.items(),
    )


def test_merge_intervals_handles_nested_adjacent_and_chained_intervals(spark):
    def make_interval(start: float, end: float, hits: int) -> tuple:
        return (
            "key",
            START + timedelta(minutes=start),
            START + timedelta(minutes=end),
            hits,
        )

    intervals = [
        make_interval(0, 200, 9),
        make_interval(40, 50, 2),
        make_interval(230, 230, 1),
    ]
    intervals += [
        make_interval(260.1, 261, 2),
        make_interval(320, 320, 1),
        make_interval(290, 290, 1),
    ]
    df = spark.createDataFrame(
        intervals,
        "key string, started_at timestamp_ntz, ended_at timestamp_ntz, hit_cnt bigint",
    )
    assert_rows(
        merge_intervals(df, "key", timedelta(minutes=30)),
        [make_interval(0, 230, 12), make_interval(260.1, 320, 4)],
    )


def test_frequent_pairs_are_exact_with_multiple_large_baskets(spark):
    rng = random.Random(0)
    sizes = [60, 45, 45, *(rng.randint(1, 5) for _ in range(80))]
    baskets = [sorted(rng.sample(range(70), size)) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    df = spark.createDataFrame(rows, "basket int, item int")

    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(basket, 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    assert_rows(find_frequent_pairs(df, tile_size=8), expected)


def test_frequent_pairs_avoid_pair_explosion_for_full_catalog_basket(spark):
    bot_df = spark.range(200_000).selectExpr(
        "0 AS basket", "id AS item"
    )  # 20 billion possible pairs
    shopper_df = spark.range(2).selectExpr("1 AS basket", "id AS item")
    assert_rows(find_frequent_pairs(bot_df.union(shopper_df)), [(0, 1, 2, 2, 2)])


def test_connected_components_handles_chain_and_star_graphs(spark):
    chain = [f"chain{i:03d}" for i in range(300)]
    star = [f"star{i}" for i in range(100)]
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[0]) for leaf in star[1:]),
        ("x\0a", ""),
        ("", "x\0a"),
        ("x\0b", "y"),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a string, b string"))

    components = (
        labels_df.groupBy("component").agg(array_sort(collect_list("node"))).collect()
    )
    assert sorted(nodes for _, nodes in components) == [
        ["", "x\0a"],
        chain,
        sorted(star),
        ["x\0b", "y"],
    ]
    assert all(component in nodes for component, nodes in components)


def test_linear_solver_matches_dense_solution(spark):
    rng = np.random.default_rng(0)
    weights = rng.random((30, 30)) * (rng.random((30, 30)) < 0.2)
    weights *= 0.99 / weights.sum(axis=1, keepdims=True)
    constants = rng.random((2, 30))
    edges = [(str(a), str(b), float(weights[a, b])) for a, b in zip(*weights.nonzero())]

    def matrix_to_rows(matrix: np.ndarray) -> list[tuple]:
        return [
            (str(system), str(state), float(value))
            for (system, state), value in np.ndenumerate(matrix)
        ]

    constants_df = spark.createDataFrame(matrix_to_rows(constants), CONSTANTS_SCHEMA)
    solution_df = solve_linear_systems(
        spark.createDataFrame(edges, LINKS_SCHEMA), constants_df
    )
    assert_rows(
        solution_df,
        matrix_to_rows(np.linalg.solve(np.eye(30) - weights, constants.T).T),
    )


def test_linear_solver_converges_on_nearly_absorbing_cycles_and_long_chains(spark):
    cycles = [
        ("a", "b", 1.0),
        ("b", "a", 1 - 2e-6),
        ("b", "0", 1e-6),
        ("lost", "lost", 0.999999),
    ]
    chain = [(str(i), str(i + 1), 1.0) for i in range(2000)]
    constants_df = spark.createDataFrame([("", "2000", 1.0)], CONSTANTS_SCHEMA)
    solution = dict(
        solve_linear_systems(
            spark.createDataFrame(cycles + chain, LINKS_SCHEMA), constants_df
        )
        .select("state", "value")
        .collect()
    )
    assert solution["a"] == pytest.approx(0.5, abs=1e-7) and solution[
        "0"
    ] == pytest.approx(1.0, abs=1e-9)
    assert "lost" not in solution


def test_linear_solver_converges_on_many_cycles_with_low_exit_probability(spark):
    edges = []
    for i in range(6):
        edges += [
            (f"a{i}", f"b{i}", 1.0),
            (f"b{i}", f"a{i}", 1 - 2e-4),
            (f"b{i}", "goal", 1e-4),
        ]
        exit_prob = 2e-4 / (
            i + 1
        )  # Both states in these cycles have an exit edge, so neither can be bypassed.
        for source, target in ((f"c{i}", f"d{i}"), (f"d{i}", f"c{i}")):
            edges += [(source, target, 1 - exit_prob), (source, "goal", exit_prob / 2)]
    solution_df = solve_linear_systems(
        spark.createDataFrame(edges, LINKS_SCHEMA),
        spark.createDataFrame([("", "goal", 1.0)], CONSTANTS_SCHEMA),
    )
    assert sorted(row.value for row in solution_df.collect()) == pytest.approx(
        [0.5] * 24 + [1.0], abs=1e-9
    )


def test_linear_solver_raises_on_non_convergence(spark, monkeypatch):
    monkeypatch.setattr("clickmart.operators.linear._BASIS_SIZES", (1,))
    edges = [(str(i), str((i + step) % 9), 0.49) for i in range(9) for step in (1, 2)]
    with pytest.raises(ArithmeticError):
        solve_linear_systems(
            spark.createDataFrame(edges, LINKS_SCHEMA),
            spark.createDataFrame([("", "0", 1.0)], CONSTANTS_SCHEMA),
        )
