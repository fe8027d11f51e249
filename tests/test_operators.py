"""Tests comparing the skew-safe operators with reference implementations."""

import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    corr,
    count_distinct,
    lag,
    last,
    row_number,
    sort_array,
    spark_partition_id,
)

from swipewatch.functions.draws import KeyedRandom
from swipewatch.operators import ordering, sampling
from swipewatch.operators.graph import connected_components
from swipewatch.operators.isotonic import with_isotonic_fit
from swipewatch.operators.skew import SLICE_ROWS_SETTING, salted_lookup_join
from swipewatch.sources.tables import literal_table
from tests.support import (
    LARGE_DATA_SETTINGS,
    NO_COALESCING,
    assert_same_rows,
    executed_plan,
    settings,
    sorted_tuples,
)


@pytest.fixture
def skewed(spark):
    """Return a skewed 3,000-row DataFrame: about a third of the rows have key 0 and a third have a null key."""
    rng = random.Random(0)
    rows = [
        (
            row_id,
            rng.choice([0, None, rng.randrange(200)]),
            rng.choice([None, *range(20)]),
            rng.choice([None, None, 1, 5]),
        )
        for row_id in range(3000)
    ]
    return literal_table(spark, rows, "id bigint, key int, time int, value int")


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("slice_rows", ["16", "400", "1000000"])
def test_window_measures_match_native_windows_for_any_slice_size(
    spark, skewed, keys, slice_rows
):
    running_window = Window.partitionBy(*keys).orderBy("time", "id")
    group_window = Window.partitionBy(*keys)
    cases = {
        "number": (
            ordering.row_number(),
            row_number().over(running_window).cast("bigint"),
        ),
        "running": (ordering.RunningSum("value"), F.sum("value").over(running_window)),
        "total": (ordering.GroupSum("value"), F.sum("value").over(group_window)),
        "previous": (ordering.Lag("value"), lag("value").over(running_window)),
        "latest": (
            ordering.LastNonNull("value"),
            last("value", ignorenulls=True).over(running_window),
        ),
    }
    with settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        result_df = ordering.with_window_measures(
            skewed,
            keys,
            ["time", "id"],
            **{name: case[0] for name, case in cases.items()},
        )
    assert_same_rows(
        result_df, skewed.withColumns({name: case[1] for name, case in cases.items()})
    )


def test_only_large_groups_are_sliced_and_slice_size_is_bounded(spark, skewed):
    with settings(spark, {SLICE_ROWS_SETTING: "100"}):
        sliced_df = ordering.OrderedGroups(skewed, ["key"], ["time", "id"]).with_slice(
            skewed
        )
    slice_sizes = sorted_tuples(sliced_df.groupBy("key", ordering.SLICE).count())
    assert {
        key
        for key, slice_count in Counter(key for key, *_ in slice_sizes).items()
        if slice_count > 1
    } == {0, None}
    assert max(size for *_, size in slice_sizes) < 300


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how):
    lookup_df = literal_table(
        spark,
        [(0, "a"), (0, "b"), (None, "c"), (5, "d"), (999, "e")],
        "key int, name string",
    )
    assert_same_rows(
        salted_lookup_join(skewed, lookup_df, "key", "id", how),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_spreads_hot_key_across_all_partitions(spark, skewed):
    lookup_df = spark.range(200).select(
        col("id").cast("int").alias("key"), col("id").alias("name")
    )
    with settings(spark, LARGE_DATA_SETTINGS | NO_COALESCING):
        joined_rows = sorted_tuples(
            salted_lookup_join(skewed, lookup_df, "key", "id").select(
                "name", spark_partition_id()
            )
        )
    assert len({partition_id for name, partition_id in joined_rows if name == 0}) == 8


def test_small_lookup_table_is_broadcast_without_shuffle(spark, skewed):
    plan = executed_plan(
        salted_lookup_join(
            skewed,
            literal_table(spark, [(0, "a")], "key int, name string"),
            "key",
            "id",
        )
    )
    assert "BroadcastHashJoin" in plan
    assert "hashpartitioning" not in plan


def test_sample_exact_fraction_rounds_down_and_ignores_partitioning(spark):
    df = literal_table(
        spark,
        [(size, size * 1000 + n) for size in (2, 3, 8, 300) for n in range(size)],
        "pool int, id bigint",
    )
    sampled_rows = sorted_tuples(
        sampling.sample_exact_fraction(
            df, ["pool"], "id", Fraction(1, 3), KeyedRandom(0, "id")
        )
    )
    assert Counter(pool for pool, _ in sampled_rows) == {3: 1, 8: 2, 300: 100}
    with settings(spark, LARGE_DATA_SETTINGS):
        assert (
            sorted_tuples(
                sampling.sample_exact_fraction(
                    df.repartition(5),
                    ["pool"],
                    "id",
                    Fraction(1, 3),
                    KeyedRandom(0, "id"),
                )
            )
            == sampled_rows
        )


def test_sample_without_replacement_is_uniform_over_permutations(spark):
    sampled_rows = sorted_tuples(
        sampling.sample_without_replacement(
            spark.range(4800).toDF("day"), spark.range(10, 14), 3, "test"
        )
    )
    permutation_counts = Counter(
        tuple(entity for *_, entity in sampled_rows[start : start + 3])
        for start in range(0, len(sampled_rows), 3)
    )
    assert all(len(set(permutation)) == 3 for permutation in permutation_counts)
    assert len(permutation_counts) == 24
    assert all(140 < count < 260 for count in permutation_counts.values())


def test_sample_size_above_population_size_returns_entire_population(spark):
    sampled_df = sampling.sample_without_replacement(
        spark.range(1).toDF("day"), spark.range(2), 3, "test"
    )
    assert sorted_tuples(sampled_df.select("id")) == [(0,), (1,)]


def test_permutation_uses_every_row_exactly_once(spark):
    permuted_df = sampling.with_permuted_columns(
        spark.range(50_000), ["id"], "id", "other"
    )
    distinct_count, correlation = permuted_df.agg(
        count_distinct("other.id"), corr("id", "other.id")
    ).first()
    assert distinct_count == 50_000
    assert abs(correlation) < 0.02


def test_connected_components_handles_long_paths_and_star_graph_across_partitions(
    spark,
):
    shuffled_ids = random.Random(2).sample(range(1000, 2000), 1000)
    components = [list(range(1000)), shuffled_ids, list(range(2000, 3000)), [3000]]
    edges = [
        edge for path in components[:2] for edge in zip(path, path[1:], strict=False)
    ]
    edges += [(2500, node_id) for node_id in components[2]] + [(3000, 3000)]
    edges_df = literal_table(
        spark,
        [({"id": a}, {"id": b}) for a, b in edges],
        "source struct<id: bigint>, target struct<id: bigint>",
    )
    with settings(spark, NO_COALESCING):
        result_df = (
            connected_components(edges_df)
            .groupBy("component")
            .agg(sort_array(collect_list("node.id")).alias("ids"))
        )
        assert sorted_tuples(result_df.select("ids")) == [
            (sorted(component),) for component in components
        ]


@pytest.mark.parametrize("slice_rows", ["8", "1000000"])
def test_isotonic_fit_matches_max_min_formula(spark, slice_rows):
    rng = random.Random(3)
    trials = [rng.randint(1, 5) for _ in range(60)]
    successes = [
        sum(rng.random() < i / 70 for _ in range(count))
        for i, count in enumerate(trials)
    ]
    rows = [
        (1, float(i), success_count, trials[i])
        for i, success_count in enumerate(successes)
    ] + [(2, 0.0, 1, 1), (2, 1.0, 0, 3)]
    points_df = literal_table(
        spark, rows, "run int, score double, hits bigint, trials bigint"
    )
    with settings(spark, {SLICE_ROWS_SETTING: slice_rows}):
        fitted_rows = (
            with_isotonic_fit(points_df, ["run"], "score", "hits", "trials", "fit")
            .orderBy("run", "score")
            .collect()
        )
    expected = [
        max(
            min(
                sum(successes[start:end]) / sum(trials[start:end])
                for end in range(i + 1, 61)
            )
            for start in range(i + 1)
        )
        for i in range(60)
    ]
    assert [row.fit for row in fitted_rows] == pytest.approx([*expected, 0.25, 0.25])
