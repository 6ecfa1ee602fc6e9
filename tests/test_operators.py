"""Tests comparing the skew-resistant operators with naive reference implementations."""

import random
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from settlebook.operators import skew
from settlebook.operators.components import connected_components
from settlebook.operators.latest import latest_per_key
from settlebook.operators.medians import compute_exact_medians
from settlebook.operators.running import (
    add_row_number,
    add_previous_value,
    running_min,
    running_sum,
)
from settlebook.operators.skew import (
    skew_join,
    find_hot_keys,
    skew_lookup_join,
    prune_by_keys,
)
from settlebook.operators.slices import Ordering, assign_slices, choose_slice_boundaries
from settlebook.runtime.scratch import materialize
from settlebook.runtime.sizing import SMALL_INPUT_BYTES_CONF
from tests.support.compare import assert_same_frames, assert_same_rows, collect_rows
from tests.support.graphs import label_connected_components
from tests.support.sessions import FAST_CONF, create_session

GROUP_ORDERING = Ordering(["place"], ["name"])


def make_reference_window():
    return Window.partitionBy("name").orderBy("place")


@pytest.fixture(scope="module")
def sides(spreading_spark):
    """Return join inputs with unmatched keys and hot keys on the left, right and both sides."""
    left = (
        ["left"] * 9
        + ["both"] * 4
        + ["alone"] * 5
        + [None] * 5
        + ["right", "cold", "only"]
    )
    right = (
        ["right"] * 9 + ["both"] * 4 + [None] * 5 + ["left", "cold", "cold", "unused"]
    )
    return (
        spreading_spark.createDataFrame(
            list(zip(left, range(99))), "key string, a int"
        ),
        spreading_spark.createDataFrame(
            list(zip(right, range(99))), "key string, b int"
        ),
    )


@pytest.fixture(scope="module")
def series(spreading_spark):
    """Return two large groups and many small ones, with nulls and many ties on one sort value."""
    choice = random.Random(0).choice
    rows = [
        (
            choice(["large", "large", None, f"small_{choice(range(60))}"]),
            choice([None, 7, 7, *(choice(range(-300, 300)) for _ in range(5))]),
            choice([None, *range(-5, 9)]),
        )
        for _ in range(900)
    ]
    return spreading_spark.createDataFrame(rows, "name string, place int, value long")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(sides, how):
    left, right = sides
    assert len(find_hot_keys(left, "key")) == 4
    assert_same_frames(skew_join(left, right, "key", how), left.join(right, "key", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skew_join_handles_hot_keys_on_both_sides(sides, how):
    left, right = sides
    joined_df = skew_join(
        left, right, "key", how, hot_right=find_hot_keys(right, "key")
    )
    assert_same_frames(joined_df, left.join(right, "key", how))


@pytest.mark.parametrize("partners_fit", [True, False])
def test_skew_lookup_join_matches_left_join(sides, monkeypatch, partners_fit):
    left, right = sides
    monkeypatch.setattr(skew, "fits_in_every_task", lambda _: partners_fit)
    joined_df = skew_lookup_join(left, right, "key", find_hot_keys(right, "key"))
    assert_same_frames(joined_df, left.join(right, "key", "left"))


@pytest.mark.parametrize("key_count", [0, 256, 257])
def test_prune_by_keys_filters_large_table_for_any_key_count(spark, key_count):
    session = create_session(spark, FAST_CONF | {SMALL_INPUT_BYTES_CONF: "0"})
    pruned_df = prune_by_keys(
        session.range(-5, 1000), materialize(session.range(key_count))
    )
    assert sorted(collect_rows(pruned_df)) == [(key,) for key in range(key_count)]


def test_skew_join_rejects_join_types_incompatible_with_salting(sides):
    with pytest.raises(ValueError, match="cannot balance"):
        skew_join(*sides, "key", "full")


def test_prune_by_keys_preserves_column_order(sides):
    left, right = sides
    pruned_df = prune_by_keys(left.select("a", "key"), right.select("key").distinct())
    assert pruned_df.columns == ["a", "key"] and pruned_df.count() == 15


def test_running_aggregates_match_window_functions(series):
    actual_df = running_sum(series, "sum", "value", GROUP_ORDERING, total="total")
    actual_df = running_min(
        actual_df, "min", "value", Ordering(["place"], ["name"], like=series)
    )
    expected_df = series.select(
        "*",
        F.sum("value").over(make_reference_window()).alias("sum"),
        F.sum("value").over(Window.partitionBy("name")).alias("total"),
        F.min("value").over(make_reference_window()).alias("min"),
    )
    assert_same_frames(actual_df, expected_df)


def test_previous_value_matches_lag_across_slice_boundaries(series):
    df = series.groupBy("name", "place").agg(F.max("value").alias("value"))
    expected_df = df.withColumn("previous", lag("value").over(make_reference_window()))
    assert_same_frames(
        add_previous_value(df, "previous", "value", GROUP_ORDERING), expected_df
    )


def test_global_row_numbers_are_consecutive(spreading_spark):
    numbered_df = add_row_number(
        spreading_spark.range(5000), "no", Ordering([-col("id")])
    )
    assert_same_rows(collect_rows(numbered_df), [(i, 5000 - i) for i in range(5000)])


def test_large_groups_are_sliced_and_most_small_groups_are_not(series):
    sliced_df = assign_slices(
        series, GROUP_ORDERING, choose_slice_boundaries(series, GROUP_ORDERING)
    )
    range_counts_df = (
        sliced_df.filter("_slice % 2 = 0").groupBy("name", "_slice").count()
    )
    assert range_counts_df.agg(F.max("count")).first()[0] < 900 / 4
    sliced_groups_df = (
        sliced_df.filter("_cut_group IS NOT NULL").select("name").distinct()
    )
    assert_same_rows(collect_rows(sliced_groups_df), [("large",), (None,)])


def test_medians_are_exact(spreading_spark):
    rng = random.Random(1)
    groups = {
        "even": [rng.random() for _ in range(4000)],
        "odd": [rng.expovariate(1) for _ in range(3001)],
        "two halves": [1.0] * 900 + [3.0] * 900,
        "single": [4.5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = spreading_spark.createDataFrame(rows, "name string, x double")
    expected = {name: statistics.median(values) for name, values in groups.items()}
    assert compute_exact_medians(df, "name", col("x")) == expected


@pytest.mark.parametrize(
    "settings", [{}, {SMALL_INPUT_BYTES_CONF: "0"}], ids=["all", "repeats only"]
)
def test_latest_per_key_keeps_entire_row_with_highest_version(spark, settings):
    expected = [("k", "a", None, 2), ("j", None, None, 1), (None, "b", 0, 5)]
    df = create_session(spark, FAST_CONF | settings).createDataFrame(
        [("k", "z", 9, 1), ("k", None, 8, 2), (None, "c", 0, 4), *expected],
        "key string, word string, number int, version int",
    )
    assert_same_rows(
        collect_rows(latest_per_key(materialize(df), "key", ["version"])), expected
    )


def test_connected_components_handles_long_chains_and_high_degree_nodes(spark):
    rng = random.Random(2)
    chain = rng.sample(range(200), 200)
    edges = [*zip(chain, chain[1:]), *((399, n) for n in range(300, 399)), (500, 500)]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    components_df = connected_components(
        spark.createDataFrame(edges * 2, "a int, b int")
    )
    expected = [
        (node, label)
        for node, label in label_connected_components(edges).items()
        if node != label
    ]
    assert_same_rows(collect_rows(components_df), expected)
