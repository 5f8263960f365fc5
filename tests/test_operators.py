"""Tests comparing the operators for large and skewed data with brute-force implementations."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, lag, lead, lit, spark_partition_id

from platerun.operators.components import connected_components
from platerun.operators.ordered_groups import (
    First,
    Lead,
    GroupSum,
    OrderedGroups,
    Lag,
    RunningSum,
)
from platerun.operators.quantiles import cumulative_counts, percentile
from platerun.operators.radius import count_points_within_radii
from platerun.operators.skew import salted_join
from tests.comparing import assert_same_rows, get_physical_plan
from tests.samples import create_dataframe


@pytest.fixture
def skewed(spark):
    """Return 6,000 rows in 48 partitions, half with key 0 and a sixth with a null key."""
    key_expr = "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 != 0 THEN id % 500 END AS key"
    return spark.range(0, 6000, 1, 48).selectExpr(
        key_expr, "id AS place", "hash(id) % 50 AS value"
    )


@pytest.fixture
def many_tasks(setting, as_if_large):
    setting("spark.sql.shuffle.partitions", 32)
    setting("spark.sql.adaptive.enabled", False)


def get_max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, as_if_large, how):
    labels_df = create_dataframe(
        spark, "key int, label string", [(0, "a"), (0, "b"), (7, "c"), (None, "d")]
    )
    expected = skewed.join(labels_df, ["key"], how).collect()
    assert_same_rows(salted_join(skewed, labels_df, ["key"], how), expected)


def test_salted_join_balances_duplicate_rows_and_single_partition_input(
    skewed, many_tasks
):
    key_counts_df = skewed.groupBy("key").agg(count("*").alias("size"))
    for df in (skewed.select("key"), skewed.coalesce(1)):
        assert get_max_partition_fraction(df.join(key_counts_df, "key")) > 0.5
        assert (
            get_max_partition_fraction(salted_join(df, key_counts_df, ["key"])) < 0.15
        )


@pytest.mark.parametrize("subset", ["true", "place % 700 = 0"])
def test_ordered_groups_match_native_window_functions(skewed, as_if_large, subset):
    value, df = col("value"), skewed.filter(subset)
    actual_df = OrderedGroups(skewed, ["key"], ["place"]).with_columns(
        df,
        so_far=RunningSum(value),
        total=GroupSum(value),
        before=Lag(value),
        after=Lead(value),
        first=First(value),
    )
    group_window = Window.partitionBy("key")
    ordered_window = group_window.orderBy("place")
    expected_df = df.select(
        "*",
        F.sum(value).over(ordered_window),
        F.sum(value).over(group_window),
        lag(value).over(ordered_window),
        lead(value).over(ordered_window),
        first(value).over(ordered_window),
    )
    assert_same_rows(actual_df, expected_df.collect())


def test_hot_key_is_sorted_across_many_partitions(skewed, many_tasks):
    groups = OrderedGroups(skewed, ["key"], ["place"])
    numbered_df = groups.with_columns(skewed, number=RunningSum(lit(1))).filter(
        "number > 0"
    )
    assert get_max_partition_fraction(numbered_df) < 0.15


def test_physical_plan_stays_small_with_hundreds_of_partitions(
    skewed, setting, as_if_large
):
    setting("spark.sql.shuffle.partitions", 500)
    groups = OrderedGroups(skewed, ["key"], ["place"])
    numbered_df = groups.with_columns(skewed, number=RunningSum(lit(1))).filter(
        "number > 0"
    )
    assert 10 < get_physical_plan(numbered_df).count(" < struct(") < 30


def test_windows_over_prebucketed_rows_share_shuffle(skewed, many_tasks):
    groups = OrderedGroups(skewed, ["key"], ["place"])

    def count_shuffles(df):
        numbered_df = groups.with_columns(df, number=RunningSum(lit(1)))
        lagged_df = groups.with_columns(numbered_df, before=Lag(col("number")))
        return get_physical_plan(lagged_df).count("- Exchange")

    assert count_shuffles(groups.in_pieces(skewed)) < count_shuffles(skewed)


def test_percentiles_match_nearest_rank_method(skewed, as_if_large):
    percents = (1, 50, 90, 100)
    values_by_key = defaultdict(list)
    for row in skewed.collect():
        values_by_key[row.key].append(row.value)
    expected = [
        (key, *[sorted(values)[-(-p * len(values) // 100) - 1] for p in percents])
        for key, values in values_by_key.items()
    ]
    grouped_counts = cumulative_counts(skewed, ["key"], "value").groupBy("key")
    assert_same_rows(
        grouped_counts.agg(*[percentile("value", p) for p in percents]), expected
    )


def build_graph_cases():
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    return {
        "no edges": [],
        "loops and repeats": [(1, 1), (2, 3), (3, 2), (2, 3)],
        "a long chain": list(zip(chain, chain[1:])),
        "two hubs": [(0, n) for n in range(1, 100)]
        + [(999, n) for n in range(99, 200)],
        "random": [(rng.randrange(400), rng.randrange(400)) for _ in range(220)],
    }


@pytest.mark.parametrize("name", build_graph_cases())
def test_connected_components_match_brute_force_set_merging(spark, as_if_large, name):
    edges = build_graph_cases()[name]
    component_by_node = {}
    for a, b in edges:
        merged = component_by_node.get(a, {a}) | component_by_node.get(b, {b})
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(nodes))
        for node, nodes in component_by_node.items()
        if node != min(nodes)
    ]
    actual_df = connected_components(
        create_dataframe(spark, "a long, b long", edges), edges_in_memory=5
    )
    assert_same_rows(actual_df, expected)


def great_circle_distance_km(a, b):
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return 2 * 6371 * math.asin(math.dist(to_unit_vector(*a), to_unit_vector(*b)) / 2)


def test_radius_counts_match_brute_force_pairwise_distances(spark, as_if_large):
    rng = random.Random(3)
    sites = [(37.5, 127.0), (37.51, 127.01), (0.001, -0.001), (-84.9, 179.999)]
    points = [
        (lat + rng.gauss(0, stddev), (lon + rng.gauss(0, stddev) + 180) % 360 - 180)
        for lat, lon in sites
        for stddev in (0, 0.004, 0.02, 0.2) * 150
    ]
    sites.append((60.0, 60.0))
    radii = {"near": 0.5, "far": 3.0}
    expected = [
        (
            *site,
            *[
                sum(great_circle_distance_km(site, p) <= radius_km for p in points)
                for radius_km in radii.values()
            ],
        )
        for site in sites
    ]
    sites_df = create_dataframe(spark, "centre_lat double, centre_lon double", sites)
    actual_df = count_points_within_radii(
        sites_df, create_dataframe(spark, "lat double, lon double", points), radii
    )
    assert_same_rows(actual_df, expected)
