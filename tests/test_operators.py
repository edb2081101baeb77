"""Test the skew-resistant operators against pure Python reference implementations."""

import itertools
import math
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from pacelake.operators import graphs
from pacelake.operators.joins import (
    HOT_KEY_ROWS_SETTING,
    join_lookup,
    join_salted,
    upsert_by_key,
)
from pacelake.operators.medians import binned_quantiles, histogram, middle_values
from pacelake.operators.ordered import SLICE, OrderedGroups
from pacelake.operators.proximity import meetings
from pacelake.schemas import ACTIVITIES
from tests.made_up import NOON, make_stored_activity
from tests.support import frame, physical_plan, collect_sorted_rows


@pytest.fixture
def skewed_rows():
    rng = random.Random(1)
    keys = ["hot"] * 20 + [None] * 10 + list("abcdefghijkl")
    return [
        (rng.choice(keys), position, rng.choice([None, rng.randrange(99)]))
        for position in range(600)
    ]


@pytest.mark.parametrize("hot_key_rows", [10, 10_000])
def test_running_aggregates_match_with_and_without_hot_key_splitting(
    spark, configure, skewed_rows, hot_key_rows
):
    configure({HOT_KEY_ROWS_SETTING: hot_key_rows})
    groups = OrderedGroups(["key"], ["position"])
    value_col = col("value")
    result_df = groups.split(
        frame(spark, skewed_rows, "key string, position int, value int")
    )
    for aggregate_fn in (
        groups.max_before,
        groups.min_after,
        groups.sum_before,
        groups.sum_after,
    ):
        result_df = aggregate_fn(result_df, aggregate_fn.__name__, value_col)
    result_df = groups.previous(result_df, "before").withColumn(
        "before", col("before.position")
    )

    expected = []
    for key, position, _ in skewed_rows:
        preceding_rows = [row for row in skewed_rows[:position] if row[0] == key]
        preceding_values = [v for _, _, v in preceding_rows if v is not None]
        following_values = [
            v for k, _, v in skewed_rows[position + 1 :] if k == key and v is not None
        ]
        previous_position = preceding_rows[-1][1] if preceding_rows else None
        extremes = max(preceding_values, default=None), min(
            following_values, default=None
        )
        expected.append(
            (
                position,
                *extremes,
                sum(preceding_values),
                sum(following_values),
                previous_position,
            )
        )
    assert collect_sorted_rows(result_df.drop("key", "value", SLICE)) == expected


def test_hot_key_is_split_across_slices(spark, configure):
    configure({HOT_KEY_ROWS_SETTING: 1000})
    df = spark.range(24_000).withColumn(
        "key", when(col("id") % 3 == 0, -1).otherwise(col("id") % 100)
    )
    slice_sizes_df = (
        OrderedGroups(["key"], ["id"]).split(df).groupBy("key", SLICE).count()
    )
    assert slice_sizes_df.agg(F.max("count") < 2000, F.sum("count")).first() == (
        True,
        24_000,
    )


def test_medians_are_exact(spark, configure, skewed_rows):
    configure({HOT_KEY_ROWS_SETTING: 10})
    df = frame(spark, skewed_rows, "key string, position int, value int")
    values_by_key = {}
    for key, _, value in skewed_rows:
        if value is not None:
            values_by_key.setdefault(key, []).append(value)
    expected = {
        (key, statistics.median_low(v), statistics.median_high(v))
        for key, v in values_by_key.items()
    }
    assert (
        set(
            collect_sorted_rows(
                middle_values(histogram(df, ["key"], col("value")), ["key"])
            )
        )
        == expected
    )


def test_binned_quantiles_are_within_one_bin_regardless_of_partitioning(
    spark, skewed_rows
):
    df = frame(spark, skewed_rows, "key string, position int, value int")
    results = [
        collect_sorted_rows(
            binned_quantiles(df.repartition(n), ["key"], col("value"), 5, median=0.5)
        )
        for n in (1, 7)
    ]
    assert results[0] == results[1]
    for key, count, median in results[0]:
        values = [
            value
            for row_key, _, value in skewed_rows
            if row_key == key and value is not None
        ]
        assert count == len(values)
        assert abs(median - statistics.median(values)) < 5


def test_join_with_aggregated_lookup_uses_aqe_skew_join(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    skewed_key = when(col("id") % 4 > 0, -1).otherwise(col("id") % 1000)
    df = spark.range(100_000, numPartitions=8).withColumn("key", skewed_key)
    joined_df = join_lookup(df, df.groupBy("key").count(), ["key"])
    joined_df = joined_df.groupBy("key").agg(F.sum(col("id") / col("count")))
    joined_df.collect()
    assert "skew=true" in physical_plan(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, skewed_rows, how):
    configure({HOT_KEY_ROWS_SETTING: 10})
    df = frame(spark, skewed_rows, "key string, position int, value int")
    lookup_df = frame(
        spark,
        [(None, 1), ("a", 2), ("a", 3), ("l", 4), ("z", 5)],
        "key string, fact int",
    )
    assert collect_sorted_rows(
        join_salted(df, lookup_df, ["key"], how)
    ) == collect_sorted_rows(join_lookup(df, lookup_df, ["key"], how))


def test_salted_join_distributes_duplicate_rows_without_aqe(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_key = when(col("id") % 10 > 0, -1).otherwise(col("id") % 1000)
    df = spark.range(400_000, numPartitions=16).select(skewed_key.alias("key"))
    partition_ids_df = join_salted(df, df.distinct(), ["key"]).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [
        count
        for _, count in collect_sorted_rows(partition_ids_df.groupBy("task").count())
    ]
    assert sum(partition_sizes) == 400_000
    assert max(partition_sizes) < 200_000


def test_upsert_does_not_match_null_keys(spark):
    existing_df = frame(
        spark,
        [(1, "old"), (1, "old"), (2, "old"), (None, "old")],
        "key int, age string",
    )
    updates_df = frame(spark, [(1, "new"), (None, "new")], "key int, age string")
    assert collect_sorted_rows(upsert_by_key(existing_df, updates_df, "key")) == [
        (None, "new"),
        (None, "old"),
        (1, "new"),
        (2, "old"),
    ]


@pytest.mark.parametrize("shape", ["chain", "shuffled_chain", "hub", "random", "empty"])
def test_connected_components_handles_paths_of_any_length(spark, shape):
    rng = random.Random(2)
    nodes = list(range(-150, 150))
    edges = {
        "chain": list(itertools.pairwise(nodes)),
        "shuffled_chain": list(itertools.pairwise(rng.sample(nodes, len(nodes)))),
        "hub": [(node, 40) for node in nodes] * 2,
        "random": [tuple(rng.sample(nodes, 2)) for _ in range(170)],
        "empty": [],
    }[shape]
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    components_df = graphs.connected_components(
        frame(spark, edges, "a bigint, b bigint")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component)) for node, component in component_by_node.items()
    )


def test_page_rank_matches_power_iteration(spark):
    edges = [(1, 2), (1, 3), (1, 4), (4, 5), (8, 9)]
    neighbours = {
        n: [a + b - n for a, b in edges if n in (a, b)]
        for n in {n for edge in edges for n in edge}
    }
    scores = dict.fromkeys(neighbours, 1 / 7)
    for _ in range(6):
        scores = {
            n: 0.15 / 7
            + 0.85 * sum(scores[m] / len(neighbours[m]) for m in neighbours[n])
            for n in scores
        }
    ranked_df = graphs.page_rank(
        frame(spark, edges, "a bigint, b bigint"), iterations=6
    )
    assert dict(
        collect_sorted_rows(ranked_df.select("node", "score"))
    ) == pytest.approx(scores)
    assert (
        graphs.page_rank(frame(spark, [], "a bigint, b bigint"), iterations=6).count()
        == 0
    )


@pytest.mark.parametrize("block_rows", [3, 256])
def test_proximity_join_finds_all_pairs_at_poles_antimeridian_and_hotspots(
    spark, block_rows
):
    rng = random.Random(3)

    def make_random_start(activity_id):
        latitude, longitude = rng.choice(
            [
                (90 - rng.uniform(0, 0.003), rng.uniform(-180, 180)),
                (
                    rng.uniform(-0.002, 0.002),
                    rng.choice([-1, 1]) * (180 - rng.uniform(0, 0.002)),
                ),
                (78 + rng.uniform(0, 0.01), rng.uniform(0, 0.05)),
                (45.0, 45.0),
            ]
        )
        return (
            rng.choice([5, rng.randrange(12)]),
            activity_id,
            rng.randrange(0, 1500, 50),
            latitude,
            longitude,
        )

    def haversine_metres(a, b):
        (lat1, lon1), (lat2, lon2) = map(math.radians, a[3:]), map(math.radians, b[3:])
        haversine = (
            math.sin((lat2 - lat1) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        )
        return 2 * 6_371_000 * math.asin(math.sqrt(haversine))

    starts = [make_random_start(n) for n in range(500)]
    expected = {
        (a[1], b[1])
        for a, b in itertools.permutations(starts, 2)
        if a[0] < b[0] and abs(a[2] - b[2]) <= 300 and haversine_metres(a, b) <= 200
    }
    rows = [
        make_stored_activity(
            activity_id,
            athlete_id,
            NOON + timedelta(seconds=offset),
            begin_latitude=lat,
            begin_longitude=lon,
        )
        for athlete_id, activity_id, offset, lat, lon in starts
    ]
    pairs_df = meetings(frame(spark, rows, ACTIVITIES), block_rows=block_rows)
    assert (
        set(
            collect_sorted_rows(
                pairs_df.select(col("a.activity_id").alias("first"), "b.activity_id")
            )
        )
        == expected
    )


def test_proximity_join_skips_same_athlete_comparisons(spark):
    """A pairwise comparison of these activity starts would take ten billion operations."""
    activities_df = spark.range(100_001).select(
        col("id").alias("activity_id"),
        least("id", lit(1)).alias("athlete_id"),
        lit("2024-05-01T08:00:00Z").alias("activity_timestamp"),
        lit(45.0).alias("activity_begin_latitude"),
        lit(45.0).alias("activity_begin_longitude"),
    )
    assert meetings(activities_df).distinct().count() == 100_000
