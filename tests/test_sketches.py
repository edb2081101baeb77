"""Test sketch-based estimates against exact results."""

import math

import pytest
from pyspark.sql.functions import col, floor, when

from pacelake.analytics import sketches
from pacelake.plain_sql import expand_placeholders
from pacelake.schemas import ACTIVITIES
from tests.made_up import make_stored_activity
from tests.support import (
    create_duckdb_connection,
    frame,
    collect_sorted_rows,
    sample_dir,
)


@pytest.fixture(params=["sf0.1", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else sample_dir(request.param)


def run_exact_query(data_dir, query):
    return create_duckdb_connection(data_dir).sql(expand_placeholders(query)).fetchall()


def is_near(estimate, truth):
    return abs(estimate - truth) <= max(0.05 * truth, 2)


def test_active_athletes_are_within_five_percent(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        """WITH visits AS (SELECT start_date, athlete_id, count(*) AS n FROM {{dated_activities}} GROUP BY ALL)
           SELECT start_date + age::INT AS day, sum(n) FILTER (age = 0) AS total,
                  count(DISTINCT athlete_id) FILTER (age < 1), count(DISTINCT athlete_id) FILTER (age < 7),
                  count(DISTINCT athlete_id)
           FROM (SELECT *, unnest(range(28)) AS age FROM visits)
           GROUP BY day HAVING total > 0 ORDER BY day""",
    )
    for estimate, exact in zip(
        collect_sorted_rows(sketches.approx_active_athletes(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert estimate[:2] == exact[:2]
        assert all(map(is_near, estimate[2:], exact[2:]))


def test_speed_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    query = """SELECT activity_type, list(activity_avg_speed ORDER BY activity_avg_speed)
                   FROM stored_activities WHERE activity_avg_speed > 0 GROUP BY activity_type"""
    speeds_by_type = dict(run_exact_query(data_dir, query))
    estimates = collect_sorted_rows(sketches.approx_speed_quantiles(spark, data_dir))
    assert len(estimates) == 6 * len(speeds_by_type)
    for activity_type, percentile, count, speed in estimates:
        sorted_speeds = speeds_by_type[activity_type]
        assert count == len(sorted_speeds)
        min_rank = max(count * (percentile - 1) // 100, 1)
        max_rank = math.ceil(count * (percentile + 1) / 100)
        assert sorted_speeds[min_rank - 1] <= speed <= sorted_speeds[max_rank - 1]


def test_popular_starts_include_all_heavy_hitters_and_exclude_infrequent_cells(
    spark, data_dir
):
    query = """SELECT floor(100 * activity_begin_latitude), floor(100 * activity_begin_longitude), count(*)
                   FROM {{activities}} WHERE has_begin GROUP BY ALL"""
    exact_counts = {(y, x): count for y, x, count in run_exact_query(data_dir, query)}
    total = sum(exact_counts.values())
    estimates = collect_sorted_rows(sketches.approx_popular_starts(spark, data_dir))
    assert {cell for cell, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[:2] for row in estimates
    }
    for y, x, located_rows, estimate in estimates:
        assert located_rows == total
        assert exact_counts[y, x] >= 0.001 * total
        assert abs(estimate - exact_counts[y, x]) <= 0.001 * total


def test_popular_starts_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    cell_id = when(col("id") % 500 == 0, 7).otherwise(col("id") + 8)
    starts_df = spark.range(500_000, numPartitions=8).select(
        ((cell_id % 1000 + 0.5) / -100).alias("activity_begin_latitude"),
        ((floor(cell_id / 1000) + 0.5) / -100).alias("activity_begin_longitude"),
    )
    [(y, x, located_rows, estimate)] = collect_sorted_rows(
        sketches.estimate_popular_starts(starts_df)
    )
    assert (y, x, located_rows) == (-8, -1, 500_000)
    assert abs(estimate - 1000) <= 500


def test_column_cardinalities_are_within_five_percent(spark, data_dir):
    estimates = collect_sorted_rows(sketches.approx_column_cardinality(spark, data_dir))
    assert len(estimates) == 15
    for name, value_count, estimate in estimates:
        [(non_null_count, distinct_count)] = run_exact_query(
            data_dir,
            f"SELECT count({name}), count(DISTINCT {name}) FROM stored_activities",
        )
        assert value_count == non_null_count
        assert is_near(estimate, distinct_count)


@pytest.mark.parametrize("rows", [0, 1])
def test_sketches_handle_empty_partitions(spark, configure, rows):
    configure({"spark.sql.adaptive.enabled": "false"})
    row = make_stored_activity(
        1, 1, avg_speed=3.0, begin_latitude=1.0, begin_longitude=2.0
    )
    activities_df = frame(spark, [row] * rows, ACTIVITIES).repartition(5)
    assert (
        collect_sorted_rows(sketches.estimate_popular_starts(activities_df))
        == [(100, 200, 1, 1)] * rows
    )
    assert (
        collect_sorted_rows(sketches.estimate_speed_percentiles(activities_df, [50]))
        == [(None, 50, 1, 3.0)] * rows
    )
    assert collect_sorted_rows(
        sketches.estimate_column_cardinalities(activities_df.select("athlete_id"))
    ) == [("athlete_id", rows, rows)]


def test_cardinality_counts_empty_strings_normalizes_signed_zero_and_ignores_nulls(
    spark,
):
    df = frame(
        spark,
        [("", 0.0, None), (None, -0.0, None)],
        "text string, zero double, nothing int",
    )
    assert collect_sorted_rows(sketches.estimate_column_cardinalities(df)) == [
        ("nothing", 0, 0),
        ("text", 1, 1),
        ("zero", 2, 1),
    ]
