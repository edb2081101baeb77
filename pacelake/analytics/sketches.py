"""Approximate aggregations using mergeable sketches whose size is independent of the row count.

Aggregations with few groups merge their partial sketches in two stages. Otherwise a single task
would receive one sketch per input split, and a table may have a million splits.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from pacelake.functions.columns import column, record
from pacelake.functions.geo import begin_point
from pacelake.operators.activities import filter_valid_start_time, filter_valid_location
from pacelake.sources.tables import read_table
from pacelake.sources.warehouse import create_scratch_warehouse

# 2**14 HyperLogLog registers: at most 16 KB, with a standard error of 0.8%.
HLL_PRECISION = 14

# KLL sketch size parameter, giving a rank error of about 0.1%.
_KLL_SIZE = 2000

_MERGE_BUCKETS = 256

# Number of cells tracked by the frequent-items sketch. Count error is under 0.02% of the total rows.
_MAX_TRACKED_CELLS = 20_000


def build_daily_athlete_sketches(activities: DataFrame) -> DataFrame:
    """Compute the exact activity count and a HyperLogLog `sketch` of athlete ids per start date."""
    return (
        filter_valid_start_time(activities)
        .groupBy("start_date")
        .agg(
            count("*").alias("activity_count"),
            hll_sketch_agg("athlete_id", HLL_PRECISION).alias("sketch"),
        )
    )


def active_athletes(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct athletes over trailing windows for each date from `build_daily_athlete_sketches`."""
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("sketch")), True)).alias(
            f"athletes_{days}d"
        )
        for days in window_days
    ]
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(max(window_days) - 1))))
        .groupBy(date_add("start_date", age).alias("start_date"))
        .agg(
            F.max(when(age == 0, col("activity_count"))).alias("activity_count"),
            *estimates,
        )
        .filter(col("activity_count").isNotNull())
    )


def estimate_speed_percentiles(
    activities: DataFrame, percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate percentiles of positive speeds per sport, with an exact count of those speeds."""
    speed = col("activity_avg_speed")
    quantiles = [
        record(
            pct=lit(percentile),
            speed=kll_sketch_get_quantile_double("sketch", lit(percentile / 100)),
        )
        for percentile in percentiles
    ]
    return (
        activities.filter(speed > 0)
        .withColumn("lane", _lane())
        .groupBy("activity_type", "lane")
        .agg(
            count("*").alias("value_count"),
            kll_sketch_agg_double(speed, _KLL_SIZE).alias("sketch"),
        )
        .groupBy("activity_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
        )
        .select("activity_type", "value_count", inline(array(*quantiles)))
        .select("activity_type", "pct", "value_count", "speed")
    )


def estimate_popular_starts(
    activities: DataFrame, min_share: float = 0.0015
) -> DataFrame:
    """Find the 0.01-degree grid cells whose estimated share of all starts is at least `min_share`."""
    y = col("cell_y").cast("bigint")
    x = col("cell_x")
    cell_ids = (
        filter_valid_location(activities)
        .select(*begin_point().cell(100))
        .select((y * 2**32 + x + 2**31).alias("place"))
    )
    # At most 1 / min_share cells can reach the threshold, so this value of k includes them all.
    top_cells = expr(f"approx_top_k_estimate(sketch, {math.ceil(1 / min_share)})")
    return (
        cell_ids.withColumn("lane", _lane())
        .groupBy("lane")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(place, {_MAX_TRACKED_CELLS}) AS sketch"),
        )
        # Group by a constant so empty partitions emit nothing; approx_top_k_combine fails on an empty sketch.
        .groupBy(lit("world"))
        .agg(
            F.sum("rows").alias("located_rows"),
            expr(f"approx_top_k_combine(sketch, {_MAX_TRACKED_CELLS}) AS sketch"),
        )
        .select("located_rows", inline(top_cells))
        .filter(col("count") >= min_share * col("located_rows"))
        .select(
            shiftright("item", 32).cast("int").alias("cell_y"),
            (pmod("item", lit(2**32)) - 2**31).cast("int").alias("cell_x"),
            "located_rows",
            col("count").alias("estimated_count"),
        )
    )


def estimate_column_cardinalities(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and approximate distinct count for each column of any DataFrame."""

    def build_partial_stats(name: str) -> Column:
        # Hash first to support all data types and to count empty strings, which the sketch would skip.
        value_hash = when(column(name).isNotNull(), xxhash64(column(name)))
        return record(
            values=count(column(name)), sketch=hll_sketch_agg(value_hash, HLL_PRECISION)
        ).alias(name)

    def merge_stats(name: str) -> Column:
        return record(
            column_name=lit(name),
            value_count=coalesce(F.sum(column(name)["values"]), lit(0)),
            distinct_estimate=hll_sketch_estimate(
                hll_union_agg(column(name)["sketch"])
            ),
        )

    partial_stats = (
        df.withColumn("_lane", _lane())
        .groupBy("_lane")
        .agg(*map(build_partial_stats, df.columns))
    )
    return partial_stats.agg(
        array(*map(merge_stats, df.columns)).alias("columns")
    ).select(inline("columns"))


def _lane() -> Column:
    """Return the first-stage merge bucket for the current partition's sketch."""
    return spark_partition_id() % _MERGE_BUCKETS


def approx_active_athletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate 1-, 7- and 28-day active athletes from one stored sketch per day."""
    warehouse = create_scratch_warehouse(spark)
    warehouse.replace(
        "daily_athletes",
        build_daily_athlete_sketches(read_table(spark, data_dir, "stored_activities")),
    )
    return active_athletes(warehouse.read("daily_athletes"))


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate speed percentiles per sport as a benchmark for athletes."""
    return estimate_speed_percentiles(read_table(spark, data_dir, "stored_activities"))


def approx_popular_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent start locations worldwide, with approximate counts."""
    return estimate_popular_starts(read_table(spark, data_dir, "stored_activities"))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each stored activity column to help choose keys and table layout."""
    return estimate_column_cardinalities(
        read_table(spark, data_dir, "stored_activities")
    )
