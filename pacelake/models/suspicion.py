"""Compute anomaly scores to detect faked, motorised or misrecorded activities.

There are no labels, so the score combines independent signals, each from 0 to 1. Baselines per
sport and per athlete use medians and quartiles, which are robust to outliers.
"""

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    log,
    try_divide,
    when,
)

from pacelake.functions.clock import to_epoch_seconds
from pacelake.functions.columns import positive_or_null, record
from pacelake.functions.geo import begin_point, end_point, point
from pacelake.operators.activities import filter_valid_start_time, filter_valid_location
from pacelake.operators.joins import join_salted, join_small_lookup
from pacelake.operators.medians import binned_quantiles
from pacelake.operators.ordered import OrderedGroups
from pacelake.sources.tables import read_table
from pacelake.workspace import checkpoint

MIN_HISTORY = 8
ROUTINE_SHARE = 0.02
MAX_TRAVEL_METRES_PER_SECOND = 250.0

_ID_COLUMNS = ["activity_id", "athlete_id"]

# Start times are local, so travel across time zones can take longer than the timestamps suggest.
_CLOCK_TOLERANCE_SECONDS = 3 * 3600

# Lower bound on a group's standard deviation, in log units, however similar its activities are.
_MIN_DEVIATION = 0.1

_PRECISION = 0.02
_IQR_PER_STDDEV = 1.349


def compute_suspicion_scores(activities: DataFrame) -> DataFrame:
    """Return a `score` from 0 to 1, the `main_reason` and all signals for each activity and athlete."""
    features = activities.withColumns(
        {
            "log_speed": log(positive_or_null("activity_avg_speed")),
            "log_top_speed": log(positive_or_null("activity_max_speed")),
            "log_duration": log(positive_or_null("activity_duration_seconds")),
        }
    )
    sport_keys = ["activity_type"]
    athlete_keys = ["athlete_id", "activity_type"]
    sport_stats = _compute_robust_stats(
        features,
        sport_keys,
        sport_speed="log_speed",
        top_speed="log_top_speed",
        duration="log_duration",
    )
    enriched = join_small_lookup(
        features,
        _compute_robust_stats(features, athlete_keys, own_speed="log_speed"),
        athlete_keys,
        "left",
    )
    enriched = join_small_lookup(enriched, sport_stats, sport_keys, "left")

    signals = enriched.select(
        *_ID_COLUMNS, *[signal.alias(name) for name, signal in _build_signals().items()]
    )
    signals = signals.unionByName(
        _detect_impossible_travel(activities), allowMissingColumns=True
    ).fillna(0.0)
    signal_names = signals.columns[len(_ID_COLUMNS) :]
    max_signals = signals.groupBy(*_ID_COLUMNS).agg(
        *[F.max(name).alias(name) for name in signal_names]
    )
    score = 1 - reduce(mul, [1 - col(name) for name in signal_names])
    main_reason = greatest(
        *[record(strength=name, name=lit(name)) for name in signal_names]
    )["name"]
    return max_signals.select(
        *_ID_COLUMNS,
        score.alias("score"),
        when(score > 0, main_reason).alias("main_reason"),
        *signal_names
    )


def _build_signals() -> dict[str, Column]:
    distance = col("activity_distance")
    begin = begin_point()
    end = end_point()
    displacement = when(begin.is_valid() & end.is_valid(), begin.metres_to(end))
    expected_distance = positive_or_null("activity_avg_speed") * positive_or_null(
        "activity_duration_seconds"
    )
    is_inconsistent = (
        (distance < 0)
        | (col("activity_duration_seconds") <= 0)
        | (col("activity_max_speed") < col("activity_avg_speed"))
        | (col("activity_elevation_high") < col("activity_elevation_low"))
    )
    return {
        "too_fast_for_sport": _ramp(_robust_z_score("log_speed", "sport_speed"), 3, 7),
        "too_fast_for_athlete": 0.7
        * _ramp(_robust_z_score("log_speed", "own_speed"), 3, 7),
        "speed_spike": 0.6 * _ramp(_robust_z_score("log_top_speed", "top_speed"), 4, 8),
        "left_running": 0.7 * _ramp(_robust_z_score("log_duration", "duration"), 4, 7),
        "distance_exceeds_speed": 0.8
        * _ramp(try_divide(distance, expected_distance), 1.1, 2),
        "ends_out_of_reach": 0.9 * _ramp(displacement / (F.abs(distance) + 500), 1, 3),
        "contradictory_values": when(is_inconsistent, 0.5).otherwise(0.0),
    }


def _compute_robust_stats(
    df: DataFrame, keys: Sequence[str], **measures: str
) -> DataFrame:
    """Compute each measure's `median` and robust standard `deviation` per group, given at least MIN_HISTORY values."""
    aliased = df.select(
        *keys, *[col(measure).alias(name) for name, measure in measures.items()]
    )
    unpivoted = aliased.unpivot(list(keys), list(measures), "norm", "value")
    quartiles = binned_quantiles(
        unpivoted,
        [*keys, "norm"],
        col("value"),
        _PRECISION,
        low=0.25,
        median=0.5,
        high=0.75,
    )
    deviation = greatest(
        (col("high") - col("low")) / _IQR_PER_STDDEV, lit(_MIN_DEVIATION)
    )
    grouped = quartiles.filter(col("value_count") >= MIN_HISTORY).groupBy(*keys)
    baseline = record(median="median", deviation=deviation)
    return grouped.agg(
        *[F.max(when(col("norm") == name, baseline)).alias(name) for name in measures]
    )


def _robust_z_score(measure: str, baseline: str) -> Column:
    """Return the number of robust standard deviations by which a measure exceeds its group's median."""
    return (col(measure) - col(baseline)["median"]) / col(baseline)["deviation"]


def _detect_impossible_travel(activities: DataFrame) -> DataFrame:
    """Score activities that the athlete could not have reached from their previous one, even by air.

    Accounts where this is routine are assumed to be shared and are excluded, as the signal is uninformative there.
    """
    timeline = OrderedGroups(
        ["athlete_id"], ["second", "activity_id", "latitude", "longitude"]
    )
    starts = filter_valid_start_time(filter_valid_location(activities)).withColumns(
        {"second": to_epoch_seconds("start_time"), **begin_point()._asdict()}
    )
    starts = starts.select(*timeline.keys, *timeline.order).distinct()
    speed = point("before.").metres_to(point()) / (
        col("second") - col("before.second") + _CLOCK_TOLERANCE_SECONDS
    )
    impossible_journeys = checkpoint(
        timeline.previous(timeline.split(starts, activities), "before")
        .select(
            *_ID_COLUMNS,
            (0.6 * _ramp(speed / MAX_TRAVEL_METRES_PER_SECOND, 1, 2)).alias(
                "impossible_journey"
            )
        )
        .filter(col("impossible_journey") > 0)
    )
    shared_accounts = (
        impossible_journeys.groupBy("athlete_id")
        .agg(count("*").alias("journeys"))
        .join(activities.groupBy("athlete_id").count(), "athlete_id")
        .filter(
            col("journeys") >= greatest(lit(MIN_HISTORY), ROUTINE_SHARE * col("count"))
        )
    )
    return join_salted(
        impossible_journeys, shared_accounts, ["athlete_id"], "left_anti"
    )


def _ramp(value: Column, lower: float, upper: float) -> Column:
    """Scale a value linearly from 0 at `lower` to 1 at `upper`, clamped to [0, 1]. Null maps to 0."""
    return least(greatest((value - lower) / (upper - lower), lit(0.0)), lit(1.0))


def suspicious_activity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a suspicion score and its underlying signals for every stored activity."""
    return compute_suspicion_scores(read_table(spark, data_dir, "stored_activities"))
