"""Overlap detection and sessionization of each athlete's activities.

Both reports compare each start time with the running maximum of the preceding activities' end
times, which avoids a self-join.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count_distinct,
    least,
    when,
)

from pacelake.functions.clock import to_epoch_seconds, from_epoch_seconds
from pacelake.functions.columns import record
from pacelake.operators.activities import filter_valid_start_time
from pacelake.operators.ordered import OrderedGroups
from pacelake.sources.tables import read_table


def overlaps(activities: DataFrame) -> DataFrame:
    """Find activities that start before an earlier activity by the same athlete has ended."""
    intervals = (
        _get_activity_intervals(activities)
        .groupBy("athlete_id", "activity_id")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
    )
    timeline = OrderedGroups(["athlete_id"], ["start", "activity_id"])
    # Invert the id's bits so that ties on end time resolve to the smallest id.
    end_sort_key = record(end="end", inverted_id=bitwise_not("activity_id"))
    return (
        timeline.max_before(
            timeline.split(intervals, activities), "other", end_sort_key
        )
        .filter(col("start") < col("other.end"))
        .select(
            "athlete_id",
            "activity_id",
            from_epoch_seconds(col("start")).alias("start_time"),
            bitwise_not("other.inverted_id").alias("other_activity_id"),
            (least("end", "other.end") - col("start")).alias("overlap_seconds"),
        )
    )


def find_multisport_sessions(
    activities: DataFrame, max_gap_seconds: int = 1800
) -> DataFrame:
    """Sessionize each athlete's activities by inactivity gap and return sessions with two or more sports."""
    timeline = OrderedGroups(["athlete_id"], ["start", "activity_id", "activity_type"])
    intervals = (
        _get_activity_intervals(activities)
        .groupBy(*timeline.keys, *timeline.order)
        .agg(F.max("end").alias("end"))
    )
    intervals = timeline.max_before(
        timeline.split(intervals, activities), "reach", col("end")
    )

    is_session_start = col("reach").isNull() | (
        col("start") - max_gap_seconds > col("reach")
    )
    intervals = intervals.withColumn("opening", when(is_session_start, col("start")))
    intervals = timeline.max_before(intervals, "last_opening", col("opening"))

    # Most sessions have a single activity, so filter those out before computing the distinct counts.
    is_singleton = is_session_start & (
        timeline.peek(col("start")) - max_gap_seconds > col("end")
    )
    return (
        intervals.withColumn("is_alone", is_singleton)
        .filter(~col("is_alone").eqNullSafe(True))
        .groupBy(
            "athlete_id",
            from_epoch_seconds(coalesce("opening", "last_opening")).alias(
                "session_start"
            ),
        )
        .agg(
            from_epoch_seconds(F.max("end")).alias("session_end"),
            count_distinct("activity_id").alias("activity_count"),
            count_distinct("activity_type").cast("int").alias("type_count"),
        )
        .filter(col("type_count") >= 2)
    )


def _get_activity_intervals(activities: DataFrame) -> DataFrame:
    """Keep activities with a valid start time and positive duration, adding `start` and `end` in epoch seconds."""
    duration = col("activity_duration_seconds")
    valid_activities = filter_valid_start_time(
        activities.filter(duration > 0)
    ).withColumn("start", to_epoch_seconds("start_time"))
    return valid_activities.withColumn("end", col("start") + duration)


def overlapping_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities overlapping an earlier one by the same athlete, e.g. when two devices record a workout.

    Each is paired with the earlier activity that ends last. Intervals that only share an endpoint
    do not overlap.
    """
    return overlaps(read_table(spark, data_dir, "stored_activities"))


def multisport_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sessions of back-to-back activities that combine two or more sports, such as a triathlon.

    A session continues as long as the next activity starts within 30 minutes of the session's
    latest end time.
    """
    return find_multisport_sessions(read_table(spark, data_dir, "stored_activities"))
