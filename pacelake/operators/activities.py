"""Base views of the stored tables, used by most reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pacelake.functions.clock import is_valid_timestamp, parse_date, parse_timestamp
from pacelake.functions.geo import begin_point


def filter_valid_start_time(activities: DataFrame) -> DataFrame:
    """Keep activities with a valid timestamp and add the local `start_time` and `start_date`."""
    timestamp_column = "activity_timestamp"
    start_columns = {
        "start_time": parse_timestamp(timestamp_column),
        "start_date": parse_date(timestamp_column),
    }
    return activities.filter(is_valid_timestamp(timestamp_column)).withColumns(
        start_columns
    )


def filter_valid_location(activities: DataFrame) -> DataFrame:
    """Keep activities with a valid begin point."""
    return activities.filter(begin_point().is_valid())


def compute_daily_totals(
    activities: DataFrame, measure: str, output_column: str
) -> DataFrame:
    """Sum a measure's positive values per athlete and start date, omitting dates that have none.

    The result has at most one row per athlete per day, regardless of activity count, so windows
    partitioned by athlete are safe.
    """
    valid_activities = filter_valid_start_time(activities.filter(col(measure) > 0))
    return valid_activities.groupBy("athlete_id", "start_date").agg(
        F.sum(measure).alias(output_column)
    )


def get_display_names(athletes: DataFrame) -> DataFrame:
    """Return the lexicographically smallest `athlete_full_name` for each athlete."""
    return athletes.groupBy("athlete_id").agg(
        F.min("athlete_full_name").alias("athlete_full_name")
    )
