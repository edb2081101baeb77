"""Community dashboards: totals, leaderboards, activity patterns and cohort retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    floor,
    grouping_id,
    hour,
    month,
    row_number,
    weekday,
    when,
    year,
)

from pacelake.functions.clock import month_index, month_start
from pacelake.functions.columns import positive_or_null, sum_positive
from pacelake.operators.activities import filter_valid_start_time, get_display_names
from pacelake.operators.joins import join_lookup
from pacelake.operators.medians import histogram, middle_values
from pacelake.sources.tables import read_table
from pacelake.workspace import checkpoint

_DIMENSIONS = ("start_year", "start_month", "activity_type")
_GRAINS = {
    "month_type": ("start_year", "start_month", "activity_type"),
    "month": ("start_year", "start_month"),
    "year_type": ("start_year", "activity_type"),
    "year": ("start_year",),
    "type": ("activity_type",),
    "all": (),
}


def aggregate_calendar_totals(activities: DataFrame) -> DataFrame:
    """Compute totals and exact athlete counts by month, year and sport; `grain` names the grouping set."""
    # Pre-aggregate by athlete and month so the six grouping sets don't expand the raw rows.
    athlete_months = (
        filter_valid_start_time(activities)
        .withColumns(
            {"start_year": year("start_date"), "start_month": month("start_date")}
        )
        .groupBy(*_DIMENSIONS, "athlete_id")
        .agg(
            count("*").alias("activities"),
            sum_positive("activity_distance").alias("metres"),
            sum_positive("activity_duration_seconds").alias("seconds"),
        )
    )
    grain = coalesce(
        *[
            when(grouping_id() == _grouping_id(keys), name)
            for name, keys in _GRAINS.items()
        ]
    )
    totals = athlete_months.groupingSets(list(_GRAINS.values()), *_DIMENSIONS).agg(
        grain.alias("grain"),
        F.sum("activities").alias("activity_count"),
        count_distinct("athlete_id").alias("athletes"),
        F.sum("metres").alias("total_distance"),
        F.sum("seconds").alias("total_seconds"),
    )
    return totals.select(
        "grain",
        *_DIMENSIONS,
        "activity_count",
        "athletes",
        "total_distance",
        "total_seconds",
    )


def build_leaderboard(
    activities: DataFrame, athletes: DataFrame, top_n: int = 10
) -> DataFrame:
    """Rank the top athletes per month and sport by distance in whole metres, counting each activity once."""
    group_keys = ["start_month", "activity_type", "athlete_id"]
    totals = (
        filter_valid_start_time(activities.filter(col("activity_distance") > 0))
        .withColumn("start_month", month_start("start_date"))
        .groupBy(*group_keys, "activity_id")
        .agg(floor(F.max("activity_distance")).alias("metres"))
        .groupBy(*group_keys)
        .agg(F.sum("metres").alias("total_metres"), count("*").alias("activity_count"))
    )
    # Spark also applies the rank limit before the shuffle, so no task ranks an entire month.
    rank_window = Window.partitionBy("start_month", "activity_type").orderBy(
        desc("total_metres"), "athlete_id"
    )
    leaders = totals.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= top_n
    )
    return leaders.join(get_display_names(athletes), "athlete_id", "left").select(
        "start_month",
        "activity_type",
        "place",
        "athlete_id",
        "athlete_full_name",
        "total_metres",
        "activity_count",
    )


def aggregate_by_weekday_and_hour(activities: DataFrame) -> DataFrame:
    """Compute activity count, share of the sport and median duration per sport, local weekday and hour."""
    group_keys = ["activity_type", "start_weekday", "start_hour"]
    starts = filter_valid_start_time(activities).withColumns(
        {"start_weekday": weekday("start_date") + 1, "start_hour": hour("start_time")}
    )
    duration_histogram = checkpoint(
        histogram(starts, group_keys, positive_or_null("activity_duration_seconds"))
    )
    counts = duration_histogram.groupBy(*group_keys).agg(
        F.sum("weight").alias("activity_count")
    )
    sport_total = F.sum("activity_count").over(Window.partitionBy("activity_type"))
    return join_lookup(
        counts, middle_values(duration_histogram, group_keys), group_keys, "left"
    ).select(
        *group_keys,
        "activity_count",
        (col("activity_count") / sport_total).alias("share"),
        (col("lower_middle") / 2 + col("upper_middle") / 2).alias("median_seconds"),
    )


def retention(activities: DataFrame) -> DataFrame:
    """Compute retention by cohort (month of first activity) and months since that month."""
    months = (
        filter_valid_start_time(activities)
        .select("athlete_id", month_start("start_date").alias("month"))
        .distinct()
    )
    months_since = month_index("month") - month_index("cohort_month")
    # Every athlete is active in their first month, so the maximum active count is the cohort size.
    return (
        months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("athlete_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(count("*").alias("active_athletes"))
        .withColumn(
            "cohort_size",
            F.max("active_athletes").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", col("active_athletes") / col("cohort_size"))
    )


def _grouping_id(group_keys: tuple[str, ...]) -> int:
    return int("".join("0" if name in group_keys else "1" for name in _DIMENSIONS), 2)


def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dashboard totals by month, year and sport, with subtotals and exact athlete counts.

    Columns outside a grouping set are null, so use `grain` to distinguish a subtotal from a null sport.
    """
    return aggregate_calendar_totals(read_table(spark, data_dir, "stored_activities"))


def monthly_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten athletes by distance for each month and sport.

    Activities are deduplicated, keeping the maximum distance. Ties are broken by the smallest
    athlete id.
    """
    activities = read_table(spark, data_dir, "stored_activities")
    return build_leaderboard(activities, read_table(spark, data_dir, "stored_athletes"))


def weekday_hour_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sport's activity distribution and median duration by local weekday and hour.

    Weekdays range from 1 (Monday) to 7. The median is exact and uses only positive durations.
    """
    return aggregate_by_weekday_and_hour(
        read_table(spark, data_dir, "stored_activities")
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the athletes still active in each month after their first activity.

    An athlete who returns after a period of inactivity is counted again in that month.
    """
    return retention(read_table(spark, data_dir, "stored_activities"))
