"""Performance reports: personal bests, distance records, speed trends and outliers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    min_by,
    regr_slope,
    struct,
    unix_date,
    when,
)

from pacelake.functions.columns import record
from pacelake.operators.activities import filter_valid_start_time
from pacelake.operators.joins import join_salted, join_small_lookup
from pacelake.operators.medians import histogram, middle_values
from pacelake.operators.ordered import OrderedGroups
from pacelake.sources.tables import read_table
from pacelake.workspace import checkpoint

METRICS = ("distance", "duration_seconds", "avg_speed", "max_speed", "elevation_high")

_ATHLETE_SPORT = ["athlete_id", "activity_type"]


def find_personal_bests(activities: DataFrame) -> DataFrame:
    """Return the maximum per athlete, sport and metric, with its smallest activity id and tie count."""
    max_values = activities.groupBy(*_ATHLETE_SPORT).agg(
        *[F.max(f"activity_{m}").alias(m) for m in METRICS]
    )
    metric_structs = [
        record(
            metric=lit(m),
            best_value=when(col(f"activity_{m}") == col(m), col(m).cast("double")),
        )
        for m in METRICS
    ]
    return (
        join_small_lookup(activities, max_values, _ATHLETE_SPORT)
        .select(
            *_ATHLETE_SPORT,
            col("activity_id").alias("id"),
            inline(array(*metric_structs)),
        )
        .filter(col("best_value").isNotNull())
        .groupBy(*_ATHLETE_SPORT, "metric", "best_value")
        .agg(
            F.min("id").alias("activity_id"),
            count_distinct("id").alias("tied_activities"),
        )
    )


def find_distance_records(activities: DataFrame) -> DataFrame:
    """Find activities that exceed the athlete's previous maximum distance in the same sport."""
    longest_first = struct(-col("activity_distance"), "activity_id")
    longest_per_start = (
        filter_valid_start_time(activities.filter(col("activity_distance") > 0))
        .groupBy(*_ATHLETE_SPORT, "start_time")
        .agg(
            min_by("activity_id", longest_first).alias("activity_id"),
            F.max("activity_distance").alias("record_distance"),
        )
    )
    history = OrderedGroups(_ATHLETE_SPORT, ["start_time"])
    with_previous = history.max_before(
        history.split(longest_per_start, activities),
        "previous_record",
        col("record_distance"),
    )
    is_record = col("record_distance") > coalesce("previous_record", lit(0.0))
    return with_previous.filter(is_record).select(
        *longest_per_start.columns, "previous_record"
    )


def fit_speed_trends(activities: DataFrame, min_days: int = 10) -> DataFrame:
    """Fit the least-squares yearly change in speed for each athlete and sport with enough active days."""
    speed = col("activity_avg_speed")
    trends = (
        filter_valid_start_time(activities.filter(speed > 0))
        .groupBy(*_ATHLETE_SPORT)
        .agg(
            count("*").alias("activity_count"),
            avg(speed).alias("mean_speed"),
            (regr_slope(speed, unix_date("start_date")) * 365).alias("speed_per_year"),
            (
                (count_distinct("start_date") >= min_days)
                & (F.min(speed) < F.max(speed))
            ).alias("is_telling"),
        )
    )
    return trends.filter("is_telling").drop("is_telling")


def find_speed_outliers(activities: DataFrame, mad_threshold: float = 6.0) -> DataFrame:
    """Find activities over `mad_threshold` median absolute deviations (MAD) from their sport's median speed."""
    sport_keys = ["activity_type"]
    speed = col("activity_avg_speed")
    valid_activities = activities.filter(speed > 0)

    def compute_medians(
        counts: DataFrame, keys: list[str], output_col: str
    ) -> DataFrame:
        return middle_values(counts, keys).select(
            *keys, col("lower_middle").alias(output_col)
        )

    # Derive the median and MAD from the same speed histogram so they share one table scan.
    speed_histogram = checkpoint(histogram(valid_activities, sport_keys, speed))
    with_median = join_salted(
        speed_histogram,
        compute_medians(speed_histogram, sport_keys, "median_speed"),
        sport_keys,
    )
    mad_keys = [*sport_keys, "median_speed"]
    deviations = histogram(
        with_median, mad_keys, F.abs(col("value") - col("median_speed")), col("weight")
    )
    sport_stats = compute_medians(checkpoint(deviations), mad_keys, "spread").filter(
        col("spread") > 0
    )

    residual = speed - col("median_speed")
    return (
        join_small_lookup(valid_activities, sport_stats, sport_keys)
        .filter(F.abs(residual) > mad_threshold * col("spread"))
        .select(
            "activity_id", "athlete_id", *sport_keys, speed, "median_speed", "spread"
        )
        .withColumn("score", residual / col("spread"))
    )


def personal_bests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's personal bests for distance, duration, speed and elevation per sport.

    Values aren't checked for plausibility; `speed_outliers` and `suspicious_activity_scores` do that.
    """
    return find_personal_bests(read_table(spark, data_dir, "stored_activities"))


def record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every activity that set a new personal distance record at the time.

    An athlete's first activity in a sport counts as a record. Tying an existing record does not.
    """
    return find_distance_records(read_table(spark, data_dir, "stored_activities"))


def speed_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the linear speed trend for each athlete and sport.

    A trend requires at least ten active days and non-constant speed.
    """
    return fit_speed_trends(read_table(spark, data_dir, "stored_activities"))


def speed_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities that are unusually fast or slow for their sport, e.g. a device left on in a car.

    Medians are exact and use the lower middle value. A sport whose MAD (`spread`) is 0 has no outliers.
    """
    return find_speed_outliers(read_table(spark, data_dir, "stored_activities"))
