"""Forecast each athlete's distance for the coming month to suggest a goal.

The forecast is the athlete's level (an exponentially weighted mean of recent active months) multiplied by
a factor based on training frequency and recently missed workouts. Factors are fitted to minimize absolute
error over all earlier months, so an athlete who appears to have lapsed gets a forecast of 0.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from pacelake.functions.clock import month_start
from pacelake.functions.columns import record
from pacelake.operators.activities import filter_valid_start_time
from pacelake.sources.tables import read_table
from pacelake.workspace import checkpoint

LEVEL_MONTHS = 6
ACTIVE_MONTHS = 3
MONTHLY_DECAY = 0.5

_CANDIDATE_FACTORS = [step / 20 for step in range(31)]
_MAX_ABSENCE_BUCKET = 6
_MONTHLY_WORKOUT_THRESHOLDS = (3, 10, 60)


def build_monthly_features(activities: DataFrame) -> DataFrame:
    """Build one feature row per athlete and `month` with activity in the preceding three months.

    `level`, `band` and `previous_distance` use only earlier months; `distance` is the month's actual total.
    """
    monthly_totals = (
        filter_valid_start_time(activities.filter(col("activity_distance") > 0))
        .groupBy("athlete_id", month_start("start_date").alias("active_month"))
        .agg(
            F.sum("activity_distance").alias("metres"),
            count("*").alias("workouts"),
            F.max("start_date").alias("last_date"),
        )
    )
    lag_months = col("age")
    weight = when(lag_months > 0, F.pow(lit(MONTHLY_DECAY), lag_months))
    features = (
        monthly_totals.withColumn("age", explode(sequence(lit(0), lit(LEVEL_MONTHS))))
        .groupBy("athlete_id", add_months("active_month", lag_months).alias("month"))
        .agg(
            F.sum(when(lag_months == 0, col("metres")).otherwise(0.0)).alias(
                "distance"
            ),
            F.sum(when(lag_months == 1, col("metres")).otherwise(0.0)).alias(
                "previous_distance"
            ),
            (F.sum(weight * col("metres")) / F.sum(weight)).alias("level"),
            (F.sum(weight * col("workouts")) / F.sum(weight)).alias("workouts"),
            F.max(when(lag_months > 0, col("last_date"))).alias("last_date"),
        )
        .filter(col("last_date") >= add_months("month", -ACTIVE_MONTHS))
    )
    missed_workouts = (datediff("month", "last_date") - 1) * least(
        col("workouts") / 30, lit(1.0)
    )
    band = record(
        absence=least(floor(sqrt(2 * missed_workouts)), lit(_MAX_ABSENCE_BUCKET)),
        frequency=sum(
            (col("workouts") >= threshold).cast("int")
            for threshold in _MONTHLY_WORKOUT_THRESHOLDS
        ),
    )
    return features.withColumn("band", band).drop("workouts", "last_date")


def fit_band_factors(features: DataFrame) -> DataFrame:
    """Grid-search the level multiplier (`factor`) that minimizes absolute error per absence and frequency `band`."""
    errors = [
        struct(
            F.sum(F.abs(factor * col("level") - col("distance"))),
            lit(factor).alias("factor"),
        )
        for factor in _CANDIDATE_FACTORS
    ]
    return features.groupBy("band").agg(least(*errors)["factor"].alias("factor"))


def forecast_distance(activities: DataFrame, month: date) -> DataFrame:
    """Compute each recently active athlete's `forecast_distance` for the month starting on `month`."""
    features = checkpoint(build_monthly_features(activities))
    # Safe to broadcast: there is at most one factor per band, and the number of bands is fixed.
    factors = broadcast(fit_band_factors(features.filter(col("month") < month)))
    return (
        features.filter(col("month") == month)
        .join(factors, "band", "left")
        .withColumn("forecast_distance", col("level") * coalesce("factor", lit(1.0)))
        .select("athlete_id", "previous_distance", "distance", "forecast_distance")
    )


def forecast_monthly_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's June 2024 forecast alongside their actual May and June distances."""
    june_forecast = forecast_distance(
        read_table(spark, data_dir, "stored_activities"), date(2024, 6, 1)
    )
    return june_forecast.withColumnsRenamed(
        {"previous_distance": "may_distance", "distance": "june_distance"}
    )
