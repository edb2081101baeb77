"""Predict athlete churn (no activity next month) using logistic regression on activity history."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    avg,
    bit_count,
    bit_or,
    col,
    count,
    datediff,
    expr,
    last_day,
    lead,
    least,
    lit,
    log,
    log1p,
)

from pacelake.functions.clock import month_index, month_start
from pacelake.models.training_period import CUTOFF, NoTrainingDataError
from pacelake.operators.activities import filter_valid_start_time
from pacelake.sources.tables import read_table
from pacelake.workspace import checkpoint, scratch_folder

HISTORY_MONTHS = 6

_MANY_MISSED = 8


def build_athlete_month_features(activities: DataFrame) -> DataFrame:
    """Build one row per athlete and active month, with `features` as of month end and the `lapsed` label."""
    athlete_months = (
        filter_valid_start_time(activities)
        .groupBy("athlete_id", month_start("start_date").alias("start_month"))
        .agg(
            bit_count(bit_or(expr("shiftleft(1L, day(start_date))"))).alias(
                "active_days"
            ),
            F.max("start_date").alias("last_date"),
        )
        .withColumn("month", month_index("start_month"))
    )
    athlete_window = Window.partitionBy("athlete_id").orderBy("month")
    trailing_window = athlete_window.rangeBetween(1 - HISTORY_MONTHS, 0)
    idle_days = datediff(last_day("start_month"), "last_date")
    avg_active_days = avg("active_days").over(trailing_window)
    active_months = count("*").over(trailing_window)
    # Estimate the workouts missed since the last activity from the athlete's average rate.
    missed_workouts = idle_days * avg_active_days / 30
    features = [
        log(col("active_days")),
        log(avg_active_days),
        active_months,
        active_months / (col("month") - F.min("month").over(trailing_window) + 1),
        idle_days,
        log1p(idle_days),
        least(missed_workouts, lit(_MANY_MISSED)),
        log1p(missed_workouts),
    ]
    return athlete_months.select(
        "athlete_id",
        "start_month",
        (~lead("month").over(athlete_window).eqNullSafe(col("month") + 1)).alias(
            "lapsed"
        ),
        array_to_vector(array(*features)).alias("features"),
    )


def fit_lapse_model(athlete_months: DataFrame, cutoff: date, model_dir: str) -> None:
    """Fit the lapse model and save it to a new directory.

    Trains on the rows from `build_athlete_month_features` whose following month ends before the cutoff.
    """
    examples = athlete_months.filter(add_months("start_month", 2) <= cutoff).withColumn(
        "label", col("lapsed").cast("int")
    )
    if examples.isEmpty():
        raise NoTrainingDataError(
            f"No active month has a known outcome before {cutoff}."
        )
    LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4).fit(examples).save(
        model_dir
    )


def with_lapse_probability(athlete_months: DataFrame, model_dir: str) -> DataFrame:
    """Score `build_athlete_month_features` rows with a saved model, replacing `features` with `lapse_probability`."""
    probability = 1 - vector_to_array(col("probability"))[0]
    scored = LogisticRegressionModel.load(model_dir).transform(athlete_months)
    return scored.select(
        "athlete_id", "start_month", "lapsed", probability.alias("lapse_probability")
    )


def predict_lapse(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = CUTOFF,
    last_month: date = date(2024, 5, 1),
) -> DataFrame:
    """Train on data before the cutoff and score each month's active athletes from the cutoff through `last_month`."""
    athlete_months = checkpoint(
        build_athlete_month_features(read_table(spark, data_dir, "stored_activities"))
    )
    model_dir = scratch_folder(spark, "lapse-model")
    fit_lapse_model(athlete_months, cutoff, model_dir)
    return with_lapse_probability(
        athlete_months.filter(col("start_month").between(cutoff, last_month)), model_dir
    )
