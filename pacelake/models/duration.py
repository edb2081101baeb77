"""Predict activity duration from athlete, sport and distance.

The model is a lookup table of paces in log seconds per metre at three levels: global, per sport, and
per athlete and sport. It uses medians for robustness to outliers, such as a recorder left running. Each
athlete's pace is shrunk towards the sport's pace, with less shrinkage as their activity count grows.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, exp, explode, lit, log, when

from pacelake.functions.clock import starts_before
from pacelake.models.training_period import CUTOFF, NoTrainingDataError
from pacelake.operators.activities import filter_valid_start_time
from pacelake.operators.joins import join_salted, join_small_lookup
from pacelake.operators.medians import binned_quantiles
from pacelake.sources.tables import read_table
from pacelake.workspace import scratch_folder

# Weight of the sport-level prior, as an equivalent number of the athlete's own activities.
SPORT_WEIGHT = 2

_KEYS = ["athlete_id", "activity_type"]
_PRECISION = 0.02
_SPORT_PACES_SCHEMA = "activity_type string, is_everybody boolean, sport_pace double"
_ATHLETE_PACES_SCHEMA = (
    "athlete_id bigint, activity_type string, value_count bigint, own_pace double"
)


def fit_pace_model(activities: DataFrame, model_dir: str) -> None:
    """Fit median paces on activities with positive distance and duration, and save them to a new directory."""
    distance = col("activity_distance")
    duration = col("activity_duration_seconds")
    valid_activities = activities.filter((distance > 0) & (duration > 0))
    log_pace = log(duration) - log(distance)
    binned_quantiles(
        valid_activities, _KEYS, log_pace, _PRECISION, own_pace=0.5
    ).write.parquet(f"{model_dir}/athletes")

    rollup_rows = valid_activities.withColumn(
        "is_everybody", explode(lit([False, True]))
    )
    rollup_rows = rollup_rows.withColumn(
        "activity_type", when(~col("is_everybody"), col("activity_type"))
    )
    sport_paces = binned_quantiles(
        rollup_rows,
        ["activity_type", "is_everybody"],
        log_pace,
        _PRECISION,
        sport_pace=0.5,
    )
    sport_paces.write.parquet(f"{model_dir}/sports")


def with_predicted_seconds(activities: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_seconds` from a saved model, using each row's athlete, activity type and distance."""
    spark = activities.sparkSession
    sport_paces = spark.read.schema(_SPORT_PACES_SCHEMA).parquet(f"{model_dir}/sports")
    global_row = sport_paces.filter("is_everybody").first()
    if global_row is None:
        raise NoTrainingDataError("No activity has a positive distance and duration.")
    enriched = join_salted(
        activities,
        spark.read.schema(_ATHLETE_PACES_SCHEMA).parquet(f"{model_dir}/athletes"),
        _KEYS,
        "left",
    )
    enriched = join_small_lookup(
        enriched, sport_paces.filter(~col("is_everybody")), ["activity_type"], "left"
    )

    prior = coalesce("sport_pace", lit(global_row.sport_pace))
    athlete_weight = col("value_count") / (col("value_count") + SPORT_WEIGHT)
    pace = exp(prior + coalesce(athlete_weight * (col("own_pace") - prior), lit(0.0)))
    return enriched.select(
        *activities.columns,
        (pace * col("activity_distance")).alias("predicted_seconds"),
    )


def predict_duration(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train on activities before the cutoff and predict durations for those on or after it."""
    activities = filter_valid_start_time(
        read_table(spark, data_dir, "stored_activities").filter(
            col("activity_distance") > 0
        )
    )
    model_dir = scratch_folder(spark, "pace-model")
    fit_pace_model(activities.filter(starts_before(cutoff)), model_dir)
    scored = with_predicted_seconds(
        activities.filter(~starts_before(cutoff)), model_dir
    )
    return scored.select(
        "activity_id", "athlete_id", "activity_duration_seconds", "predicted_seconds"
    )
