"""Classify an activity's sport from its measurements, to impute missing types and flag unlikely ones.

The model is a multi-resolution grid over the measurements that stores the most frequent sport in
each cell. An activity's prediction comes from its finest cell with enough support. Sports are only
used as grouping keys, so there is no limit on the number of classes.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    log2,
    max_by,
    posexplode,
    struct,
    xxhash64,
)

from pacelake.functions.clock import starts_before
from pacelake.functions.columns import positive_or_null
from pacelake.models.training_period import CUTOFF, NoTrainingDataError
from pacelake.operators.activities import filter_valid_start_time
from pacelake.operators.joins import join_small_lookup
from pacelake.sources.tables import read_table
from pacelake.workspace import scratch_folder

# For each level, the bins per doubling of speed, steepness, distance and max speed. Level 0 is a single cell.
RESOLUTIONS = (
    (0, 0, 0, 0),
    (2, 0, 0, 0),
    (2, 0.5, 0, 0),
    (4, 1, 0.5, 0),
    (4, 1, 1, 2),
    (8, 2, 2, 4),
    (32, 4, 16, 16),
    (512, 512, 512, 512),
)

# Minimum activity count for a cell's most frequent sport. Not applied at the coarsest level, or at
# the finest, where the activities in a cell are nearly identical.
MIN_VOTES = 3

_FINEST_RESOLUTION = RESOLUTIONS[-1][0]
_CELL_KEYS = ["level", "cell"]
_MODEL_SCHEMA = "level int, cell bigint, sport string"


def fit_sport_model(activities: DataFrame, model_dir: str) -> None:
    """Train on all activities that have a type and save the model to a new directory."""
    labelled = activities.filter(col("activity_type").isNotNull()).select(
        "activity_type", _bin_measurements()
    )
    if labelled.isEmpty():
        raise NoTrainingDataError("No activity has a type.")
    votes = (
        labelled.select("activity_type", _explode_cells())
        .groupBy(*_CELL_KEYS, "activity_type")
        .count()
    )
    top_sports = votes.groupBy(*_CELL_KEYS).agg(
        F.max(struct("count", "activity_type")).alias("best")
    )
    supported_cells = top_sports.filter(
        (col("best.count") >= MIN_VOTES) | col("level").isin(0, len(RESOLUTIONS) - 1)
    )
    supported_cells.select(
        *_CELL_KEYS, col("best.activity_type").alias("sport")
    ).write.parquet(model_dir)


def with_predicted_type(activities: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_type` from a saved model. Rows with no measurements also get a prediction."""
    model = activities.sparkSession.read.schema(_MODEL_SCHEMA).parquet(model_dir)
    binned = activities.select("*", _bin_measurements())
    matched_cells = join_small_lookup(
        binned.select("bins").distinct().select("bins", _explode_cells()),
        model,
        _CELL_KEYS,
    )
    predictions = matched_cells.groupBy("bins").agg(
        max_by("sport", "level").alias("predicted_type")
    )
    return join_small_lookup(binned, predictions, ["bins"]).drop("bins")


def _bin_measurements() -> Column:
    """Return an array of each measurement's bin at the finest level, with null for missing or negative values."""
    distance = col("activity_distance")
    elevation_range = F.abs(
        col("activity_elevation_high") - col("activity_elevation_low")
    )
    measurements = [
        coalesce(
            "activity_avg_speed",
            distance / positive_or_null("activity_duration_seconds"),
        ),
        elevation_range / positive_or_null("activity_distance"),
        distance,
        col("activity_max_speed"),
    ]
    # The epsilon avoids log2(0), giving zero its own bin.
    return array(
        *[floor(log2(value + 1e-6) * _FINEST_RESOLUTION) for value in measurements]
    ).alias("bins")


def _explode_cells() -> Column:
    """Explode `bins` into one row per `level` with its hashed `cell`. Missing measurements get their own bin."""

    def hash_cell(resolutions: tuple[float, ...]) -> Column:
        bins = [
            floor(col("bins")[i] * (res / _FINEST_RESOLUTION))
            for i, res in enumerate(resolutions)
            if res
        ]
        return xxhash64(
            lit(0), *[coalesce(bin_index, lit(-(2**63))) for bin_index in bins]
        )

    return posexplode(array(*map(hash_cell, RESOLUTIONS))).alias(*_CELL_KEYS)


def classify_activity_type(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train on activities before the cutoff and predict the sport of those on or after it."""
    activities = filter_valid_start_time(
        read_table(spark, data_dir, "stored_activities")
    )
    model_dir = scratch_folder(spark, "sport-model")
    fit_sport_model(activities.filter(starts_before(cutoff)), model_dir)
    scored = with_predicted_type(activities.filter(~starts_before(cutoff)), model_dir)
    return scored.select("activity_id", "activity_type", "predicted_type")
