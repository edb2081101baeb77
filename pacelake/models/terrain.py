"""Estimate terrain elevation from activities, to impute missing elevations.

The model is a tile pyramid of median elevations. Each level's tiles are four times as wide as
those of the level below, from about 400 metres up to the whole world. A point's prediction is the
elevation of the smallest populated tile that contains it.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, min_by, shiftright

from pacelake.functions.clock import starts_before
from pacelake.functions.columns import record
from pacelake.functions.geo import Point, begin_point
from pacelake.models.training_period import CUTOFF
from pacelake.operators.activities import filter_valid_start_time, filter_valid_location
from pacelake.operators.joins import join_salted, join_small_lookup
from pacelake.operators.medians import binned_quantiles
from pacelake.sources.tables import read_table
from pacelake.workspace import checkpoint, scratch_folder

CELLS_PER_DEGREE = 256
LEVELS = 10
SEA_LEVEL = 0.0

_PRECISION_METRES = 1.0
_CELL_KEYS = ["cell_y", "cell_x"]
_TILE_KEYS = ["level", "tile_y", "tile_x"]
_PYRAMID_SCHEMA = "level int, tile_y int, tile_x int, height double"


def fit_terrain_model(activities: DataFrame, model_dir: str) -> None:
    """Train on geolocated activities with an `activity_elevation_low` and save the model to a new directory."""
    elevations = activities.select(*_cell(), "activity_elevation_low")
    cells = binned_quantiles(
        elevations,
        _CELL_KEYS,
        col("activity_elevation_low"),
        _PRECISION_METRES,
        height=0.5,
    )
    # Coarser levels use the median of cell medians, so that one busy trailhead doesn't dominate a region.
    tiles = binned_quantiles(
        cells.select("height", _explode_tiles()),
        _TILE_KEYS,
        col("height"),
        _PRECISION_METRES,
        height=0.5,
    )
    tiles.write.parquet(model_dir)


def with_predicted_low(activities: DataFrame, model_dir: str) -> DataFrame:
    """Add `predicted_low` from a saved model to activities with a valid begin point."""
    pyramid = activities.sparkSession.read.schema(_PYRAMID_SCHEMA).parquet(model_dir)
    with_cells = activities.select("*", *_cell())
    predictions = (
        join_salted(
            checkpoint(with_cells.select(*_CELL_KEYS).distinct()).select(
                *_CELL_KEYS, _explode_tiles()
            ),
            pyramid,
            _TILE_KEYS,
        )
        .groupBy(*_CELL_KEYS)
        .agg(min_by("height", "level").alias("predicted_low"))
    )
    return (
        join_small_lookup(with_cells, predictions, _CELL_KEYS, "left")
        .drop(*_CELL_KEYS)
        .fillna({"predicted_low": SEA_LEVEL})
    )


def _cell() -> list[Column]:
    """Return cell indexes relative to the map's south-west corner, so that the top level has a single tile."""
    begin = begin_point()
    return Point(begin.latitude + 90, begin.longitude + 180).cell(CELLS_PER_DEGREE)


def _explode_tiles() -> Column:
    """Explode a cell into one row per level with the tile that contains it."""
    tiles = [
        record(
            level=lit(level),
            tile_y=shiftright("cell_y", 2 * level),
            tile_x=shiftright("cell_x", 2 * level),
        )
        for level in range(LEVELS)
    ]
    return inline(array(*tiles))


def impute_elevation(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Train on known elevations before the cutoff and predict the minimum elevation of the remaining activities."""
    activities = filter_valid_start_time(
        filter_valid_location(read_table(spark, data_dir, "stored_activities"))
    )
    is_training_row = starts_before(cutoff) & col("activity_elevation_low").isNotNull()
    model_dir = scratch_folder(spark, "terrain-model")
    fit_terrain_model(activities.filter(is_training_row), model_dir)
    scored = with_predicted_low(activities.filter(~is_training_row), model_dir)
    return scored.select("activity_id", "activity_elevation_low", "predicted_low")
