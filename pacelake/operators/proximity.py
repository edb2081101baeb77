"""Find activities by different athletes that start close together, using a spatiotemporal self-join.

Starts are indexed on a grid over 3D space and time. Each start belongs to one cell and probes every
cell within its search range, two or three on average. Candidate pairs are joined on the cell, then
filtered by exact distance. Using 3D coordinates avoids special cases at the poles and the antimeridian.

Most cells have only one athlete and are pruned early. In the rest, the starts of the athlete with the
most rows (`host`) are never compared with each other. A very active account in one location therefore
costs only its comparisons with other athletes, and cells with many athletes are joined in blocks.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from pacelake.functions.clock import to_epoch_seconds
from pacelake.functions.geo import begin_point, point
from pacelake.operators.activities import filter_valid_start_time, filter_valid_location
from pacelake.operators.joins import (
    BLOCK_ROWS,
    join_in_blocks,
    join_salted,
    join_small_lookup,
)
from pacelake.workspace import checkpoint, stage

# Cell sizes as multiples of the search radius: larger cells mean fewer probes but more comparisons.
_SPACE_EDGE, _TIME_EDGE = 8, 3

# Pads the search radius so that floating-point error in a coordinate cannot cause a missed cell.
_TOLERANCE_METRES = 0.01


class _Axis(NamedTuple):
    """A grid dimension: its column, cell size, and backward and forward search distances."""

    column: str
    edge: float
    back: float
    ahead: float

    def own_index(self, offset: float = 0) -> Column:
        return floor((col(self.column) + offset) / self.edge)

    def indexes_in_reach(self) -> Column:
        return sequence(self.own_index(-self.back), self.own_index(self.ahead))


def meetings(
    activities: DataFrame,
    max_metres: float = 200.0,
    max_seconds: int = 300,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return pairs of nearby starts as structs `a` and `b`, where `a` has the smaller athlete id.

    Each struct has `athlete_id`, `activity_id` and `start_date`. The result may contain duplicate pairs.
    """
    cells_df = checkpoint(
        _filter_shared_cells(
            stage(_explode_to_grid_cells(activities, max_metres, max_seconds), "visits")
        ).distinct()
    )
    athlete_counts_df = cells_df.groupBy("cell", "start.athlete_id").count()
    top_athletes_df = athlete_counts_df.groupBy("cell").agg(
        max_by("athlete_id", struct("count", "athlete_id")).alias("host")
    )
    cells_df = checkpoint(join_salted(cells_df, top_athletes_df, ["cell"]))

    is_top_athlete = col("start.athlete_id") == col("host")
    probe_df = cells_df.select(
        "cell", is_top_athlete.alias("by_host"), col("start").alias("early")
    )
    by_host_key = explode(
        when(is_top_athlete, lit([False])).otherwise(lit([False, True]))
    )
    indexed_df = cells_df.filter("resides").select(
        "cell", by_host_key.alias("by_host"), col("start").alias("late")
    )

    early, late = col("early"), col("late")
    is_match = (
        (early["athlete_id"] != late["athlete_id"])
        & (late["second"] - early["second"]).between(0, max_seconds)
        & (point("early.").metres_to(point("late.")) <= max_metres)
    )
    pairs_df = join_in_blocks(
        probe_df, indexed_df, ["cell", "by_host"], block_rows
    ).filter(is_match)
    return pairs_df.select(
        least(early, late).alias("a"), greatest(early, late).alias("b")
    )


def _explode_to_grid_cells(
    activities: DataFrame, max_metres: float, max_seconds: int
) -> DataFrame:
    """Return one row per `start` and `cell` in range. Cell ids are hashes; collisions only add comparisons."""
    radius = max_metres + _TOLERANCE_METRES
    axes = [
        _Axis(name, _SPACE_EDGE * radius, back=radius, ahead=radius) for name in "xyz"
    ]
    # The earlier start of a pair probes for the later one, so only search forward in time.
    axes.append(
        _Axis("second", _TIME_EDGE * max(max_seconds, 1), back=0, ahead=max_seconds)
    )

    start_point = begin_point()
    coordinates = dict(zip("xyz", start_point.in_space(), strict=True))
    starts_df = filter_valid_start_time(filter_valid_location(activities)).withColumns(
        {
            **start_point._asdict(),
            **coordinates,
            "second": to_epoch_seconds("start_time"),
        }
    )
    starts_df = starts_df.withColumns(
        {
            "start": struct(
                "athlete_id",
                "activity_id",
                "start_date",
                "second",
                "latitude",
                "longitude",
            ),
            "own_cell": xxhash64(*[axis.own_index() for axis in axes]),
        }
    )
    for axis in axes:
        starts_df = starts_df.withColumn(axis.column, explode(axis.indexes_in_reach()))
    cell = xxhash64(*[axis.column for axis in axes])
    return starts_df.select(
        "start", cell.alias("cell"), (cell == col("own_cell")).alias("resides")
    )


def _filter_shared_cells(cells_df: DataFrame) -> DataFrame:
    """Keep rows whose cell contains at least one start and is probed by more than one athlete."""
    is_shared = bool_or("resides") & (
        F.min("start.athlete_id") < F.max("start.athlete_id")
    )
    shared_cells_df = (
        cells_df.groupBy("cell")
        .agg(is_shared.alias("is_shared"))
        .filter("is_shared")
        .select("cell")
    )
    return join_small_lookup(cells_df, shared_cells_df, ["cell"], "left_semi")
