"""Geospatial reports on activity start and end locations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    grouping,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from pacelake.functions.columns import positive_or_null
from pacelake.functions.geo import begin_point, cell_centre, end_point
from pacelake.operators.activities import filter_valid_location
from pacelake.operators.graphs import connected_components
from pacelake.operators.joins import join_salted, join_small_lookup
from pacelake.sources.tables import read_table
from pacelake.workspace import checkpoint

# Each grid cell spans about 1 km from north to south.
PLACE_CELLS_PER_DEGREE = 100


def build_heatmap(
    activities: DataFrame, zooms: Sequence[int] = (1, 10, 100)
) -> DataFrame:
    """Compute start count, athlete count and top sport per grid cell at each zoom (cells per degree)."""
    cell_keys = ["cells_per_degree", "cell_y", "cell_x"]
    levels = [
        struct(lit(zoom).alias("cells_per_degree"), *begin_point().cell(zoom))
        for zoom in zooms
    ]
    # Athletes often reuse start locations, so pre-aggregating leaves far fewer rows to explode.
    start_counts = (
        filter_valid_location(activities)
        .groupBy("athlete_id", "activity_type", array(*levels).alias("levels"))
        .count()
    )
    subtotals = (
        start_counts.select("athlete_id", "activity_type", "count", inline("levels"))
        .groupingSets(
            [[*cell_keys, "athlete_id"], [*cell_keys, "activity_type"]],
            *cell_keys,
            "athlete_id",
            "activity_type",
        )
        .agg(
            F.sum("count").alias("starts"),
            (grouping("athlete_id") == 0).alias("is_athlete"),
        )
    )
    most_frequent_first = when(
        col("activity_type").isNotNull(), struct(-col("starts"), "activity_type")
    )
    return subtotals.groupBy(*cell_keys).agg(
        F.sum(when(col("is_athlete"), col("starts"))).alias("activity_count"),
        count("athlete_id").alias("athletes"),
        F.min(most_frequent_first)["activity_type"].alias("top_type"),
    )


def classify_route_shapes(
    activities: DataFrame, max_gap_metres: float = 200.0
) -> DataFrame:
    """Classify each route as a loop or one-way by its start-to-end gap, and compute its straightness."""
    begin = begin_point()
    end = end_point()
    gap = col("gap_metres")
    shape = (
        when(gap.isNull(), "unknown")
        .when(gap <= max_gap_metres, "loop")
        .otherwise("one_way")
    )
    return activities.withColumn(
        "gap_metres", when(begin.is_valid() & end.is_valid(), begin.metres_to(end))
    ).select(
        "activity_id",
        "athlete_id",
        gap,
        shape.alias("shape"),
        (gap / positive_or_null("activity_distance")).alias("straightness"),
    )


def infer_home_locations(
    activities: DataFrame, away_threshold_metres: float = 100_000.0
) -> DataFrame:
    """Find each athlete's most frequent start cell, and how often and how far they start away from it."""
    starts = filter_valid_location(activities)
    most_frequent_first = struct(
        -col("count"), "cell_y", "cell_x", col("count").alias("home_count")
    )
    home_cells = (
        starts.groupBy("athlete_id", *begin_point().cell(PLACE_CELLS_PER_DEGREE))
        .count()
        .groupBy("athlete_id")
        .agg(F.min(most_frequent_first).alias("home"))
        .select("athlete_id", "home.cell_y", "home.cell_x", "home.home_count")
    )
    return (
        join_small_lookup(starts, home_cells, ["athlete_id"])
        .withColumn(
            "metres", cell_centre(PLACE_CELLS_PER_DEGREE).metres_to(begin_point())
        )
        .groupBy("athlete_id", "cell_y", "cell_x")
        .agg(
            count("*").alias("activity_count"),
            F.max("home_count").alias("home_count"),
            count_if(col("metres") > away_threshold_metres).alias("away_count"),
            F.max("metres").alias("farthest_metres"),
        )
    )


def find_repeated_routes(
    activities: DataFrame, min_attempts: int = 3, bucket_metres: int = 500
) -> DataFrame:
    """Find each athlete's repeated routes, keyed by sport, start cell, end cell and distance bucket."""
    begin = begin_point()
    end = end_point()
    duration = col("activity_duration_seconds")
    is_valid = (
        begin.is_valid()
        & end.is_valid()
        & (col("activity_distance") > 0)
        & (duration > 0)
    )
    attempts = activities.filter(is_valid).select(
        "athlete_id",
        "activity_type",
        *begin.cell(PLACE_CELLS_PER_DEGREE, "begin"),
        *end.cell(PLACE_CELLS_PER_DEGREE, "end"),
        floor(col("activity_distance") / bucket_metres).alias("length_band"),
        "activity_id",
        duration,
    )
    route_keys = attempts.columns[:-2]
    return (
        attempts.groupBy(*route_keys, "activity_id")
        .agg(F.min(duration).alias("least"), F.max(duration).alias("greatest"))
        .groupBy(*route_keys)
        .agg(
            count("*").alias("attempts"),
            F.min("least").alias("best_seconds"),
            F.max("greatest").alias("worst_seconds"),
            min_by("activity_id", struct("least", "activity_id")).alias(
                "best_activity_id"
            ),
        )
        .filter(col("attempts") >= min_attempts)
    )


def find_hotspots(
    activities: DataFrame, cells_per_degree: int = 1000, min_starts: int = 5
) -> DataFrame:
    """Assign each dense grid cell to a hotspot, a connected component of adjacent dense cells."""
    y, x = col("cell_y"), col("cell_x")
    dense_cells = checkpoint(
        filter_valid_location(activities)
        .groupBy(*begin_point().cell(cells_per_degree))
        .agg(count("*").alias("activity_count"))
        .filter(col("activity_count") >= min_starts)
        .withColumn("node", _cell_id(y, x))
    )
    # Adjacency is symmetric, so checking four of the eight neighbours finds every edge.
    neighbour_ids = array(
        *[_cell_id(y + dy, x + dx) for dy, dx in ((0, 1), (1, -1), (1, 0), (1, 1))]
    )
    edges = dense_cells.select(
        col("node").alias("a"), explode(neighbour_ids).alias("b")
    ).join(dense_cells.select(col("node").alias("b")), "b", "left_semi")
    cells = dense_cells.join(connected_components(edges), "node", "left")
    cells = checkpoint(cells.withColumn("component", coalesce("component", "node")))
    totals = cells.groupBy("component").agg(
        min_by(y, "node").alias("hotspot_y"),
        min_by(x, "node").alias("hotspot_x"),
        count("*").alias("hotspot_cells"),
        F.sum("activity_count").alias("hotspot_activities"),
    )
    return join_salted(cells, totals, ["component"]).drop("node", "component")


def _cell_id(y: Column, x: Column) -> Column:
    """Pack cell coordinates into a single id that sorts by `y`, then `x`."""
    return y.cast("bigint") * 2**32 + x


def start_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count activity starts and athletes per grid cell at three zoom levels.

    Cell indexes are latitude and longitude multiplied by 1, 10 or 100 and rounded down.
    """
    return build_heatmap(read_table(spark, data_dir, "stored_activities"))


def route_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify routes as loops or one-way by the gap between their start and end points.

    `straightness` is the gap divided by the activity distance. Values above 1 indicate inconsistent data.
    """
    return classify_route_shapes(read_table(spark, data_dir, "stored_activities"))


def home_and_away(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each athlete's home location and count their activities away from it.

    Home is their most frequent 0.01-degree start cell. Away means more than 100 km from its centre.
    """
    return infer_home_locations(read_table(spark, data_dir, "stored_activities"))


def repeated_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each athlete's repeated routes with their best time on each.

    Routes are directional and require at least three distinct activities.
    """
    return find_repeated_routes(read_table(spark, data_dir, "stored_activities"))


def start_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster adjacent dense grid cells into hotspots, such as trailheads and parks.

    Cells are 0.001 degrees wide and count as dense with at least five starts. Adjacency includes
    diagonals but does not wrap across the date line.
    """
    return find_hotspots(read_table(spark, data_dir, "stored_activities"))
