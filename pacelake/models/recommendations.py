"""Recommend start locations that an athlete hasn't visited.

A location is scored by its proximity to the athlete's visited locations, weighted by visit count,
and by its number of visitors. Athletes with too few nearby candidates also get the globally most
popular locations. No step generates athlete pairs per location or location pairs per athlete.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    least,
    lit,
    row_number,
    sequence,
    sqrt,
)

from pacelake.functions.clock import starts_before
from pacelake.functions.geo import begin_point
from pacelake.models.training_period import CUTOFF
from pacelake.operators.activities import filter_valid_start_time, filter_valid_location
from pacelake.operators.joins import join_salted
from pacelake.operators.ordered import OrderedGroups
from pacelake.sources.tables import read_table
from pacelake.workspace import checkpoint

CELLS_PER_DEGREE = 100
NEARBY_CELLS = 2

_CELL_KEYS = ["cell_y", "cell_x"]
_VISIT_KEYS = ["athlete_id", *_CELL_KEYS]
_RANKS_PER_ROW = 10_000


def recommend(activities: DataFrame, picks: int = 5) -> DataFrame:
    """Return the top `picks` unvisited cells for each athlete with a valid location, ranked in `pick`.

    An athlete gets fewer only if no more unvisited cells exist.
    """
    visits = checkpoint(
        filter_valid_location(activities)
        .groupBy("athlete_id", *begin_point().cell(CELLS_PER_DEGREE))
        .count()
    )
    places = checkpoint(visits.groupBy(*_CELL_KEYS).agg(count("*").alias("visitors")))
    nearby = checkpoint(
        _select_top_unvisited(_get_nearby_candidates(visits, places), visits, picks)
    )

    covered_athletes = (
        nearby.groupBy("athlete_id")
        .agg(count("*").alias("found"))
        .filter(col("found") == picks)
    )
    visited_counts = visits.groupBy("athlete_id").agg(count("*").alias("tried"))
    popular = _get_popular_candidates(
        visited_counts.join(covered_athletes, "athlete_id", "left_anti"), places, picks
    )
    candidates = (
        nearby.drop("pick")
        .unionByName(popular)
        .groupBy(*_VISIT_KEYS)
        .agg(F.max("score").alias("score"))
    )
    return _select_top_unvisited(candidates, visits, picks).select(
        "athlete_id", "pick", *_CELL_KEYS
    )


def _get_nearby_candidates(visits: DataFrame, places: DataFrame) -> DataFrame:
    """Return the known locations near each athlete's visited cells, with positive scores."""
    offsets = explode(sequence(lit(-NEARBY_CELLS), lit(NEARBY_CELLS)))
    dy, dx = col("dy"), col("dx")
    proximity_scores = (
        visits.withColumn("dy", offsets)
        .withColumn("dx", offsets)
        .groupBy(
            "athlete_id",
            (col("cell_y") + dy).alias("cell_y"),
            (col("cell_x") + dx).alias("cell_x"),
        )
        .agg(F.sum(sqrt("count") / (1 + dy * dy + dx * dx)).alias("pull"))
    )
    score = col("pull") * F.pow("visitors", lit(0.25))
    return join_salted(checkpoint(proximity_scores), places, _CELL_KEYS).select(
        *_VISIT_KEYS, score.alias("score")
    )


def _get_popular_candidates(
    athletes: DataFrame, places: DataFrame, picks: int
) -> DataFrame:
    """Return each hemisphere's top `tried + picks` locations per athlete, with negative scores.

    Taking that many leaves enough candidates once the visited locations are removed.
    """
    ranking = OrderedGroups(["is_east"], ["rarity", *_CELL_KEYS])
    scored = places.withColumns(
        {"is_east": col("cell_x") >= 0, "rarity": 1 / col("visitors")}
    )
    ranked = ranking.sum_before(ranking.split(scored), "rank", lit(1))

    # Generate the ranks in two steps to keep the arrays small, even for an athlete with many visited cells.
    max_rank = col("tried") + picks - 1
    chunk_start = col("first")
    candidate_ranks = (
        athletes.withColumn(
            "first", explode(sequence(lit(0), max_rank, lit(_RANKS_PER_ROW)))
        )
        .withColumn(
            "rank",
            explode(
                sequence(chunk_start, least(chunk_start + _RANKS_PER_ROW - 1, max_rank))
            ),
        )
        .withColumn("is_east", explode(lit([False, True])))
    )
    return join_salted(candidate_ranks, ranked, ["is_east", "rank"]).select(
        *_VISIT_KEYS, (-col("rarity")).alias("score")
    )


def _select_top_unvisited(
    candidates: DataFrame, visits: DataFrame, picks: int
) -> DataFrame:
    score_window = Window.partitionBy("athlete_id").orderBy(desc("score"), *_CELL_KEYS)
    unvisited = candidates.join(visits, _VISIT_KEYS, "left_anti")
    return unvisited.withColumn("pick", row_number().over(score_window)).filter(
        col("pick") <= picks
    )


def recommend_start_places(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend five new start locations per athlete, based on all activities before the cutoff."""
    return recommend(
        filter_valid_start_time(
            read_table(spark, data_dir, "stored_activities")
        ).filter(starts_before(cutoff))
    )
