"""Workout partner detection and graph analytics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from pacelake.operators import graphs
from pacelake.operators.joins import join_salted
from pacelake.operators.proximity import meetings
from pacelake.sources.tables import read_table
from pacelake.workspace import checkpoint, stage


def count_meetings(activity_pairs: DataFrame) -> DataFrame:
    """Aggregate `meetings` output into a distinct activity pair count and date range per athlete pair."""
    return activity_pairs.groupBy(
        col("a.athlete_id").alias("athlete_a"), col("b.athlete_id").alias("athlete_b")
    ).agg(
        count_distinct("a.activity_id", "b.activity_id").alias("meetings"),
        F.min("a.start_date").alias("first_date"),
        F.max("a.start_date").alias("last_date"),
    )


def build_partner_edges(activities: DataFrame, min_meetings: int = 2) -> DataFrame:
    """Build edges (`a`, `b`) between athletes who meet repeatedly, materialized for reuse by graph jobs."""
    frequent_pairs = count_meetings(meetings(activities)).filter(
        col("meetings") >= min_meetings
    )
    return stage(
        frequent_pairs.select(col("athlete_a").alias("a"), col("athlete_b").alias("b")),
        "partners",
    )


def find_partner_components(edges: DataFrame) -> DataFrame:
    """Assign each athlete in the `build_partner_edges` graph to a connected component."""
    members = checkpoint(
        graphs.connected_components(edges).join(graphs.degrees(edges), "node")
    )
    component_sizes = members.groupBy("component").agg(count("*").alias("group_size"))
    return join_salted(members, component_sizes, ["component"]).select(
        col("node").alias("athlete_id"),
        col("component").alias("group_id"),
        "group_size",
        col("degree").alias("partner_count"),
    )


def compute_pagerank(edges: DataFrame) -> DataFrame:
    """Compute PageRank for each athlete in the `build_partner_edges` graph."""
    return graphs.page_rank(edges).withColumnsRenamed(
        {"node": "athlete_id", "degree": "partner_count"}
    )


def workout_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of athletes who start within five minutes and 200 metres of each other.

    `meetings` counts distinct activity pairs, regardless of sport. Dates come from the activities of
    `athlete_a`.
    """
    return count_meetings(meetings(read_table(spark, data_dir, "stored_activities")))


def partner_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of athletes transitively connected by repeated joint workouts.

    Partners must meet at least twice, since once may be chance. The group id is its smallest athlete id.
    """
    return find_partner_components(
        build_partner_edges(read_table(spark, data_dir, "stored_activities"))
    )


def partner_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each athlete's centrality in the workout partner graph.

    Uses PageRank with 20 iterations and a damping factor of 0.85. Scores sum to 1.
    """
    return compute_pagerank(
        build_partner_edges(read_table(spark, data_dir, "stored_activities"))
    )
