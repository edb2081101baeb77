"""Algorithms for undirected graphs, represented as DataFrames of edges between BIGINT nodes `a` and `b`.

Every step is an aggregation with a map-side combine or a join whose hot keys are salted,
so no task ever holds all the neighbours of a high-degree node.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    when,
)

from pacelake.functions.columns import record
from pacelake.operators.joins import HotKeys, join_salted
from pacelake.workspace import checkpoint, stage

_ITERATIONS_PER_CHECKPOINT = 4


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, as `node` and `neighbour`."""
    return edges.select(
        inline(array(record(node="a", neighbour="b"), record(node="b", neighbour="a")))
    )


def degrees(edges: DataFrame) -> DataFrame:
    """Compute the `degree` of each `node`, assuming there are no duplicate edges."""
    return symmetrize_edges(edges).groupBy("node").agg(count("*").alias("degree"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has a neighbour with its `component`, identified by the smallest node in it.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which never increase the number of edges and need only
    logarithmically many iterations, even on a path graph.
    """
    oriented_edges = edges.filter(col("a") != col("b"))
    oriented_edges = stage(
        oriented_edges.select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        ),
        "links",
    )
    while not _is_star_forest(oriented_edges):
        oriented_edges = stage(
            _small_star(_large_star(oriented_edges), HotKeys(oriented_edges, ["a"])),
            "links",
        )
    return (
        symmetrize_edges(oriented_edges)
        .groupBy("node")
        .agg(F.min(least("node", "neighbour")).alias("component"))
    )


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each `node` with its `degree` and PageRank `score` after a fixed number of power iterations."""
    nodes = stage(degrees(edges), "nodes")
    uniform_score = 1 / max(nodes.count(), 1)
    hot_keys = HotKeys(symmetrize_edges(edges), ["node"])
    directed_edges = stage(hot_keys.join(symmetrize_edges(edges), nodes), "arcs")

    scores = nodes.select("node", lit(uniform_score).alias("score"))
    updated_score = (1 - damping) * uniform_score + damping * F.sum(
        col("score") / col("degree")
    )
    for iteration in range(1, iterations + 1):
        contributions = hot_keys.join(directed_edges, scores)
        scores = contributions.groupBy(col("neighbour").alias("node")).agg(
            updated_score.alias("score")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
    return nodes.join(scores, "node")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    node_stats = (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("links"), F.min("neighbour").alias("least"))
    )
    return node_stats.filter(
        (col("least") < col("node")) & (col("links") > 1)
    ).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    min_neighbours = (
        edges.groupBy("a").agg(F.min("b").alias("least")).withColumnRenamed("a", "b")
    )
    return join_salted(edges, min_neighbours, ["b"], "left").select(
        "a", coalesce("least", "b").alias("b")
    )


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("a").agg(F.min("b").alias("least"))
    source_node = when(col("b") == col("least"), col("a")).otherwise(col("b"))
    return (
        hot_keys.join(edges, min_neighbours)
        .select(source_node.alias("a"), col("least").alias("b"))
        .distinct()
    )
