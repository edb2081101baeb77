"""Partition documents into equal-sized shards, co-locating linked documents where possible.

Uses balanced label propagation (Ugander and Backstrom, 2013). In each iteration, a join finds the shard
containing most of each document's neighbours. Move requests are counted per shard pair, quotas keep
every shard within capacity, and the documents with the highest gain move. Isolated documents do not
affect the edge cut, so they are assigned last to fill the remaining capacity.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log2,
    pmod,
    row_number,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from pacelake.functions.columns import record
from pacelake.llm.corpus import doc_id, text_or_empty, pack_row
from pacelake.operators.graphs import symmetrize_edges
from pacelake.operators.joins import HotKeys, join_salted
from pacelake.workspace import stage

# The quota matrix has one entry per shard pair and is computed in driver memory.
MAX_SHARDS = 512

# Move requests are prioritized by gain, then by neighbour degree, each binned into this many classes.
_NUM_CLASSES = 4
_MOVE_REQUEST_KEYS = ["turn", "shard", "target"]

# Hubs are detected once but joined in every iteration, so salting pays off even for moderate skew.
_HUB_DEGREE_THRESHOLD = 500

_RANKING_BUCKETS = 2**16


def build_duplicate_edges(docs: DataFrame) -> DataFrame:
    """Build edges from each duplicate `a` to the first document `b` with the same text, treating null as empty."""
    digests = stage(
        docs.select(
            doc_id().alias("a"), unhex(sha2(text_or_empty(), 256)).alias("digest")
        ),
        "digests",
    )
    groups = digests.groupBy("digest").agg(
        F.min("a").alias("b"), F.max("a").alias("last")
    )
    members = join_salted(digests, groups.where(col("b") < col("last")), ["digest"])
    return members.where(col("a") != col("b")).select("a", "b")


def assign_shards(
    docs: DataFrame, links: DataFrame, num_shards: int, iterations: int = 12
) -> DataFrame:
    """Assign each `doc_id` a `shard` and a `slot` within it, both numbered consecutively from 0.

    Shard sizes differ by at most one document. `links` contains id pairs `a` and `b`. Duplicate links
    add weight; self-loops and links to unknown or null ids cause no moves. The result depends only on
    the ids and links, not on their order or partitioning.

    Rows that share an id count as one document, as do all rows with a null id. Empty input produces
    empty output. Only the id column of `docs` is read.
    """
    if not 1 <= num_shards <= MAX_SHARDS:
        raise ValueError(f"The number of shards must be from 1 to {MAX_SHARDS}.")
    edges = stage(
        symmetrize_edges(
            links.select(col("a").cast("long"), col("b").cast("long")).where("a <> b")
        ),
        "arcs",
    )
    # Assign the highest-degree nodes first so that round-robin seeds the largest clusters in different shards.
    ranker = _Queues(
        stage(_nodes(docs, edges), "nodes"), [], ["tier"], _RANKING_BUCKETS // 16
    )
    ranked_nodes = stage(ranker.ranked(), "dealt")
    num_nodes = ranker.sizes["count"].sum()
    num_linked = ranker.sizes.query("tier <= 0")["count"].sum()

    labels = ranked_nodes.where(col("tier") <= 0).select(
        "node", "tier", (col("rank") % num_shards).cast("int").alias("shard")
    )
    labels, free_slots = _propagate_labels(
        labels,
        edges,
        _split_evenly(num_nodes, num_shards) - _split_evenly(num_linked, num_shards),
        iterations,
    )
    isolated_node_shard = size(
        F.filter(
            lit((num_linked + np.cumsum(free_slots)).tolist()),
            lambda end: end <= col("rank"),
        )
    )
    assigned = labels.select("node", "shard").union(
        ranked_nodes.where(col("tier") > 0).select("node", isolated_node_shard)
    )
    slots = _Queues(assigned, ["shard"], [], _RANKING_BUCKETS // num_shards).ranked()
    return slots.select(col("node").alias("doc_id"), "shard", col("rank").alias("slot"))


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write each row as a `row` struct with its `slot` to a new Parquet directory partitioned by `shard`.

    Large shards are split across several files, each containing a sorted range of slots.
    """
    assigned = join_salted(
        docs.select(doc_id(), pack_row()), assignment, ["doc_id"]
    ).select("shard", "slot", "row")
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.parquet(output_dir, partitionBy="shard")


def compute_move_quotas(demand: np.ndarray, free_slots: np.ndarray) -> np.ndarray:
    """Compute how many of the `demand[source, target]` moves to allow, given each shard's `free_slots`.

    Swaps and cycles need no spare capacity. Other requests use free slots, including those released by granted moves.
    """
    quotas = np.minimum(demand, demand.T)
    free_slots = free_slots.copy()
    quotas += _find_cyclic_demand(demand - quotas)
    for _ in range(len(free_slots)):
        targets = np.flatnonzero((free_slots > 0) & (demand > quotas).any(axis=0))
        if not len(targets):
            break
        for target in targets:
            cumulative_demand = np.cumsum(demand[:, target] - quotas[:, target])
            granted = np.diff(
                np.minimum(cumulative_demand, free_slots[target]), prepend=0
            )
            quotas[:, target] += granted
            free_slots += granted
            free_slots[target] -= granted.sum()
    return quotas


def _find_cyclic_demand(demand: np.ndarray) -> np.ndarray:
    """Find the portion of the demand that forms cycles, using depth-first search."""
    residual = demand.copy()
    exhausted = np.zeros(len(demand), bool)
    for start in range(len(demand)):
        path = [start]
        while path:
            successors = np.flatnonzero((residual[path[-1]] > 0) & ~exhausted)
            if not len(successors):
                exhausted[path.pop()] = True
            elif successors[0] in path:
                cycle = path[path.index(successors[0]) :]
                residual[cycle, np.roll(cycle, -1)] -= residual[
                    cycle, np.roll(cycle, -1)
                ].min()
                del path[len(path) - len(cycle) + 1 :]
            else:
                path.append(successors[0])
    return demand - residual


def _split_evenly(total: int, num_shards: int) -> np.ndarray:
    return total // num_shards + (np.arange(num_shards) < total % num_shards)


class _Queues:
    """Ranks nodes within each `group_cols` group, ordered by the low-cardinality `order_cols`, then pseudo-randomly.

    To avoid sending a whole group to one task, nodes are numbered within hash buckets. Only the bucket
    `sizes` are collected to compute offsets, and their number does not grow with the data.
    """

    def __init__(
        self,
        nodes: DataFrame,
        group_cols: list[str],
        order_cols: list[str],
        num_buckets: int,
    ):
        self._groups = group_cols
        self._cell = [*group_cols, *order_cols, "bucket"]
        bucket = pmod(xxhash64("node", lit(num_buckets)), max(num_buckets, 1))
        self._nodes = nodes.withColumn("bucket", bucket.cast("int"))
        self.sizes = (
            self._nodes.groupBy(*self._cell)
            .count()
            .toArrow()
            .to_pandas()
            .sort_values(self._cell)
        )

    def ranked(self, **group_values: np.ndarray) -> DataFrame:
        """Add a consecutive zero-based `rank`, plus a column for each `group_values` array, indexed by group key."""
        counts = self.sizes["count"]
        keys = [self.sizes[name].to_numpy() for name in self._groups]
        offsets = self.sizes[self._cell].assign(
            before=(counts.groupby(keys) if keys else counts).cumsum() - counts
        )
        offsets = offsets.assign(
            **{name: values[tuple(keys)] for name, values in group_values.items()}
        )
        lookup = self._nodes.sparkSession.createDataFrame(
            pa.Table.from_pandas(offsets, preserve_index=False)
        )
        bucket_window = Window.partitionBy(*self._cell).orderBy("node")
        numbered = self._nodes.withColumn(
            "number", row_number().over(bucket_window)
        ).join(broadcast(lookup), self._cell)
        return numbered.withColumn("rank", col("before") + col("number") - 1).drop(
            "bucket", "before", "number"
        )


def _nodes(docs: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each document as a `node` with a degree `tier`: 1 if isolated, otherwise -floor(log2(degree))."""
    endpoints = docs.select(doc_id().alias("node"), lit(0).alias("links")).union(
        edges.select("node", lit(1))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("links").alias("degree"), (F.min("links") == 0).alias("is_known")
    )
    return degrees.where("is_known").select(
        "node", coalesce(-floor(log2("degree")), lit(1)).alias("tier")
    )


def _propagate_labels(
    labels: DataFrame, edges: DataFrame, free_slots: np.ndarray, iterations: int
) -> tuple[DataFrame, np.ndarray]:
    """Propagate labels until no node can move or `iterations` is reached; return them with each shard's free slots."""
    hubs = HotKeys(edges, ["neighbour"], _HUB_DEGREE_THRESHOLD, spread_by="node")
    num_shards = len(free_slots)
    for iteration in range(iterations):
        labels = stage(_with_move_requests(labels, edges, hubs), "wishes")
        has_request = col("target").isNotNull()
        ranker = _Queues(
            labels.where(has_request),
            _MOVE_REQUEST_KEYS,
            ["priority"],
            _RANKING_BUCKETS // num_shards**2,
        )
        quotas = np.zeros((2, num_shards, num_shards), np.int64)
        for phase in (iteration % 2, 1 - iteration % 2):
            if not quotas.any():
                quotas[phase], free_slots = _allocate_quotas_by_priority(
                    ranker.sizes[ranker.sizes["turn"] == phase], free_slots
                )
        if not quotas.any():
            break
        new_shard = when(col("rank") < col("quota"), col("target")).otherwise(
            col("shard")
        )
        updated_labels = ranker.ranked(quota=quotas).select("node", "tier", new_shard)
        labels = (
            labels.where(~has_request)
            .select("node", "tier", "shard")
            .union(updated_labels)
        )
    return labels, free_slots


def _with_move_requests(
    labels: DataFrame, edges: DataFrame, hubs: HotKeys
) -> DataFrame:
    """Add the `target` shard that would reduce each node's edge cut, and a `priority` (lowest is granted first).

    Neighbours that move simultaneously could just swap shards, so nodes moving towards a neighbour with
    a smaller id do so in a separate phase (`turn`).
    """
    neighbour_labels = hubs.join(
        edges, labels.toDF("neighbour", "neighbour_tier", "target")
    )
    current_labels = labels.withColumn("target", col("shard"))
    votes = (
        neighbour_labels.unionByName(current_labels, allowMissingColumns=True)
        .groupBy("node", "target")
        .agg(
            count("neighbour").alias("votes"),
            *[
                F.min(name).alias(name)
                for name in ("neighbour", "neighbour_tier", "tier", "shard")
            ],
        )
    )
    vote_summary = votes.groupBy("node").agg(
        *[F.min(name).alias(name) for name in ("tier", "shard")],
        F.max(when(col("shard").isNotNull(), col("votes"))).alias("at_home"),
        F.min(
            record(
                lack=-col("votes"),
                lead="neighbour",
                tier="neighbour_tier",
                target="target",
            )
        ).alias("best"),
    )

    def bucketize(value: Column) -> Column:
        return least(floor(value), lit(_NUM_CLASSES - 1))

    gain = -col("best.lack") - col("at_home")
    return vote_summary.where(col("shard").isNotNull()).select(
        *labels.columns,
        when(gain > 0, col("best.target")).alias("target"),
        (col("best.lead") > col("node")).cast("int").alias("turn"),
        (bucketize(-col("best.tier") / 3) - _NUM_CLASSES * bucketize(log2(gain)))
        .cast("int")
        .alias("priority"),
    )


def _allocate_quotas_by_priority(
    request_counts: pd.DataFrame, free_slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Allocate capacity to move requests in priority order; return the quotas and the remaining free slots."""
    demand, quotas = np.zeros((2, len(free_slots), len(free_slots)), np.int64)
    for _, group in request_counts.groupby("priority"):
        np.add.at(demand, (group["shard"], group["target"]), group["count"])
        granted = compute_move_quotas(demand - quotas, free_slots)
        quotas = quotas + granted
        free_slots = free_slots + granted.sum(axis=1) - granted.sum(axis=0)
    return quotas, free_slots
