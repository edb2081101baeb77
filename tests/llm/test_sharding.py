import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from pacelake.llm import queries
from pacelake.llm.sharding import (
    assign_shards,
    build_duplicate_edges,
    compute_move_quotas,
    write_shards,
)
from pacelake.sources.tables import read_table
from tests.llm.support import LARGE_CORPUS_SETTINGS, collect_by_id, edge_case_documents
from tests.support import frame, collect_sorted_rows, sample_dir


def assert_balanced_and_gapless(assignments, num_shards):
    slots = [
        sorted(row["slot"] for row in assignments.values() if row["shard"] == shard)
        for shard in range(num_shards)
    ]
    assert all(shard_slots == list(range(len(shard_slots))) for shard_slots in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1
    assert sum(map(len, slots)) == len(assignments)


def place(spark, num_nodes, edges, num_shards):
    assignments = collect_by_id(
        assign_shards(
            spark.range(num_nodes).toDF("doc_id"),
            frame(spark, edges, "a bigint, b bigint"),
            num_shards,
        )
    )
    assert len(assignments) == num_nodes
    assert_balanced_and_gapless(assignments, num_shards)
    return {node: row["shard"] for node, row in assignments.items()}


def test_job_balances_rows_and_colocates_duplicate_texts(spark):
    assignments = collect_by_id(queries.balanced_shards(spark, sample_dir("sf0.01")))
    shards_by_text = defaultdict(set)
    assert_balanced_and_gapless(assignments, 40)
    for doc_id, doc in collect_by_id(
        read_table(spark, sample_dir("sf0.01"), "documents")
    ).items():
        row = assignments[doc_id]
        text_bytes = doc["text"].encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 16,
            zlib.crc32(text_bytes),
        )
        assert (row["law"], row["grown_shard"]) == ("rows", None)
        shards_by_text[text_bytes].add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_colocates_communities_without_spare_shard_capacity(spark):
    community_edges = [
        pair
        for start in range(0, 2400, 8)
        for pair in combinations(range(start, start + 8), 2)
    ]
    edges = community_edges + [(node, node + 1) for node in range(7, 2399, 8)]
    shard_by_node = place(spark, 2400, edges, 4)
    # Random assignment would cut three quarters of the edges.
    assert sum(shard_by_node[a] != shard_by_node[b] for a, b in edges) <= 0.15 * len(
        edges
    )


def test_oversized_group_fills_a_shard_without_splitting_small_groups(spark, configure):
    configure(LARGE_CORPUS_SETTINGS)
    pairs = [(node, node + 1) for node in range(100, 140, 2)]
    shard_by_node = place(
        spark,
        300,
        [(0, node) for node in range(100)] + pairs + [(1, None), (1, 999)],
        10,
    )
    assert Counter(shard_by_node[node] for node in range(100))[shard_by_node[0]] >= 20
    assert sum(shard_by_node[a] != shard_by_node[b] for a, b in pairs) == 0


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    arrays(np.int64, (4, 4), elements=st.integers(0, 9)),
    arrays(np.int64, 4, elements=st.integers(0, 5)),
)
def test_quotas_do_not_exceed_demand_or_spare_capacity(demand, spare_capacity):
    np.fill_diagonal(demand, 0)
    quotas = compute_move_quotas(demand, spare_capacity)
    assert (np.minimum(demand, demand.T) <= quotas).all() and (quotas <= demand).all()
    assert (quotas.sum(axis=0) - quotas.sum(axis=1) <= spare_capacity).all()


def test_cyclic_moves_need_no_spare_capacity():
    demand = np.array([[0, 3, 0], [0, 0, 2], [4, 0, 0]])
    assert (
        compute_move_quotas(demand, np.zeros(3, np.int64)) == np.minimum(demand, 2)
    ).all()


def test_writes_all_edge_case_documents(spark, tmp_path):
    docs = edge_case_documents(spark)
    assignments_df = assign_shards(docs, build_duplicate_edges(docs), 3)
    assignments = collect_by_id(assignments_df)
    assert_balanced_and_gapless(assignments, 3)
    assert (
        assignments.keys() == {None, 1, 2, 3, 4, 5}
        and assignments[1]["shard"] == assignments[2]["shard"]
    )
    write_shards(docs, assignments_df, f"{tmp_path}/shards")
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/shards").select("row.*")
    ) == collect_sorted_rows(docs)


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert place(spark, 0, [], 40) == {}
    with pytest.raises(ValueError, match="number of shards"):
        place(spark, 1, [], 0)
