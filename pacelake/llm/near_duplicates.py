"""Cluster near-duplicate documents using an inverted index over their MinHash signatures.

Each document is indexed by its tokens, which are (coordinate, value) pairs. Two documents form a candidate
pair if they collide in at least T posting lists, and get an edge if their full shingle sets are similar.

- **Prefix filtering.** With posting lists sorted by length, a candidate pair must first collide outside
  its T - 1 longest lists. Only that prefix is merged. Long lists, such as those from boilerplate, are
  only probed to complete the collision count (Li, Lu and Lu, "Efficient Merging and Filtering Algorithms
  for Approximate String Searches", 2008).
- **Skip merging.** Each list's members are first compared with one *pivot* member, which connects large
  clusters of near duplicates in linear time. Lists that share a pivot then form one *candidate group*.
  Within a group, already connected pairs are skipped. Large groups, such as pages from one template, are
  also pruned of members whose unique shingles rule out any match. The rest are compared in tiles of
  bounded size, so no list is truncated or exploded into all of its pairs.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pacelake.llm.chunks import Columns, map_groups
from pacelake.llm.corpus import (
    DOC_KEY_COLUMNS,
    attach,
    select_keyed_texts,
    exclude_documents,
)
from pacelake.llm.minhash import SimilarityConfig, compute_minhash_signatures
from pacelake.llm.ragged import (
    to_list_array,
    flatten_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from pacelake.operators.graphs import connected_components
from pacelake.operators.joins import HotKeys, join_lookup, join_salted
from pacelake.workspace import stage

# Approximate number of shingles per tile side; each document counts as at least _MIN_WEIGHT shingles.
TILE_SHINGLES = 2**19
_MIN_WEIGHT = 2**10

# Prune groups whose members would be replicated to more tiles than this: counting their shingles is cheaper.
_TILE_COUNT_THRESHOLD = 3

_TILE_KEYS = ["pivot", "left_block", "right_block"]


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return each `doc_id` with `n_shingles`, `component_id` (the smallest id in its component) and `kept`.

    Text is split on ASCII whitespace, and A to Z are lowercased. Null or blank texts have no shingles
    and no edges. Rows that share an id count as one document, represented by the text with the smallest
    hash. Rows with a null id are dropped. Empty input gives empty output. Texts are never truncated,
    and other columns are ignored.
    """
    texts = select_keyed_texts(docs).filter(col("doc_id").isNotNull())
    signatures = compute_minhash_signatures(
        texts, similarity.shingle_words, similarity.screening_coordinates
    )
    signatures = stage(
        _get_first_per_key(signatures, "doc_id", "text_hash"), "signatures"
    )
    # Documents with identical shingle sets are represented by the one with the smallest id.
    representatives = stage(
        _get_first_per_key(
            signatures.filter(col("n_shingles") > 0), "set_hash", "doc_id"
        ),
        "classes",
    )

    min_collisions = similarity.required_collisions(similarity.screening_coordinates)
    candidates = (
        _find_shared_postings(representatives)
        .groupBy("doc_id")
        .count()
        .filter(col("count") >= min_collisions)
    )
    candidates = representatives.select(*DOC_KEY_COLUMNS).join(
        candidates, "doc_id", "left_semi"
    )
    candidates = attach(texts, candidates, DOC_KEY_COLUMNS, "left_semi").distinct()
    profiles = stage(
        compute_minhash_signatures(
            candidates, similarity.shingle_words, similarity.coordinates, with_sets=True
        ),
        "profiles",
    )

    components = _find_connected_components(profiles, similarity, tile_shingles)
    labels = _with_component(representatives.select("set_hash", "doc_id"), components)
    labelled = join_salted(
        signatures.drop("signature"), labels.drop("doc_id"), ["set_hash"], "left"
    )
    component = coalesce("component", "doc_id")
    is_canonical = component == col("doc_id")
    return labelled.select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        is_canonical.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep rows with the smallest id in each cluster and rows with a null id, preserving all columns."""
    return exclude_documents(
        docs, find_near_duplicates(docs, similarity).filter(~col("kept")), ["doc_id"]
    )


def _get_first_per_key(rows: DataFrame, key: str, order: str) -> DataFrame:
    payload = struct(*rows.drop(key).columns)
    return (
        rows.groupBy(key)
        .agg(min_by(payload, order).alias("first"))
        .select(key, "first.*")
    )


def _find_shared_postings(signatures: DataFrame) -> DataFrame:
    """Return `doc_id`, `token` and posting list `length` for tokens that occur in multiple documents."""
    postings = signatures.select("doc_id", explode("signature").alias("token"))
    list_lengths = (
        postings.groupBy("token")
        .agg(count("*").alias("length"))
        .filter(col("length") > 1)
    )
    return join_salted(postings, list_lengths, ["token"])


def _build_posting_index(profiles: DataFrame, min_collisions: int) -> DataFrame:
    """Return documents with enough shared posting `lists`, sorted shortest first; `reach` is their total length."""
    sorted_lists = sort_array(collect_list(struct("length", "token")))
    index = (
        _find_shared_postings(profiles)
        .groupBy("doc_id")
        .agg(sorted_lists.alias("lists"), F.sum("length").alias("reach"))
    )
    return index.filter(F.size("lists") >= min_collisions).join(
        profiles.select("doc_id", "n_shingles"), "doc_id"
    )


def _build_candidate_groups(index: DataFrame, min_collisions: int) -> DataFrame:
    """Return one row per document and `pivot` of its prefix lists; `place` is the index of the first such list."""
    prefix = posexplode(
        F.slice("lists.token", 1, F.size("lists") - min_collisions + 1)
    ).alias("place", "token")
    postings = index.select("doc_id", "n_shingles", "reach", prefix)
    # The member with the most collisions is the most likely original of the others.
    pivot = F.max(struct("reach", "doc_id", "n_shingles"))
    pivots = postings.groupBy("token").agg(
        pivot["doc_id"].alias("pivot"), pivot["n_shingles"].alias("pivot_shingles")
    )
    members = join_salted(postings.drop("reach"), pivots, ["token"]).filter(
        col("doc_id") != col("pivot")
    )
    return members.groupBy("pivot", "pivot_shingles", "doc_id", "n_shingles").agg(
        F.min("place").alias("place")
    )


def _find_connected_components(
    profiles: DataFrame, similarity: SimilarityConfig, tile_shingles: int
) -> DataFrame:
    """Return the `component` of each `node` that has an edge in the similarity graph."""
    min_collisions = similarity.required_collisions(similarity.coordinates)
    index = stage(_build_posting_index(profiles, min_collisions), "index")
    groups = stage(_build_candidate_groups(index, min_collisions), "circles")
    tokens = index.select("doc_id", col("lists.token").alias("tokens"))
    shingle_sets = profiles.select("doc_id", "shingles")
    hot_pivots = HotKeys(groups, ["pivot"])
    components = stage(
        connected_components(
            _find_pivot_edges(groups, hot_pivots, tokens, shingle_sets, similarity)
        ),
        "components",
    )

    with_pivot_component = hot_pivots.join(
        _with_component(groups, components), components.toDF("pivot", "centre"), "left"
    )
    members = with_pivot_component.withColumn(
        "stray", col("component") != coalesce("centre", "pivot")
    )
    members = stage(_filter_unresolved_groups(members, tile_shingles), "open-circles")
    max_blocks = members.agg(F.max("stray_blocks")).first()[0]
    if max_blocks is None:
        return components
    if max_blocks > _TILE_COUNT_THRESHOLD:
        members = _filter_unresolved_groups(
            stage(_prune_candidates(members, shingle_sets, similarity), "hopeful"),
            tile_shingles,
        )

    schema = "pivot long, left_block long, right_block long, doc_id long, component long, partners array<long>"
    tiles = join_lookup(_assign_tiles(members), tokens, ["doc_id"])
    candidates = map_groups(
        tiles,
        _TILE_KEYS,
        lambda tile: _merge_tile(tile, similarity, min_collisions),
        schema,
    )
    candidates = join_lookup(candidates, shingle_sets, ["doc_id"])
    edges = map_groups(
        candidates,
        _TILE_KEYS,
        lambda tile: _verify_tile_candidates(tile, similarity),
        "a long, b long",
    )
    return connected_components(edges.union(components))


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components.toDF("doc_id", "component"), "doc_id", "left")
    return labelled.withColumn("component", coalesce("component", "doc_id"))


def _find_pivot_edges(
    groups: DataFrame,
    hot_pivots: HotKeys,
    tokens: DataFrame,
    shingle_sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return similar pairs of member `a` and pivot `b`, filtering by size, then collisions, then full shingle sets."""
    sizes = col("n_shingles"), col("pivot_shingles")
    overlap = F.size(array_intersect("ours", "theirs")).cast("long")
    filters = [
        (tokens, overlap >= similarity.required_collisions(similarity.coordinates)),
        (shingle_sets, similarity.holds(overlap, *sizes)),
    ]
    pairs = groups.filter(similarity.holds(least(*sizes), *sizes))
    for lookup, condition in filters:
        with_pivot = hot_pivots.join(pairs, lookup.toDF("pivot", "theirs"))
        pairs = (
            join_lookup(with_pivot, lookup.toDF("doc_id", "ours"), ["doc_id"])
            .filter(condition)
            .drop("ours", "theirs")
        )
    return pairs.select(col("doc_id").alias("a"), col("pivot").alias("b"))


def _filter_unresolved_groups(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Return the members of groups that still span multiple components, with each group's block counts.

    The `stray` column flags members that are not connected to the pivot.
    """
    members = members.select(
        "pivot", "doc_id", "n_shingles", "place", "component", "stray"
    )
    weight = least(greatest("n_shingles", lit(_MIN_WEIGHT)), lit(tile_shingles))
    group_stats = members.groupBy("pivot").agg(
        (F.min("component") != F.max("component")).alias("open"),
        ceil(F.sum(when(col("stray"), weight).otherwise(0)) / tile_shingles).alias(
            "stray_blocks"
        ),
        ceil(F.sum(when(col("stray"), 0).otherwise(weight)) / tile_shingles).alias(
            "other_blocks"
        ),
    )
    return attach(members, group_stats.filter("open").drop("open"), ["pivot"])


def _prune_candidates(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Drop members of large groups that provably have no match within their group.

    A shingle unique to one document across the large groups adds to every union and to no intersection.
    """
    is_large_group = col("stray_blocks") > _TILE_COUNT_THRESHOLD
    large_groups = members.filter(is_large_group)
    doc_shingles = shingle_sets.join(
        large_groups.select("doc_id").distinct(), "doc_id"
    ).withColumn("shingle", explode("shingles"))
    doc_frequencies = doc_shingles.groupBy("shingle").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    )
    unique_counts = (
        doc_frequencies.filter(col("holders") == 1)
        .groupBy("doc_id")
        .agg(count("*").alias("own"))
    )

    size = col("n_shingles")
    n_unique = coalesce("own", lit(0))
    large_groups = stage(
        large_groups.join(unique_counts, "doc_id", "left").filter(
            similarity.holds(size - n_unique, size, size - n_unique)
        ),
        "crowds",
    )
    group_minimums = large_groups.groupBy("pivot").agg(
        F.min(size).alias("least_size"), F.min(n_unique).alias("least_own")
    )
    min_match_size = greatest("least_size", size - n_unique + col("least_own"))
    candidates = join_salted(large_groups, group_minimums, ["pivot"]).filter(
        similarity.holds(size - n_unique, size, min_match_size)
    )
    return members.filter(~is_large_group).union(candidates.select(*members.columns))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Hash `stray` members into a group's first blocks, and pair each with itself and all later blocks as tiles."""
    is_unconnected = col("stray")
    unconnected_blocks = col("stray_blocks")
    connected_blocks = col("other_blocks")
    doc_hash = xxhash64("doc_id")
    block = when(is_unconnected, pmod(doc_hash, unconnected_blocks)).otherwise(
        unconnected_blocks + pmod(doc_hash, connected_blocks)
    )
    paired_blocks = sequence(
        lit(0),
        when(is_unconnected, unconnected_blocks + connected_blocks).otherwise(
            unconnected_blocks
        )
        - 1,
    )
    replicated = members.withColumn("block", block).withColumn(
        "met", explode(paired_blocks)
    )
    tile_columns = least("block", "met").alias("left_block"), greatest(
        "block", "met"
    ).alias("right_block")
    return replicated.select(
        "pivot", *tile_columns, "block", "doc_id", "n_shingles", "place", "component"
    )


def _merge_tile(
    tile: pa.RecordBatch, similarity: SimilarityConfig, min_collisions: int
) -> Columns:
    """Return the documents in the tile's candidate pairs; the left document lists the right one in `partners`.

    Pairs that share an earlier posting list are skipped, because that list's group handles them.
    """
    _, left_block, right_block = (tile[name][0].as_py() for name in _TILE_KEYS)
    ids, sizes, component, block = (
        tile[name].to_numpy() for name in ("doc_id", "n_shingles", "component", "block")
    )
    tokens, offsets = flatten_list_array(tile["tokens"])
    doc_indices = parent_indices(offsets)
    is_earlier = (
        np.arange(len(tokens)) < (offsets[:-1] + tile["place"].to_numpy())[doc_indices]
    )
    _, token_indices, lengths = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared, token_indices = (
        lengths[token_indices] > 1,
        np.cumsum(lengths > 1)[token_indices] - 1,
    )
    left = np.flatnonzero(block == left_block)
    right = np.flatnonzero(block == right_block)

    def count_collisions(mask: np.ndarray) -> np.ndarray:
        incidence = np.zeros((len(ids), np.count_nonzero(lengths > 1)), np.float32)
        incidence[doc_indices[mask], token_indices[mask]] = 1
        return incidence[left] @ incidence[right].T

    is_candidate = (count_collisions(is_shared) >= min_collisions) & (
        count_collisions(is_shared & is_earlier) == 0
    )
    is_candidate &= component[left, None] != component[right]
    is_candidate &= similarity.holds(
        np.minimum(sizes[left, None], sizes[right]), sizes[left, None], sizes[right]
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate) if left_block == right_block else is_candidate
    )
    partners = to_list_array(
        ids[right[columns]],
        lengths_to_offsets(np.bincount(left[rows], minlength=len(ids))),
    )
    candidates = tile.append_column("partners", partners).take(
        np.union1d(left[rows], right[columns])
    )
    return dict(zip(candidates.column_names, candidates.columns))


def _verify_tile_candidates(
    tile: pa.RecordBatch, similarity: SimilarityConfig
) -> Columns:
    """Verify candidates on their full shingle sets and return acyclic edges (`a`, `b`) between their components."""
    tile = tile.sort_by("doc_id")
    ids = tile["doc_id"].to_numpy()
    component = tile["component"].to_numpy().copy()
    partners, partner_offsets = flatten_list_array(tile["partners"])
    shingles, offsets = flatten_list_array(tile["shingles"])
    distinct_shingles, shingles = np.unique(shingles, return_inverse=True)
    sizes = np.diff(offsets)
    last_seen_row = np.full(len(distinct_shingles), -1)

    edges = {"a": [], "b": []}
    for row, partner_rows in enumerate(
        np.split(np.searchsorted(ids, partners), partner_offsets[1:-1])
    ):
        partner_rows = partner_rows[component[partner_rows] != component[row]]
        last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
        is_shared = (
            last_seen_row[
                shingles[concat_ranges(offsets[partner_rows], sizes[partner_rows])]
            ]
            == row
        )
        overlap = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[partner_rows])[:-1], dtype=np.int64
        )
        for matched_component in set(
            component[
                partner_rows[similarity.holds(overlap, sizes[row], sizes[partner_rows])]
            ].tolist()
        ):
            edges["a"].append(matched_component)
            edges["b"].append(component[row])
            component[component == matched_component] = component[row]
    return edges
