import random
from itertools import combinations

import pytest

from pacelake.llm import near_duplicates, queries
from pacelake.llm.minhash import SimilarityConfig
from pacelake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LARGE_CORPUS_SETTINGS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    collect_sorted_rows,
    sample_dir,
)


def brute_force(texts, shingle_size=5):
    """Compute the expected rows from all-pairs Jaccard similarity, using each text's index as its ID."""
    tokenised = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
            if words
        }
        for words in tokenised
    ]
    component_ids = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if a and 100 * len(a & b) >= 80 * len(a | b):
            low, high = sorted([component_ids[i], component_ids[j]])
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (n, len(shingle_sets[n]), label, n == label)
        for n, label in enumerate(component_ids)
    ]


def apply_random_edits(rng, text, num_edits):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = random_text(rng.random(), 1)
    return " ".join(words)


def test_job_matches_reference_sql(spark):
    expected = (
        create_duckdb_connection(sample_dir("sf0.01"))
        .sql(queries.NEAR_DUPLICATES_SQL)
        .to_arrow_table()
    )
    assert_same_rows(queries.near_duplicates(spark, sample_dir("sf0.01")), expected)


def test_match_requires_80_percent_similarity_and_case_folding_is_ascii_only(spark):
    first = random_text(1, 104).split()
    second = random_text(2, 104).split()
    texts = [" ".join(words) for words in (first, first[:84], second, second[:83])]
    texts += ["Ab  c", "aB\nC", "É x", "é x", "ab"]
    results = collect_sorted_rows(find_near_duplicates(documents(spark, texts)))
    assert [row[2] for row in results] == [0, 0, 2, 3, 4, 4, 6, 7, 8]
    assert results == brute_force(texts)


def test_small_tiles_match_brute_force_on_large_clusters_chains_and_boilerplate(
    spark, configure
):
    configure(LARGE_CORPUS_SETTINGS)
    rng = random.Random(0)
    edit_chain = [random_text("chain", 100)]
    while len(edit_chain) < 25:
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    large_cluster = [
        apply_random_edits(rng, random_text("flood", 100), rng.randrange(5))
        for _ in range(120)
    ]
    templated_texts = [
        f"{random_text('template', 80)} {random_text(n, rng.randrange(5, 20))}"
        for n in range(60)
    ]
    texts = rng.sample(edit_chain + large_cluster + templated_texts, 205)
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, texts), tile_shingles=2**15)
    ) == brute_force(texts)


def test_many_documents_sharing_a_template_skip_tile_comparison(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_merge_tile", None)
    texts = [
        f"{random_text('template', 80)} {random_text(n, 11 + n % 5)}"
        for n in range(300)
    ]
    assert collect_sorted_rows(
        find_near_duplicates(documents(spark, texts), tile_shingles=2**10)
    ) == brute_force(texts)


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (6, LONG_TEXT + " postscript")])
    )
    assert collect_sorted_rows(find_near_duplicates(docs_df)) == [
        *[(n, 0, n, True) for n in (1, 2, 3)],
        (4, 159_996, 4, True),
        (5, 8, 5, True),
        (6, 159_997, 4, False),
    ]
    assert collect_sorted_rows(drop_near_duplicates(docs_df).drop("text")) == [
        (n, *CONFLICTING_COLUMNS) for n in (None, 1, 2, 3, 4, 5, 5)
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_rejects_signatures_too_short_for_target_false_negative_rate():
    with pytest.raises(ValueError, match="Too few coordinates"):
        SimilarityConfig(coordinates=4)
