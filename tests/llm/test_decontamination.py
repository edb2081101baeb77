"""Tests for benchmark decontamination. The benchmark items are synthetic."""

import re
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacelake.llm import queries
from pacelake.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    drop_contaminated,
    local_alignment,
    mark_leaks,
)
from pacelake.sources.tables import read_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LARGE_CORPUS_SETTINGS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows, sample_dir

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION = random_text("question", 30)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(*[st.lists(st.integers(0, 3), max_size=12)] * 2)
def test_local_alignment_score_matches_smith_waterman(item, passage):
    scores = defaultdict(int)
    for i, a in enumerate(item):
        for j, b in enumerate(passage):
            diagonal = scores[i - 1, j - 1] + (MATCH if a == b else -MISMATCH)
            scores[i, j] = max(
                0, diagonal, scores[i - 1, j] - GAP, scores[i, j - 1] - GAP
            )
    assert local_alignment(np.array(item), np.array(passage))[0] == max(
        scores.values(), default=0
    )


def test_job_flags_all_13gram_overlaps_and_requires_5gram_overlap(spark):
    def extract_ngrams(text, n):
        words = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*[words[offset:] for offset in range(n)]))

    data_dir = sample_dir("sf0.01")
    items = [row.text for row in read_table(spark, data_dir, "benchmark").collect()]
    benchmark_ngrams = {
        n: set().union(*[extract_ngrams(item, n) for item in items]) for n in (5, 13)
    }
    results = collect_by_id(queries.benchmark_leaks(spark, data_dir))
    for doc_id, doc in collect_by_id(read_table(spark, data_dir, "documents")).items():
        has_overlap = {
            n: bool(extract_ngrams(doc["text"], n) & benchmark_ngrams[n])
            for n in benchmark_ngrams
        }
        assert has_overlap[13] <= results[doc_id]["contaminated"] <= has_overlap[5]
    assert any(row["contaminated"] for row in results.values())


@pytest.mark.parametrize("paths", [{}, LARGE_CORPUS_SETTINGS], ids=["small", "large"])
def test_flags_edited_copies_but_not_short_phrases_templates_or_reordered_words(
    spark, configure, paths
):
    configure(paths)
    words = QUESTION.split()
    template = random_text("template", 15)
    leaked_passages = [
        QUESTION.upper().replace(" ", ",\n"),
        " ".join("other" if i % 4 == 3 else word for i, word in enumerate(words)),
        " ".join(words[:8] + ["well", "then"] + words[8:15] + words[18:]),
        " ".join(words[10:23]),
    ]
    clean_passages = [" ".join(words[:6]), " ".join(words[::-1]), template, ""]
    texts = [
        f"é {random_text(n, 40)} {passage} {random_text(-n - 99, 40)}"
        for n, passage in enumerate(leaked_passages + clean_passages)
    ]
    items = [
        (7, QUESTION),
        *[(100 + n, f"{template} {random_text(f'item {n}', 20)}") for n in range(20)],
    ]
    results = collect_by_id(
        mark_leaks(documents(spark, texts), frame(spark, items, ITEMS_SCHEMA))
    )
    assert [[leak["item_id"] for leak in results[n]["leaks"]] for n in range(8)] == [
        [7]
    ] * 4 + [[]] * 4
    [leak] = results[0]["leaks"]
    assert (leak["similarity"], texts[0][leak["start"] : leak["end"]]) == (
        1.0,
        leaked_passages[0],
    )


@pytest.mark.parametrize("paths", [{}, LARGE_CORPUS_SETTINGS], ids=["small", "large"])
def test_shared_passage_matches_all_items_if_long_or_covering_most_of_each_item(
    spark, configure, paths
):
    configure(paths)
    # Each tuple is (words in the shared passage, extra words per item, number of items).
    item_groups = [(100, 10, 16), (100, 10, 17), (20, 5, 40), (100, 200, 17)]
    passages = [
        random_text(f"passage {n}", num_words)
        for n, (num_words, _, _) in enumerate(item_groups)
    ]
    item_ids = [
        list(range(100 * n, 100 * n + num_items))
        for n, (_, _, num_items) in enumerate(item_groups)
    ]
    rows = [
        (i, f"{passages[n]} {random_text(f'item {i}', extra_words)}")
        for n, (_, extra_words, _) in enumerate(item_groups)
        for i in item_ids[n]
    ]
    texts = [
        f"{random_text(n, 40)} {passage} {random_text(-n - 99, 40)}"
        for n, passage in enumerate([*passages, ""])
    ]
    docs_df = documents(spark, texts)
    benchmark_df = frame(spark, rows, ITEMS_SCHEMA)
    results = collect_by_id(mark_leaks(docs_df, benchmark_df))
    assert [[leak["item_id"] for leak in results[n]["leaks"]] for n in range(5)] == [
        *item_ids,
        [],
    ]
    assert list(collect_by_id(drop_contaminated(docs_df, benchmark_df))) == [4]


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (6, f"{LONG_TEXT} {QUESTION}"), (None, QUESTION)]
        )
    )
    rows = [(1, None), (2, ""), (None, QUESTION), (4, QUESTION), (3, QUESTION)]
    benchmark_df = with_conflicting_columns(frame(spark, rows, ITEMS_SCHEMA))
    contaminated_df = mark_leaks(docs_df, benchmark_df).filter("contaminated")
    assert collect_sorted_rows(contaminated_df.select("doc_id", "leaks.item_id")) == [
        (None, [3]),
        (6, [3]),
    ]
    assert collect_sorted_rows(
        drop_contaminated(docs_df, benchmark_df).drop("text")
    ) == [(n, *CONFLICTING_COLUMNS) for n in (None, 1, 2, 3, 4, 5, 5)]


def test_empty_input_returns_no_rows_and_empty_benchmark_flags_no_leaks(spark):
    assert mark_leaks(
        documents(spark, []), frame(spark, [(1, QUESTION)], ITEMS_SCHEMA)
    ).isEmpty()
    assert collect_sorted_rows(
        mark_leaks(documents(spark, [QUESTION]), frame(spark, [], ITEMS_SCHEMA))
    ) == [(0, False, 0.0, [])]
