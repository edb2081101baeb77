import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacelake.llm import queries
from pacelake.llm.patience import align_lines
from pacelake.llm.repeated_lines import OverlapRule, delete_repeated_lines
from pacelake.sources.tables import read_table
from tests.llm.support import (
    LARGE_CORPUS_SETTINGS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows, sample_dir


def text(outline):
    """Expand each outline character into a line: long text for an uppercase letter, blank for a space, otherwise the character itself."""
    return "\n".join(
        random_text(char, 8) if char.isupper() else char.strip() for char in outline
    )


def get_cleaned_texts(spark, outlines, rule=OverlapRule()):
    return [
        row[1]
        for row in collect_sorted_rows(
            delete_repeated_lines(documents(spark, list(map(text, outlines))), rule)
        )
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(*[st.lists(st.integers(0, 7), max_size=8)] * 2)
def test_alignment_is_common_subsequence_and_longest_when_lines_are_unique(a, b):
    matches = align_lines(a, b)
    assert all(a[i] == b[j] for i, j in matches) and all(
        i < k and j < m for (i, j), (k, m) in pairwise(matches)
    )
    assert bool(matches) == bool(set(a) & set(b))
    if len(set(a)) == len(a) and len(set(b)) == len(b):
        assert set(combinations(a, len(matches) + 1)).isdisjoint(
            combinations(b, len(matches) + 1)
        )


def test_alignment_prefers_unique_line_over_repeated_lines():
    assert align_lines("U}}}", "}}}U") == [(0, 3)]


def test_removes_duplicate_blocks_from_later_documents_but_keeps_isolated_short_lines(
    spark,
):
    cases = {
        "A}BC": "A}BC",
        "XA} BY": "X Y",
        "}ZC": "}Z",
        "YWZ": "W",
        "QQ": "QQ",
        "D{EGH": "D{EGH",
        "EGHD{VD{": "V",
    }
    assert get_cleaned_texts(spark, cases) == list(map(text, cases.values()))


@pytest.mark.parametrize("paths", [{}, LARGE_CORPUS_SETTINGS], ids=["small", "large"])
def test_keeps_only_first_occurrence_of_footer_and_heavily_duplicated_text(
    spark, configure, paths
):
    configure(paths)
    outlines = [f"{body}F" for body in "GHIJKLMN"] + ["A}BF"] * 12
    expected = ["GF", *"HIJKLMN", "A}B", *[""] * 11]
    assert get_cleaned_texts(spark, outlines, OverlapRule(rare_holders=3)) == list(
        map(text, expected)
    )


def test_removes_frequent_block_of_short_lines_alongside_rarer_duplicate_line(spark):
    menu = ["Home", "Routes", "Clubs", "Contact"]
    quotes = [random_text(n, 8) for n in range(40)]
    earlier_texts = [*menu, *quotes, "\n".join(menu)]
    later_texts = [
        "\n".join([quote, f"own {n}", *menu]) for n, quote in enumerate(quotes)
    ]
    results = collect_sorted_rows(
        delete_repeated_lines(documents(spark, earlier_texts + later_texts))
    )
    assert [row[1] for row in results] == earlier_texts + [
        f"own {n}" for n in range(40)
    ]


@pytest.mark.parametrize("rare_holders", [1, 1000])
def test_removes_exactly_the_duplicate_blocks_meeting_min_length_regardless_of_document_frequency(
    spark, rare_holders
):
    rng = random.Random(0)
    line_pool = [char * length for char, length in zip("abcdef", (1, 3, 6, 9, 14, 25))]
    docs = [rng.choices(line_pool, k=rng.randint(0, 9)) for _ in range(120)]
    rule = OverlapRule(rare_holders=rare_holders)
    seen_blocks = set()
    results = collect_by_id(
        delete_repeated_lines(documents(spark, list(map("\n".join, docs))), rule)
    )
    for doc_id, lines in enumerate(docs):
        blocks = {
            range(i, j): tuple(lines[i:j])
            for i, j in combinations(range(len(lines) + 1), 2)
        }
        duplicate_indices = {
            index
            for indices, block in blocks.items()
            if block in seen_blocks
            for index in indices
        }
        assert results[doc_id]["deleted_lines"] == sorted(duplicate_indices)
        seen_blocks.update(
            block
            for block in blocks.values()
            if sum(map(len, block)) >= rule.min_characters
        )


def test_job_deletes_only_previously_seen_lines_and_leaves_no_long_duplicates(spark):
    results = collect_by_id(queries.texts_without_repeats(spark, sample_dir("sf0.01")))
    seen_lines = set()
    for doc_id, doc in sorted(
        collect_by_id(read_table(spark, sample_dir("sf0.01"), "documents")).items()
    ):
        lines, deleted_indices = (
            doc["text"].split("\n"),
            results[doc_id]["deleted_lines"],
        )
        retained_lines = [
            line for index, line in enumerate(lines) if index not in deleted_indices
        ]
        assert results[doc_id]["text"] == "\n".join(retained_lines)
        assert all(lines[index].strip() in seen_lines for index in deleted_indices)
        assert not any(
            line in seen_lines
            for line in map(str.strip, retained_lines)
            if len(line) >= OverlapRule().min_characters
        )
        seen_lines.update(map(str.strip, lines))


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark, [*EDGE_CASE_ROWS, (6, "own\r\n" + LONG_TEXT.replace("\n", " \r\n"))]
        )
    )
    expected = [
        *[(doc_id, doc_text or "") for doc_id, doc_text in EDGE_CASE_ROWS],
        (6, "own\r"),
    ]
    assert collect_sorted_rows(
        delete_repeated_lines(docs_df).select("doc_id", "text")
    ) == collect_sorted_rows(documents(spark, expected))


def test_empty_input_returns_no_rows(spark):
    assert get_cleaned_texts(spark, []) == []
