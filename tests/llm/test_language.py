import zlib
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacelake.llm import queries
from pacelake.llm.language import (
    decode_language_spans,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)
from pacelake.llm.ragged import lengths_to_offsets
from pacelake.sources.tables import read_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows, sample_dir

# Synthetic languages: two with overlapping Latin alphabets and one with a Cyrillic alphabet.
LETTERS = {"aa": "aeioklmn", "bb": "aeuyrstü", "cc": "абвгдежз"}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, random_text(n, 200, alphabet), lang)
        for lang, alphabet in LETTERS.items()
        for n in range(10)
    ]
    edge_case_rows = [(None, None, "aa"), (1, "", "aa"), (2, "unlabelled", None)]
    training_df = frame(
        spark, rows + edge_case_rows, "doc_id bigint, text string, lang string"
    )
    return train_language_model(with_conflicting_columns(training_df))


def test_job_classifies_held_out_documents_accurately(spark):
    results = collect_by_id(queries.document_languages(spark, sample_dir("sf0.01")))
    docs = collect_by_id(read_table(spark, sample_dir("sf0.01"), "documents"))
    assert {n: row["held_out"] for n, row in results.items()} == {
        n: zlib.crc32(str(n).encode()) % 4 == 2 for n in docs
    }
    assert all(0 <= row["score"] <= 1 for row in results.values())
    assert (
        np.mean(
            [
                row["lang_pred"] == docs[n]["lang"]
                for n, row in results.items()
                if row["held_out"]
            ]
        )
        >= 0.97
    )


def test_splits_mixed_text_into_language_spans_ignoring_loanwords(spark, model):
    text_with_loanword = " ".join(
        [
            random_text(1, 20, LETTERS["aa"]),
            random_text(2, 1, LETTERS["bb"]),
            random_text(3, 20, LETTERS["aa"]),
        ]
    )
    segments = [
        ("aa", text_with_loanword),
        ("cc", random_text(4, 1, LETTERS["cc"])),
        ("bb", random_text(5, 15, LETTERS["bb"])),
    ]
    text = "🏃 " + ". ".join(segment for _, segment in segments)
    result = identify_languages(documents(spark, [text]), model).first()
    assert [
        (span.lang, text[span.start : span.end]) for span in result.spans
    ] == segments
    assert (result.lang, result.score) == ("aa", pytest.approx(41 / 57, abs=0.05))


SCORES = st.lists(
    st.lists(st.tuples(*[st.integers(-5, 0)] * 3), max_size=5), min_size=1, max_size=3
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(SCORES, st.integers(0, 6))
def test_viterbi_finds_optimal_label_sequence(doc_scores, switch_penalty):
    def score_path(word_scores, labels):
        num_switches = sum(
            previous != current for previous, current in pairwise(labels)
        )
        return (
            sum(scores[label] for scores, label in zip(word_scores, labels))
            - switch_penalty * num_switches
        )

    offsets = lengths_to_offsets([len(word_scores) for word_scores in doc_scores])
    starts, labels = decode_language_spans(
        np.array(sum(doc_scores, []), np.float32).reshape(-1, 3),
        offsets,
        switch_penalty,
    )
    decoded_paths = np.split(
        np.repeat(labels, np.diff(starts, append=offsets[-1])), offsets[1:-1]
    )
    for word_scores, path in zip(doc_scores, decoded_paths):
        assert score_path(word_scores, path) == max(
            score_path(word_scores, labels)
            for labels in product(range(3), repeat=len(word_scores))
        )


def test_handles_edge_case_rows(spark, model):
    # The majority language of the long text comes last.
    long_text = (
        random_text(1, 60_000, LETTERS["aa"])
        + " "
        + random_text(2, 90_000, LETTERS["bb"])
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ½ 🏃 ́"),
        (4, "日本語"),
        (5, long_text),
        (6, "жаба"),
        (6, "жаба"),
        (None, "жаба"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    assert [
        (*row[:2], round(row[2], 1))
        for row in collect_sorted_rows(identify_languages(docs_df, model).drop("spans"))
    ] == [
        (None, "cc", 1.0),
        *[(n, "und", 0.0) for n in (1, 2, 3)],
        (4, "aa", 0.0),
        (5, "bb", 0.6),
        *[(6, "cc", 1.0)] * 2,
    ]
    assert collect_sorted_rows(
        filter_by_language_score(docs_df, model).drop("text")
    ) == [(n, *CONFLICTING_COLUMNS) for n in (None, 5, 6, 6)]
    assert collect_sorted_rows(identify_languages(documents(spark, [None]), model)) == [
        (0, "und", 0.0, [])
    ]


def test_empty_input_returns_no_rows_and_empty_model_predicts_undetermined(
    spark, model
):
    assert identify_languages(documents(spark, []), model).isEmpty()
    empty_model = train_language_model(
        frame(spark, [], "doc_id bigint, text string, lang string")
    )
    assert collect_sorted_rows(
        identify_languages(documents(spark, ["words"]), empty_model)
    ) == [(0, "und", 0.0, [])]
    assert collect_sorted_rows(
        filter_by_language_score(documents(spark, ["words", "404", None]), empty_model)
    ) == [(0, "words")]
