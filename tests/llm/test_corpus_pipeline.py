import pytest

import corpus_pipeline
from pacelake.workspace import stage
from tests.llm.support import LONG_TEXT, random_text, with_conflicting_columns
from tests.support import frame, collect_sorted_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
QUESTION = random_text("question", 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    benchmark_df = frame(
        spark, [(1, QUESTION), (None, None)], "item_id bigint, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_leaves_others_unchanged(spark, data_dir):
    original = random_text("original", 100)
    texts = {
        None: random_text("no id", 20),
        1: original,
        2: LONG_TEXT,
        3: None,
        4: "",
        5: "404 !!!",
        6: original.replace(" ", "\n"),
        7: original + " postscript",
        8: f"{random_text('before', 50)} {QUESTION}",
    }
    rows = [
        (doc_id, text, "aa" if doc_id else None, None, None)
        for doc_id, text in texts.items()
    ]
    input_df = docs_df = with_conflicting_columns(
        frame(spark, rows + rows[1:2], DOCUMENTS_SCHEMA)
    )
    ids_by_stage = {}
    for stage_name, transform in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes and set(
            collect_sorted_rows(docs_df)
        ) <= set(collect_sorted_rows(input_df))
        docs_df = stage(transform(spark, docs_df, data_dir), stage_name)
        ids_by_stage[stage_name] = [
            doc_id for (doc_id,) in collect_sorted_rows(docs_df.select("doc_id"))
        ]
    assert ids_by_stage == {
        "language_id": [None, 1, 1, 2, 6, 7, 8],
        "exact_dedup": [None, 1, 2, 7, 8],
        "near_dedup": [None, 1, 2, 8],
        "decontamination": [None, 1, 2],
        "sentencepiece": [None, 1, 2],
    }
    assert docs_df.filter("NOT round_trip").isEmpty()


def test_empty_input_returns_no_rows(spark, data_dir):
    frame(spark, [], DOCUMENTS_SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).isEmpty()
