import hashlib

from pacelake.llm import queries
from pacelake.llm.exact_duplicates import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    LARGE_CORPUS_SETTINGS,
    documents,
    edge_case_documents,
)
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    collect_sorted_rows,
    sample_dir,
)


def collect_dedup_results(result_df):
    return collect_sorted_rows(
        result_df.select("doc_id", "keep_id", "group_size", "kept")
    )


def test_job_matches_reference_sql(spark):
    expected = (
        create_duckdb_connection(sample_dir("sf0.01"))
        .sql(queries.EXACT_DUPLICATES_SQL)
        .to_arrow_table()
    )
    assert_same_rows(queries.exact_duplicates(spark, sample_dir("sf0.01")), expected)


def test_normalisation_only_collapses_ascii_whitespace(spark):
    result_df = find_exact_duplicates(
        documents(spark, ["a \t\r\n\v\fb", "a b", "a b ", "A b", "a b", "a\nb\n\n"])
    )
    assert [row[1] for row in collect_dedup_results(result_df)] == [0, 0, 2, 3, 4, 2]
    assert (
        result_df.filter("doc_id = 0").first().text_sha256
        == hashlib.sha256(b"a b").hexdigest()
    )


def test_hash_collisions_do_not_merge_distinct_texts_under_skew(spark, configure):
    configure(LARGE_CORPUS_SETTINGS)
    # Force collisions by using more distinct texts than a one-byte hash has values.
    texts = [f"text {n}" for n in range(300)] + ["text 7"] * 150
    results = collect_dedup_results(
        find_exact_duplicates(documents(spark, texts), hash_bytes=1)
    )
    assert results == [
        (n, texts.index(text), texts.count(text), n < 300)
        for n, text in enumerate(texts)
    ]


def test_handles_edge_case_rows(spark):
    assert collect_dedup_results(find_exact_duplicates(edge_case_documents(spark))) == [
        (None, 5, 3, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 1, True),
        *[(5, 5, 3, True)] * 2,
    ]
    assert collect_sorted_rows(
        drop_exact_duplicates(edge_case_documents(spark)).drop("text")
    ) == [(n, *CONFLICTING_COLUMNS) for n in (1, 3, 4, 5)]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).isEmpty()
