"""Tests for licence detection. The copyright holders are fictional."""

import re

from pacelake.llm import queries
from pacelake.llm.known_licences import LICENCE_TEXTS
from pacelake.llm.licences import scan_licences
from tests.llm.support import (
    LARGE_CORPUS_SETTINGS,
    LONG_TEXT,
    EDGE_CASE_ROWS,
    collect_by_id,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import frame, physical_plan, collect_sorted_rows, sample_dir


def test_detects_all_known_licences_regardless_of_case_layout_spelling_and_copyright_holder(
    spark,
):
    def make_variant(licence_text):
        for original, replacement in {
            "icense": "icence",
            " and ": " & ",
            "http:": "https:",
            '"': "“",
        }.items():
            licence_text = licence_text.replace(original, replacement)
        return "\r\n * ".join(
            [
                "/* Copyright (c) 2020-2024 Pat Example",
                *licence_text.upper().split("\n"),
            ]
        )

    results = collect_by_id(
        scan_licences(documents(spark, list(map(make_variant, LICENCE_TEXTS.values()))))
    )
    assert [results[doc_id]["licences"] for doc_id in sorted(results)] == [
        [name] for name in LICENCE_TEXTS
    ]
    assert all(row["is_licence_text"] for row in results.values())


def test_detects_embedded_notices_but_not_altered_wording(spark):
    texts = [
        f"{random_text(1, 30)}\n# SPDX-License-Identifier: MIT\nThis file is licensed under the GNU GPL v3.\n{random_text(2, 30)}",
        "This file is not licensed under the GNU GPL v3.",
        LICENCE_TEXTS["BSD-2-Clause"].replace("are permitted", "are forbidden"),
    ]
    results = collect_sorted_rows(scan_licences(documents(spark, texts)))
    assert results == [
        (0, ["GPL-3.0", "MIT"], "copyleft", False),
        (1, [], None, False),
        (2, [], None, False),
    ]


def test_custom_catalogue_supports_arbitrary_text_and_nulls(spark, configure):
    configure(LARGE_CORPUS_SETTINGS)
    entries = [
        ("House", "odd", "Do as you please, whilst it lasts."),
        ("Blank", None, None),
        (None, None, "x"),
    ]
    catalogue_df = frame(spark, entries, "licence string, family string, text string")
    result_df = scan_licences(
        documents(spark, ["DO AS YOU PLEASE while it lasts"] * 20 + ["", "x"]),
        catalogue_df,
    )
    assert [row[1:] for row in collect_sorted_rows(result_df)] == [
        (["House"], "odd", True)
    ] * 20 + [([], None, False)] * 2


def test_job_uses_no_python_udfs_and_returns_one_row_per_document(spark):
    result_df = queries.document_licences(spark, sample_dir("sf0.01"))
    assert not re.search("Python|Arrow|Pandas|ExistingRDD", physical_plan(result_df))
    families = [row[2] for row in collect_sorted_rows(result_df)]
    assert len(families) == 1000 and "permissive" in families


def test_handles_edge_case_rows(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [*EDGE_CASE_ROWS, (6, f"{LONG_TEXT}\nReleased under the ISC licence")],
        )
    )
    unlicensed_rows = [(n, [], None, False) for n in (None, 1, 2, 3, 4, 5)]
    assert collect_sorted_rows(scan_licences(docs_df)) == [
        *unlicensed_rows,
        (6, ["ISC"], "permissive", False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licences(documents(spark, [])).isEmpty()
