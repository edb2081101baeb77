"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacelake.llm import queries
from pacelake.llm.identifiers import KINDS, find_identifiers
from pacelake.llm.personal_data import SanitisationPolicy, sanitise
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

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_with_naive_patterns(text):
    """Find identifiers with naive regexes. This reference implementation takes quadratic time."""

    def is_valid(kind, candidate):
        digits = [int(digit) for digit in re.findall("[0-9]", candidate)]
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        if kind == "ip":
            return max(map(int, candidate.split("."))) <= 255
        if kind == "card":
            return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
        return kind == "email" or 9 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    spans = [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


FRAGMENTS = [
    *"aé🏃@.- (+0",
    "@b.c",
    "+1",
    "0255",
    "256",
    ".1.2",
    "555 010",
    "4111 1111 1111 1111",
]


@settings(max_examples=3000, deadline=None, database=None, derandomize=True)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_find_identifiers_matches_naive_patterns(text):
    assert find_identifiers(text) == find_with_naive_patterns(text)


@pytest.mark.parametrize("unit", ["a", "1", "1.", "a@", "+1 (", "1 "])
def test_scans_long_adversarial_text_in_linear_time(unit):
    assert len(find_identifiers(unit * 200_000)) == (50_000 if unit == "1." else 0)


def test_job_counts_and_hashes_match_naive_patterns(spark):
    results = collect_by_id(queries.personal_data_spans(spark, sample_dir("sf0.01")))
    for doc_id, doc in collect_by_id(
        read_table(spark, sample_dir("sf0.01"), "documents")
    ).items():
        row, spans = results.pop(doc_id), [
            "{}:{}:{}".format(*span) for span in find_with_naive_patterns(doc["text"])
        ]
        assert [row[f"n_{kind}"] for kind in KINDS] == [
            sum(span.startswith(kind) for span in spans) for kind in KINDS
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert set(spans) <= set(row["spans"].split(","))
        assert spans or (row["spans"], row["sanitised_text"]) == ("", doc["text"])
    assert not results


@pytest.mark.parametrize("paths", [{}, LARGE_CORPUS_SETTINGS], ids=["small", "large"])
def test_removes_or_generalises_terms_by_disclosure_risk(spark, configure, paths):
    configure(paths)
    # Four of the 99 documents contain the email address. Among documents containing each term, that fraction is
    # 4/4 for Quillfeather, 4/6 for Dunmarrow and 4/99 for "writes", giving disclosure scores of 1, 0.87 and 0.
    pii_texts = [
        f"Quillfeather, Dunmarrow, writes {random_text(n, 1)} q@example.org"
        for n in range(4)
    ]
    clean_texts = [
        f"{'Dunmarrow' if n < 2 else ''} writes {random_text(f'other {n}', 5)}"
        for n in range(95)
    ]
    results = collect_by_id(
        sanitise(
            documents(spark, pii_texts + clean_texts),
            SanitisationPolicy(broader_terms={"dunmarrow": "a town"}),
        )
    )
    assert results[0]["text"] == f", a town, writes {random_text(0, 1)} [email]"
    assert [tuple(span.values()) for span in results[0]["spans"][:2]] == [
        ("removed", 0, 12),
        ("generalised", 14, 23),
    ]
    assert [results[n + 4]["text"] for n in range(95)] == clean_texts


@pytest.mark.parametrize("paths", [{}, LARGE_CORPUS_SETTINGS], ids=["small", "large"])
def test_redacts_names_far_from_email_address_and_in_repeated_signatures(
    spark, configure, paths
):
    configure(paths)
    distant_name_texts = [
        f"Quillfeather {random_text(n, 40)} q@example.org" for n in range(3)
    ]
    signed_texts = [
        f"{random_text(f'letter {n}', 40)} yours truly Dunmarrow d@example.org"
        for n in range(3)
    ]
    texts = (
        distant_name_texts
        + signed_texts
        + distant_name_texts[:1] * 9
        + ["yours truly"] * 50
    )
    results = collect_by_id(sanitise(documents(spark, texts)))
    expected = [
        re.sub("Quillfeather|Dunmarrow", "", re.sub(r"\S+@\S+", "[email]", text))
        for text in texts
    ]
    assert [results[n]["text"] for n in range(len(texts))] == expected


def test_protected_phrases_are_entities_and_duplicates_do_not_inflate_disclosure_risk(
    spark,
):
    protected_texts = [
        f"{random_text(n, 1)} Pale Fever, given zorbitol" for n in range(3)
    ]
    duplicates = ["call the desk at +1 555 010 0199"] * 5
    results = collect_by_id(
        sanitise(
            documents(spark, protected_texts + duplicates + ["given"] * 20),
            SanitisationPolicy(protected=("pale fever",)),
        )
    )
    assert (results[0]["text"], results[3]["text"]) == (
        f"{random_text(0, 1)} [protected], given ",
        "call the desk at [phone]",
    )


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (6, f"🏃{LONG_TEXT} 192.0.2.1")]
    result_df = sanitise(with_conflicting_columns(documents(spark, rows)))
    expected = [
        (doc_id, (text or "").replace("192.0.2.1", "[ip]")) for doc_id, text in rows
    ]
    assert collect_sorted_rows(result_df.drop("spans")) == collect_sorted_rows(
        documents(spark, expected)
    )
    assert collect_by_id(result_df)[6]["spans"] == [
        {"kind": "ip", "start": len(LONG_TEXT) + 2, "end": len(LONG_TEXT) + 11}
    ]


def test_empty_input_returns_no_rows(spark):
    assert sanitise(documents(spark, [])).isEmpty()
