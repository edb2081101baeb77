"""Tests for main text extraction from HTML. The sites and pages are synthetic."""

import html
import re
from itertools import combinations, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pacelake.llm import queries
from pacelake.llm.html_stream import PageStream
from pacelake.llm.main_text import TemplateRule, extract_main_text
from pacelake.llm.ragged import lengths_to_offsets
from pacelake.llm.suffix_array import count_pages_containing
from pacelake.sources.tables import read_table
from tests.llm.support import (
    LARGE_CORPUS_SETTINGS,
    LONG_TEXT,
    collect_by_id,
    random_text,
    with_conflicting_columns,
)
from tests.support import frame, collect_sorted_rows, sample_dir

PAGES_SCHEMA = "page_id bigint, url string, html string"


def extract_texts(spark, pages, rule=TemplateRule()):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    return [
        row[-1]
        for row in collect_sorted_rows(
            extract_main_text(frame(spark, rows, PAGES_SCHEMA), rule)
        )
    ]


def test_job_extracts_article_element_text_from_sample_pages(spark):
    results = collect_by_id(
        queries.page_main_texts(spark, sample_dir("sf0.01")), "page_id"
    )
    for page_id, page in collect_by_id(
        read_table(spark, sample_dir("sf0.01"), "pages"), "page_id"
    ).items():
        article = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = [
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article.replace("<b>", ""))
        ]
        text = "\n".join(filter(None, blocks))
        assert results[page_id] == {
            "page_id": page_id,
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }


@pytest.mark.parametrize(
    ("paths", "slice_tokens"),
    [({}, 2**15), (LARGE_CORPUS_SETTINGS, 40)],
    ids=["whole", "sliced"],
)
def test_removes_boilerplate_per_host_without_semantic_markup(
    spark, configure, paths, slice_tokens
):
    configure(paths)
    header = random_text("top", 9)
    footer = random_text("bottom", 12)
    quote = random_text("quote", 15)
    articles = [
        [random_text(n, 20), *([quote] if n < 2 else [])] for n in range(20)
    ] + [[random_text(7, 20)]] * 10

    def render_page(paragraphs):
        return f"<div>Home</div><div>{header}</div><div><p>{'<p>'.join(paragraphs)}</div><div>{footer}</div>"

    pages = [
        (f"https://A.example:{8000 + n}/", render_page(article))
        for n, article in enumerate(articles)
    ]
    pages.append(("//b.example", render_page(["Hi"])))
    expected = ["\n".join(article) for article in articles] + [
        f"Home\n{header}\nHi\n{footer}"
    ]
    assert (
        extract_texts(spark, pages, TemplateRule(slice_tokens=slice_tokens)) == expected
    )


@pytest.mark.parametrize(
    ("paths", "slice_tokens"),
    [({}, 2**15), ({}, 40), (LARGE_CORPUS_SETTINGS, 10)],
    ids=["whole", "sliced", "large"],
)
def test_removes_entire_rotating_advert_slot_but_keeps_republished_articles(
    spark, configure, paths, slice_tokens
):
    configure(paths)
    adverts = [random_text(f"advert {n % 12}", 9) for n in range(39)] + [
        random_text("seen once", 9)
    ]
    articles = [random_text(n // 2, 30) for n in range(40)]
    page_template = '<div class="a{}">{}</div><div class="b">{}</div>'
    pages = [
        ("//a.example", page_template.format(n, adverts[n], articles[n]))
        for n in range(40)
    ]
    assert (
        extract_texts(spark, pages, TemplateRule(slice_tokens=slice_tokens)) == articles
    )


def test_block_repeated_across_slices_is_not_double_counted_in_slot(spark):
    pages, expected = [], []
    for num_repeats in (22, 24):
        for n in range(40):
            note = random_text(f"pair {n // 2}" if n < num_repeats else f"once {n}", 9)
            article = random_text(n, 30)
            pages.append(
                (
                    f"//h{num_repeats}.example",
                    f'<div class="a">{note}</div><div class="b">{article}</div>',
                )
            )
            expected.append(
                article
                if 100 * num_repeats >= TemplateRule().slot_percent * 40
                else f"{note}\n{article}"
            )
    assert extract_texts(spark, pages, TemplateRule(slice_tokens=40)) == expected


def test_repetition_only_mode_ignores_misleading_markup(spark):
    pages = [
        (
            "//a.example",
            f"<article>{random_text('teaser', 9)}</article><aside>{random_text(n, 20)}</aside>",
        )
        for n in range(3)
    ]
    assert extract_texts(spark, pages, TemplateRule(heed_markup=False)) == [
        random_text(n, 20) for n in range(3)
    ]


def test_removes_single_page_boilerplate_by_markup_and_decodes_html_entities(spark):
    page = """<title>Tab</title><header>Site</header><nav><a href=/>Home</a></nav>
        <div class="cookie-notice">Accept</div>
        <article><header><h1>Tea &amp;\n cake</h1></header><script>write("</p>")</script><!-- <p>draft -->
        <p title="a > b">Un<b>believ</b>able: 1 &lt; 2&nbsp;&#x1F3C3; &amp;lt;<br>Next line<div class=ad>Buy</div>
        <ul><li>one<li>two</ul><form>Sign up</form><section id=comments><article>First!</article></section></article>
        <aside>Related</aside><footer>Imprint"""
    [text] = extract_texts(spark, [("https://a.example", page)])
    assert text == "Tea & cake\nUnbelievable: 1 < 2 🏃 &lt;\nNext line\none\ntwo"


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab", max_size=9), min_size=1, max_size=5))
def test_suffix_array_counts_pages_containing_each_substring(pages):
    offsets = lengths_to_offsets([len(page) for page in pages])
    stream = "".join(pages)
    spans = [
        span
        for start, end in pairwise(offsets)
        for span in combinations(range(start, end + 1), 2)
    ]
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    counts = count_pages_containing(
        np.array(list(map(ord, stream)), np.int64), offsets, starts, ends
    )
    assert counts.tolist() == [
        sum(stream[i:j] in page for page in pages) for i, j in spans
    ]


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", '<a b="', "<div>", "</div>", "<!--", "<script>", "&#9", "<b><p>"],
)
def test_parses_malformed_html_in_linear_time(unit):
    assert PageStream("<p>Start</p>" + unit * 50_000).blocks[0].text == "Start"


def test_handles_edge_case_rows(spark):
    long_html = "<p>" + LONG_TEXT.replace("\n", "<p>")
    rows = [
        (None, "", "plain"),
        (1, None, None),
        (2, "//a.example", ""),
        (3, "//a.example", long_html),
    ]
    rows += [(4, "?", "<p>x")] * 2
    pages_df = with_conflicting_columns(frame(spark, rows, PAGES_SCHEMA)).selectExpr(
        "*", "1 AS text", "2 AS host"
    )
    result_df = extract_main_text(pages_df)
    assert collect_sorted_rows(result_df) == [
        (*row[:2], text)
        for row, text in zip(rows, ["plain", "", "", LONG_TEXT, "x", "x"])
    ]


def test_empty_input_returns_no_rows(spark):
    assert extract_texts(spark, []) == []
