"""Extract the main text of web pages by removing boilerplate shared across a host's pages.

Pages are tokenised, and a suffix array over a host's concatenated token streams finds long substrings
that repeat across pages. Those on many pages form the host's template, and the blocks they cover are
removed. An entire layout slot is also removed if repeats cover most of its text, as with rotating
adverts or teasers. Unique content is kept.

A large host is partitioned into slices, each with its own suffix array. A substring on a given fraction
of the host's pages reaches that fraction in at least one slice, so no template is missed. Each slice's
candidates are then counted across the host, along with the substrings around each slot block that doesn't
repeat within its slice, so partitioning doesn't affect the result. This step shuffles only token hashes.

Repetition alone can't distinguish a one-off advert or comment from an article, or a quoted paragraph
from a template, so markup is also used where available. Elements marked up as boilerplate are removed,
and if a page declares an article, only the article is kept, with a higher threshold for removing repeats.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    length,
    lit,
    lower,
    max_by,
    pmod,
    regexp_extract,
    size,
    struct,
    when,
)

from pacelake.llm.chunks import Columns, map_chunks, map_groups
from pacelake.llm.corpus import attach, text_or_empty
from pacelake.llm.html_stream import ARTICLE, PageStream
from pacelake.llm.ragged import (
    to_list_array,
    to_struct_array,
    flatten_list_array,
    hash_windows,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)
from pacelake.llm.suffix_array import count_pages_containing
from pacelake.workspace import stage

_HOST = r"^\s*(?:[a-z][a-z0-9+.-]*:(?=//))?(?://)?(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]*)"
_MENU_LINK_SHARE = 0.8

_STREAMS_SCHEMA = (
    "page_id long, url string, host string, content long, tokens array<long>, lengths array<int>, "
    "slots array<long>, declared boolean, positions array<int>, blocks array<string>"
)
_SLICES_SCHEMA = (
    "host string, host_pages long, slice long, substrings array<long>, "
    "slots array<struct<slot: long, pages: long, words: long, covered: long>>, "
    "unsettled array<struct<token: long, slot: long, words: int, substring: long>>"
)
_TEMPLATE_FIELDS = ("template", "in_articles", "rotating")
_NO_SLOT = -1


@dataclass(frozen=True)
class TemplateRule:
    """Thresholds for boilerplate detection.

    A substring of `min_words` words and tags is boilerplate if it appears on `percent` of a host's
    pages and on at least `pages` pages. Inside a declared article, `article_percent` and
    `article_pages` apply instead. Outside articles, a slot that meets `percent` and `pages` is
    removed if repeats cover `slot_percent` of its words, unless it is the host's largest slot.
    Pages with identical text count once. `slice_tokens` bounds the size of each suffix array.
    If `heed_markup` is false, only repetition is used.
    """

    min_words: int = 8
    pages: int = 2
    percent: int = 20
    article_pages: int = 5
    article_percent: int = 80
    slot_percent: int = 60
    slice_tokens: int = 2**15
    heed_markup: bool = True


def extract_main_text(
    pages: DataFrame, rule: TemplateRule = TemplateRule()
) -> DataFrame:
    """Return each page's `page_id`, `url` and the main `text` extracted from its `html`, one line per block.

    Character references are decoded, and whitespace within a block is collapsed. Null or empty HTML
    produces empty text. A page whose URL has no host is filtered by markup only. Rows with null or
    duplicate ids are processed like any other. Empty input produces empty output. Pages are never
    truncated, and other columns are ignored.
    """
    url = col("url").cast("string")
    host = regexp_extract(lower(coalesce(url, lit(""))), _HOST, 1)
    raw_pages = pages.select(
        col("page_id").cast("long"), url, host.alias("host"), text_or_empty("html")
    )
    streams = stage(
        map_chunks(
            raw_pages, lambda chunk: _tokenise_pages(chunk, rule), _STREAMS_SCHEMA
        ),
        "streams",
        compression="zstd",
    )
    with_templates = attach(
        streams,
        _detect_templates(streams, rule),
        ["host"],
        "left",
        8 * size(concat(*_TEMPLATE_FIELDS)),
    )
    return map_chunks(
        with_templates,
        lambda chunk: _strip_boilerplate(chunk, rule),
        "page_id long, url string, text string",
    )


def _detect_templates(streams: DataFrame, rule: TemplateRule) -> DataFrame:
    """Return each host's boilerplate substring hashes, outside and inside articles, and its rotating slots.

    Each must appear on a fixed fraction of pages, so a template is at most a few times the average page length.
    """
    stream = F.min(struct("tokens", "lengths", "slots")).alias("stream")
    distinct_pages = (
        streams.filter(col("host") != "").groupBy("host", "content").agg(stream)
    )
    distinct_pages = stage(
        distinct_pages.select("host", "content", "stream.*"),
        "distinct-pages",
        compression="zstd",
    )
    num_slices = ceil(F.sum(size("tokens") + 1) / rule.slice_tokens)
    host_stats = distinct_pages.groupBy("host").agg(
        count("*").alias("host_pages"), num_slices.alias("slices")
    )
    sliced = attach(
        distinct_pages,
        host_stats.filter(col("host_pages") >= rule.pages),
        ["host"],
        payload_bytes=length("host"),
    )
    sliced = sliced.withColumn("slice", pmod("content", "slices"))
    slice_results = stage(
        map_groups(
            sliced,
            ["host", "slice"],
            lambda pages: _find_repeated_substrings(pages, rule),
            _SLICES_SCHEMA,
        ),
        "slices",
    )

    unresolved = slice_results.select(
        "host", "host_pages", "slice", inline("unsettled")
    )
    candidate_hashes = array_union("substrings", "unsettled.substring")
    candidates = slice_results.select(
        "host", "host_pages", explode(candidate_hashes).alias("substring")
    ).distinct()
    tokens = distinct_pages.select("tokens", "lengths")
    partial_counts = map_chunks(
        tokens,
        lambda chunk: _count_substrings(chunk, rule),
        "substring long, pages long",
    )
    substring_counts = attach(
        partial_counts,
        candidates,
        ["substring"],
        payload_bytes=length("host"),
        salted=False,
    )
    substring_counts = substring_counts.groupBy("host", "host_pages", "substring").agg(
        F.sum("pages").alias("pages")
    )
    repeated = stage(
        substring_counts.filter(col("pages") >= rule.pages), "repeated-substrings"
    )
    cross_slice_repeats = (
        attach(unresolved, repeated.select("substring"), ["substring"], "left_semi")
        .drop("substring")
        .distinct()
    )
    cross_slice_repeats = cross_slice_repeats.select(
        "host", "host_pages", "slot", col("words").alias("covered")
    )

    totals = repeated.unionByName(
        slice_results.select("host", "host_pages", inline("slots")),
        allowMissingColumns=True,
    )
    totals = totals.unionByName(cross_slice_repeats, allowMissingColumns=True)
    totals = totals.groupBy("host", "host_pages", "substring", "slot")
    totals = totals.agg(
        *[F.sum(name).alias(name) for name in ("pages", "words", "covered")]
    )

    def is_frequent(pages: int = rule.pages, percent: int = rule.percent) -> Column:
        return col("pages") >= greatest(lit(pages), percent * col("host_pages") / 100)

    is_covered = 100 * col("covered") >= rule.slot_percent * col("words")
    meets_article_threshold = is_frequent(rule.article_pages, rule.article_percent)
    largest_slot = array(max_by("slot", struct("words", "slot")))
    return (
        totals.filter(is_frequent())
        .groupBy("host")
        .agg(
            collect_list("substring").alias("template"),
            collect_list(when(meets_article_threshold, col("substring"))).alias(
                "in_articles"
            ),
            array_except(
                collect_list(when(is_covered, col("slot"))), largest_slot
            ).alias("rotating"),
        )
    )


def _tokenise_pages(chunk: pa.RecordBatch, rule: TemplateRule) -> Columns:
    """Return each page's token hashes and the blocks that pass the markup filters. Hashes are seeded per host."""
    rows = []
    for host, html in zip(chunk["host"].to_pylist(), chunk["html"].to_pylist()):
        stream, seed = PageStream(html, rule.heed_markup), xxhash.xxh3_64_intdigest(
            host.encode()
        )
        zone = max((block.zone for block in stream.blocks), default=None)
        blocks = [block for block in stream.blocks if block.zone == zone]
        if rule.heed_markup and zone != ARTICLE:
            blocks = [
                block
                for block in blocks
                if block.linked < _MENU_LINK_SHARE * len(block.text)
            ]
        texts = [block.text for block in blocks]
        content_hash, *tokens = [
            xxhash.xxh3_64_intdigest(t.encode(), seed) >> 1
            for t in ["\n".join(texts), *stream.tokens]
        ]
        slots = [_NO_SLOT] * len(tokens)
        for block in blocks if zone != ARTICLE else ():
            slots[block.position] = block.slot ^ seed >> 1
        positions = [block.position for block in blocks]
        rows.append(
            (
                content_hash,
                tokens,
                stream.lengths,
                slots,
                zone == ARTICLE,
                positions,
                texts,
            )
        )
    parsed = dict(
        zip(
            (
                "content",
                "tokens",
                "lengths",
                "slots",
                "declared",
                "positions",
                "blocks",
            ),
            zip(*rows),
        )
    )
    return {name: chunk[name] for name in ("page_id", "url", "host")} | parsed


class _LongSubstrings:
    """The shortest substrings of at least `min_words` words that start or end at each token in a batch of pages.

    Any longer repeat is the union of the ones it contains, so only these need to be counted.
    """

    def __init__(self, pages: pa.RecordBatch, min_words: int):
        self.tokens, self.offsets = flatten_list_array(pages["tokens"])
        word_offsets = lengths_to_offsets(flatten_list_array(pages["lengths"])[0])
        token_indices = np.arange(len(self.tokens))
        page_indices = np.tile(parent_indices(self.offsets), 2)
        starts = np.concatenate(
            [
                token_indices,
                np.searchsorted(
                    word_offsets, word_offsets[1:] - min_words, side="right"
                )
                - 1,
            ]
        )
        ends = np.concatenate(
            [
                np.searchsorted(word_offsets, word_offsets[:-1] + min_words),
                token_indices + 1,
            ]
        )
        in_bounds = (starts >= self.offsets[page_indices]) & (
            ends <= self.offsets[page_indices + 1]
        )
        self.page = page_indices[in_bounds]
        self.starts = starts[in_bounds]
        self.ends = ends[in_bounds]
        self.hashes = hash_windows(
            self.tokens.view(np.uint64), self.starts, self.ends
        ).view(np.int64)

    def covering(self, substring_mask: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the tokens covered by the selected substrings."""
        is_covered = np.zeros(len(self.tokens), bool)
        is_covered[
            concat_ranges(
                self.starts[substring_mask], (self.ends - self.starts)[substring_mask]
            )
        ] = True
        return is_covered


def _find_repeated_substrings(pages: pa.RecordBatch, rule: TemplateRule) -> Columns:
    """Return one row with a slice's frequent long substrings and the repeat coverage of each slot.

    If the host has other slices, uncovered slot tokens may repeat there, so they are listed in `unsettled`.
    """
    substrings = _LongSubstrings(pages, rule.min_words)
    page_counts = count_pages_containing(
        substrings.tokens, substrings.offsets, substrings.starts, substrings.ends
    )
    is_only_slice = pages["slices"][0].as_py() == 1
    min_pages = rule.pages if is_only_slice else 1
    candidate_hashes = np.unique(
        substrings.hashes[
            (page_counts >= min_pages)
            & (100 * page_counts >= rule.percent * len(pages))
        ]
    )
    is_covered = substrings.covering(page_counts >= rule.pages)
    return {name: pages[name][:1] for name in ("host", "host_pages", "slice")} | {
        "substrings": [candidate_hashes],
        "slots": [_aggregate_slot_totals(pages, is_covered)],
        "unsettled": _collect_unresolved_tokens(
            pages, substrings, is_covered | is_only_slice
        ),
    }


def _collect_unresolved_tokens(
    pages: pa.RecordBatch, substrings: _LongSubstrings, is_resolved: np.ndarray
) -> pa.Array:
    """Return one list pairing each unresolved slot token (`token`, `slot`, `words`) with each `substring` containing it."""
    slots = flatten_list_array(pages["slots"])[0]
    word_counts = flatten_list_array(pages["lengths"])[0]
    widths = substrings.ends - substrings.starts
    token_indices = concat_ranges(substrings.starts, widths)
    hashes = np.repeat(substrings.hashes, widths)
    is_unresolved = (~is_resolved & (slots != _NO_SLOT))[token_indices]
    token_indices = token_indices[is_unresolved]
    entries = to_struct_array(
        token=token_indices,
        slot=slots[token_indices],
        words=word_counts[token_indices],
        substring=hashes[is_unresolved],
    )
    return to_list_array(entries, lengths_to_offsets([len(entries)]))


def _aggregate_slot_totals(
    pages: pa.RecordBatch, is_covered: np.ndarray
) -> list[dict[str, int]]:
    """Count the distinct `pages`, total `words` and `covered` words for each `slot`."""
    word_counts, offsets = flatten_list_array(pages["lengths"])
    tokens = {
        "slot": pages["slots"].flatten(),
        "page": parent_indices(offsets),
        "words": word_counts,
        "covered": word_counts * is_covered,
    }
    by_slot = (
        pa.table(tokens)
        .filter(pc.field("slot") != _NO_SLOT)
        .group_by("slot", use_threads=False)
    )
    totals = by_slot.aggregate(
        [("page", "count_distinct"), ("words", "sum"), ("covered", "sum")]
    )
    return totals.rename_columns(["slot", "pages", "words", "covered"]).to_pylist()


def _count_substrings(pages: pa.RecordBatch, rule: TemplateRule) -> Columns:
    substrings = _LongSubstrings(pages, rule.min_words)
    occurrences = pa.table({"substring": substrings.hashes, "page": substrings.page})
    counts = occurrences.group_by("substring", use_threads=False).aggregate(
        [("page", "count_distinct")]
    )
    return {
        "substring": counts["substring"].to_numpy(),
        "pages": counts["page_count_distinct"].to_numpy(),
    }


def _strip_boilerplate(pages: pa.RecordBatch, rule: TemplateRule) -> Columns:
    substrings = _LongSubstrings(pages, rule.min_words)

    def is_in(hashes: np.ndarray, column_name: str) -> np.ndarray:
        return pc.is_in(hashes, pages[column_name].flatten()).to_numpy(
            zero_copy_only=False
        )

    has_article = pages["declared"].to_numpy(zero_copy_only=False)[substrings.page]
    is_boilerplate = np.where(
        has_article,
        is_in(substrings.hashes, "in_articles"),
        is_in(substrings.hashes, "template"),
    )
    is_content_token = ~substrings.covering(is_boilerplate) & ~is_in(
        flatten_list_array(pages["slots"])[0], "rotating"
    )

    positions, offsets = flatten_list_array(pages["positions"])
    is_content_block = is_content_token[
        substrings.offsets[parent_indices(offsets)] + positions
    ]
    blocks = to_list_array(
        pages["blocks"].flatten().filter(is_content_block),
        lengths_to_offsets(is_content_block)[offsets],
    )
    text = pc.binary_join(blocks, pa.scalar("\n", blocks.type.value_type))
    return {"page_id": pages["page_id"], "url": pages["url"], "text": text}
