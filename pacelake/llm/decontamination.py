"""Detect benchmark items in training documents, including edited or reworded copies.

Uses seed-and-extend, as in sequence search. A *seed* is the shortest rare n-gram starting at a given
position, based on corpus-wide word frequencies: two rare words, or a longer run of common ones.
Documents and items are joined on their seeds. The passage around each hit is then aligned with the
item using the Smith-Waterman algorithm, which allows word substitutions, insertions and deletions.

A size-bounded Bloom filter prefilters the corpus seeds before the join. Only texts with a seed that
passes the filter are retained, so the rest are never shuffled, regardless of corpus size.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from pacelake.llm.chunks import Columns, map_partition_chunks, map_chunks
from pacelake.llm.corpus import (
    DOC_KEY_COLUMNS,
    attach,
    select_keyed_texts,
    text_or_empty,
    exclude_documents,
)
from pacelake.llm.ragged import (
    to_list_array,
    to_struct_array,
    flatten_list_array,
    hash_windows,
    lengths_to_offsets,
    parent_indices,
)
from pacelake.llm.words import split_terms
from pacelake.operators.joins import join_salted
from pacelake.workspace import stage

# Per-word alignment scoring: match reward, mismatch penalty and gap penalty.
MATCH, MISMATCH, GAP = 2, 1, 1

_WORD_BUCKETS = 2**16

# The Bloom filter uses 64-bit cells. At each shift, six bits of the seed select one bit in the seed's cell.
_CELLS_PER_SEED, _MOST_CELLS = 16, 2**22
_BIT_SHIFTS = (40, 46, 52)

_PREFILTERED_SCHEMA = (
    "doc_id long, text_hash long, text string, hits array<struct<seed: long, at: long>>"
)
_LEAKS_SCHEMA = "doc_id long, text_hash long, item_id long, score long, similarity double, start long, end long"


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for detecting leaked benchmark items.

    A passage is a leak if it reaches `percent` of the item's maximum score, or the score of
    `verbatim_words` matching words. It must also reach the score of `least_words` matching words, or
    match the whole item. A seed has at least two words and `seed_bits` of information, or else
    `longest_seed` words; matches of shorter items are indistinguishable from chance.

    An item's shared part consists of the words covered by seeds found in more than `seed_items` items.
    It is treated as a template if it is under both `template_percent` of the item and `template_words`;
    its seeds are then used only if the item has no rarer seed. A larger shared part, such as a reading
    passage, is searched normally for every item that contains it.
    """

    percent: int = 40
    verbatim_words: int = 13
    least_words: int = 7
    seed_bits: int = 26
    longest_seed: int = 5
    seed_items: int = 16
    template_percent: int = 50
    template_words: int = 50

    def required_score(self, item_length: int) -> float:
        """Return the minimum alignment score for a leak of an item with `item_length` words."""
        required_words = min(item_length * self.percent / 100, self.verbatim_words)
        return MATCH * max(required_words, min(item_length, self.least_words))


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return the best-matching passage for each document and benchmark item (`item_id`, `text`) it contains.

    The output has DOC_KEY_COLUMNS, `item_id`, `score`, `similarity` (the fraction of the item's maximum
    score), and `start` and `end` in code points. Words are case-insensitive runs of letters and digits.

    Null and empty texts match nothing. Items with identical words are deduplicated to the lowest id.
    Rows with the same id and text count once, even if the id is null. Empty input gives empty output.
    Texts are never truncated, and other columns are ignored.
    """
    return _search_for_leaks(docs, benchmark, rule)[1]


def mark_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated` flag, maximum `similarity` (0 if clean) and `leaks` sorted by item."""
    leak_struct = struct("item_id", "score", "similarity", "start", "end")
    doc_keys, leaks = _search_for_leaks(docs, benchmark, rule)
    leaks_by_doc = leaks.groupBy(*DOC_KEY_COLUMNS).agg(
        sort_array(collect_list(leak_struct)).alias("leaks")
    )
    return attach(
        doc_keys, leaks_by_doc, DOC_KEY_COLUMNS, "left", 64 * size("leaks")
    ).select(
        "doc_id",
        col("leaks").isNotNull().alias("contaminated"),
        coalesce(array_max("leaks.similarity"), lit(0.0)).alias("similarity"),
        coalesce("leaks", array()).alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop documents that contain a benchmark item, preserving all columns."""
    return exclude_documents(docs, find_leaks(docs, benchmark, rule))


def local_alignment(item: np.ndarray, passage: np.ndarray) -> tuple[int, int]:
    """Return the best Smith-Waterman score and the earliest end offset in `passage` that achieves it."""
    gap_costs = GAP * np.arange(len(passage) + 1)
    row = np.zeros_like(gap_costs)
    best_scores = np.zeros_like(gap_costs)
    for word in item:
        row[1:] = np.maximum(
            row[:-1] + np.where(passage == word, MATCH, -MISMATCH), row[1:] - GAP
        )
        # The running maximum lets each cell extend any cell to its left, minus the gap penalty between them.
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        np.maximum(best_scores, row, out=best_scores)
    return int(best_scores.max()), int(best_scores.argmax())


def _search_for_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> tuple[DataFrame, DataFrame]:
    """Return the DOC_KEY_COLUMNS of every input row, and the detected leaks."""
    texts = select_keyed_texts(docs)
    bucket_bits = _compute_information_content(texts)
    items = benchmark.select(col("item_id").cast("long"), text_or_empty())
    items = map_chunks(items, _tokenise_items, "item_id long, words array<long>")
    items = items.groupBy("words").agg(F.min("item_id").alias("item_id"))
    items = stage(items.withColumn("item", xxhash64("words")), "items")
    seeds = stage(_select_rare_seeds(items, bucket_bits, rule), "seeds")
    bloom = _build_bloom_filter(seeds)
    prefiltered = stage(
        map_chunks(
            texts,
            lambda chunk: _probe_bloom_filter(chunk, bucket_bits, bloom, rule),
            _PREFILTERED_SCHEMA,
        ),
        "sifted",
    )

    pairs = attach(
        prefiltered.select(*DOC_KEY_COLUMNS, inline("hits")), seeds, ["seed"]
    ).groupBy(*DOC_KEY_COLUMNS, "item")
    pairs = pairs.agg(
        sort_array(collect_set(col("at") - col("offset"))).alias("diagonals")
    )
    pairs = attach(pairs, items, ["item"], payload_bytes=8 * size("words"))
    items_by_doc = pairs.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_list(struct("item_id", "words", "diagonals")).alias("items")
    )
    candidates = join_salted(
        prefiltered.filter(col("text").isNotNull()).drop("hits"),
        items_by_doc,
        DOC_KEY_COLUMNS,
    )
    return (
        prefiltered.select(*DOC_KEY_COLUMNS),
        map_chunks(
            candidates, lambda chunk: _extend_seed_hits(chunk, rule), _LEAKS_SCHEMA
        ).distinct(),
    )


def _compute_information_content(texts: DataFrame) -> np.ndarray:
    """Compute the information content in bits of each word hash bucket from corpus-wide word counts."""

    def count_words(chunks: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(_WORD_BUCKETS, np.int64)
        for chunk in chunks:
            counts += np.bincount(
                _word_buckets(split_terms(chunk["text"]).hashes()),
                minlength=_WORD_BUCKETS,
            )
        yield {"bucket": np.flatnonzero(counts), "words": counts[counts > 0]}

    partition_counts = map_partition_chunks(
        texts.select("text"), count_words, "bucket long, words long"
    )
    totals = partition_counts.groupBy("bucket").sum("words").toArrow()
    counts = np.ones(_WORD_BUCKETS)
    counts[totals[0].to_numpy()] += totals[1].to_numpy()
    return np.rint(np.log2(counts.sum() / counts)).astype(np.int16)


def _word_buckets(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_WORD_BUCKETS - 1)


def _tokenise_items(chunk: pa.RecordBatch) -> Columns:
    words = split_terms(chunk["text"])
    return {
        "item_id": chunk["item_id"],
        "words": to_list_array(words.hashes(), words.offsets),
    }


def _extract_seeds(
    hashes: np.ndarray, offsets: np.ndarray, bucket_bits: np.ndarray, rule: LeakRule
) -> tuple[np.ndarray, ...]:
    """Return each seed's start and end word offsets and hash. Identical passages give the same seeds at any position."""
    word_bits = cumulative_bits = bucket_bits[_word_buckets(hashes)]
    widths = np.full(len(hashes), 2, np.int16)
    for lookahead in range(1, rule.longest_seed - 1):
        cumulative_bits = cumulative_bits + np.roll(word_bits, -lookahead)
        widths += cumulative_bits < rule.seed_bits
    ends = np.arange(len(hashes)) + widths
    starts = np.flatnonzero(ends <= np.repeat(offsets[1:], np.diff(offsets)))
    return (
        starts,
        ends[starts],
        hash_windows(hashes, starts, ends[starts]).view(np.int64),
    )


def _select_rare_seeds(
    items: DataFrame, bucket_bits: np.ndarray, rule: LeakRule
) -> DataFrame:
    """Return `item`, `seed` and word `offset` for each seed that passes the template filter (see LeakRule)."""

    def explode_seeds(chunk: pa.RecordBatch) -> Columns:
        words, offsets = flatten_list_array(chunk["words"])
        starts, ends, seeds = _extract_seeds(
            words.view(np.uint64), offsets, bucket_bits, rule
        )
        rows = parent_indices(offsets)[starts]
        spans = {"offset": starts - offsets[rows], "last": ends - 1 - offsets[rows]}
        return {
            "item": chunk["item"].take(rows),
            "length": np.diff(offsets)[rows],
            "seed": seeds,
        } | spans

    seeds = map_chunks(
        items,
        explode_seeds,
        "item long, length long, seed long, offset long, last long",
    )
    positions = flatten(collect_list(sequence("offset", "last"))).alias("places")
    seeds = stage(
        seeds.groupBy("item", "length", "seed").agg(
            F.min("offset").alias("offset"), positions
        ),
        "item-seeds",
    )
    seeds_with_counts = join_salted(seeds, seeds.groupBy("seed").count(), ["seed"])
    shared_positions = flatten(
        collect_list(when(col("count") > rule.seed_items, col("places")))
    )
    by_item = seeds_with_counts.groupBy("item", "length").agg(
        size(array_distinct(shared_positions)).alias("shared"),
        greatest(F.min("count"), lit(rule.seed_items)).alias("allowed"),
        collect_list(struct("seed", "offset", "count")).alias("seeds"),
    )
    is_content = col("shared") >= least(
        rule.template_percent * col("length") / 100, lit(rule.template_words)
    )
    flagged = by_item.select(
        "item", "allowed", is_content.alias("is_content"), inline("seeds")
    )
    return flagged.filter(col("is_content") | (col("count") <= col("allowed"))).select(
        "item", "seed", "offset"
    )


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter. Once it reaches its size cap, more seeds only raise the false positive rate."""
    cells = np.zeros(
        min(_CELLS_PER_SEED * 2 ** seeds.count().bit_length(), _MOST_CELLS), np.int64
    )
    mask_expr = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))" for shift in _BIT_SHIFTS
    )
    cell_masks = (
        seeds.groupBy(pmod("seed", len(cells)))
        .agg(expr(f"bit_or({mask_expr})"))
        .toArrow()
    )
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return cells


def _probe_bloom_filter(
    chunk: pa.RecordBatch, bucket_bits: np.ndarray, bloom: np.ndarray, rule: LeakRule
) -> Columns:
    """Return each row with its seeds that pass the Bloom filter as `hits`. `text` is null for rows with no hits."""
    words = split_terms(chunk["text"])
    starts, _, seeds = _extract_seeds(words.hashes(), words.offsets, bucket_bits, rule)
    for shift in _BIT_SHIFTS:
        is_set = bloom[seeds & (len(bloom) - 1)] >> (seeds >> shift & 63) & 1 == 1
        starts, seeds = starts[is_set], seeds[is_set]
    offsets = np.searchsorted(starts, words.offsets)
    return {key: chunk[key] for key in DOC_KEY_COLUMNS} | {
        "text": chunk["text"].take(
            pa.array(np.arange(len(chunk)), mask=np.diff(offsets) == 0)
        ),
        "hits": to_list_array(
            to_struct_array(
                seed=seeds, at=starts - words.offsets[parent_indices(offsets)]
            ),
            offsets,
        ),
    }


def _extend_seed_hits(chunk: pa.RecordBatch, rule: LeakRule) -> Columns:
    """Align each text against the items it shares seeds with, and return the leaks."""
    words = split_terms(chunk["text"])
    pairs = chunk["items"].flatten()
    texts = np.split(words.hashes().view(np.int64), words.offsets[1:-1])
    rows = parent_indices(lengths_to_offsets(chunk["items"].value_lengths().to_numpy()))
    leaks = []
    for pair_idx, (row, item, diagonals) in enumerate(
        zip(rows, pairs.field("words"), pairs.field("diagonals"))
    ):
        min_score = rule.required_score(len(item))
        score, start, end = _find_best_alignment(
            item.values.to_numpy(), texts[row], diagonals.as_py(), min_score
        )
        if score:
            leaks.append(
                (
                    pair_idx,
                    score,
                    len(item),
                    words.offsets[row] + start,
                    words.offsets[row] + end - 1,
                )
            )

    pair_idx, score, item_length, first_word, last_word = (
        np.array(leaks, np.int64).reshape(-1, 5).T
    )
    return {key: chunk[key].take(rows[pair_idx]) for key in DOC_KEY_COLUMNS} | {
        "item_id": pairs.field("item_id").take(pair_idx),
        "score": score,
        "similarity": score / (MATCH * item_length),
        "start": words.code_points(rows[pair_idx], words.starts[first_word]),
        "end": words.code_points(rows[pair_idx], words.ends[last_word]),
    }


def _find_best_alignment(
    item: np.ndarray, text: np.ndarray, diagonals: list[int], min_score: float
) -> tuple[int, int, int]:
    """Return the best alignment near the seed diagonals as (score, start word, end word), or zeros below `min_score`."""
    # Beyond this distance from a seed, gap penalties exceed the item's maximum score.
    margin = len(item) * MATCH // GAP
    windows = []
    for diagonal in diagonals:
        start = (
            windows.pop()[0]
            if windows and diagonal - margin <= windows[-1][1]
            else max(diagonal - margin, 0)
        )
        windows.append((start, diagonal + len(item) + margin))

    best = (0, 0, 0)
    for start, end in windows:
        window_words = set(text[start:end].tolist())
        if MATCH * sum(word in window_words for word in item.tolist()) >= min_score:
            score, length = local_alignment(item, text[start:end])
            if score >= min_score and score > best[0]:
                end = start + length
                best = (
                    score,
                    end - local_alignment(item[::-1], text[start:end][::-1])[1],
                    end,
                )
    return best
