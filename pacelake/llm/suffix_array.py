"""Compute the document frequency of substrings in a concatenated token stream using a suffix array."""

import numpy as np

from pacelake.llm.ragged import parent_indices


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return suffix start positions sorted by at least their first `depth` symbols, using prefix doubling."""
    ranks = np.unique(symbols, return_inverse=True)[1] + 1
    prefix_length = 1
    while prefix_length < depth and ranks.max(initial=0) < len(ranks):
        shifted_ranks = np.concatenate(
            [ranks[prefix_length:], np.zeros(min(prefix_length, len(ranks)), np.int64)]
        )
        ranks = (
            np.unique(ranks * (len(ranks) + 1) + shifted_ranks, return_inverse=True)[1]
            + 1
        )
        prefix_length *= 2
    return np.argsort(ranks, kind="stable")


def count_pages_containing(
    tokens: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Count the distinct pages containing each substring `tokens[start:end]`, which must lie within one page."""
    num_pages = len(offsets) - 1
    token_pages = parent_indices(offsets)
    # Terminate each page with a unique sentinel so that matches cannot cross page boundaries.
    symbols = np.insert(
        np.unique(tokens, return_inverse=True)[1] + num_pages,
        offsets[1:],
        np.arange(num_pages),
    )
    lengths = ends - starts
    suffixes = build_suffix_array(symbols, lengths.max(initial=1))
    query_ranks = np.argsort(suffixes)[starts + token_pages[starts]]
    suffix_pages = parent_indices(offsets + np.arange(num_pages + 1))[suffixes]

    counts = np.ones(len(starts), np.int64)
    is_boundary = np.zeros(len(suffixes), bool)
    for length in range(1, lengths.max(initial=0) + 1):
        # Suffixes that share a prefix of this length form a contiguous interval in the suffix array.
        is_boundary |= (
            np.diff(symbols.take(suffixes + length - 1, mode="clip"), prepend=-1) != 0
        )
        interval_ids = np.cumsum(is_boundary) - 1
        interval_page_keys = np.sort(interval_ids * num_pages + suffix_pages)
        page_counts = np.bincount(
            interval_page_keys[np.diff(interval_page_keys, prepend=-1) > 0] // num_pages
        )
        counts[lengths == length] = page_counts[
            interval_ids[query_ranks[lengths == length]]
        ]
    return counts
