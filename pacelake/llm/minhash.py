"""Build word shingle sets and compute their MinHash signatures."""

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pacelake.llm.chunks import Columns, map_chunks
from pacelake.llm.ragged import (
    to_list_array,
    to_struct_array,
    hash_windows,
    mix64,
    lengths_to_offsets,
    range_sums,
    concat_ranges,
)
from pacelake.llm.words import split_on_space


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: two texts match if their shingle sets have a Jaccard similarity of at least `percent`.

    A shingle is `shingle_words` consecutive words, or all words of a shorter text. Signatures have
    `coordinates` values; a cheaper first pass over the whole corpus uses `screening_coordinates`.
    For pairs exactly at the threshold, each pass has a false negative rate of at most `miss_rate`.
    """

    shingle_words: int = 5
    percent: int = 80
    coordinates: int = 128
    screening_coordinates: int = 24
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.required_collisions(min(self.coordinates, self.screening_coordinates))
            < 1
        ):
            raise ValueError("Too few coordinates for this similarity and miss rate.")

    def required_collisions(self, num_hashes: int) -> int:
        """Return the match threshold: the `miss_rate` quantile of the binomially distributed collision count."""
        p = self.percent / 100
        pmf = (
            math.comb(num_hashes, k) * p**k * (1 - p) ** (num_hashes - k)
            for k in range(num_hashes)
        )
        return sum(cdf <= self.miss_rate for cdf in accumulate(pmf))

    def holds(self, intersection_size, left_size, right_size):
        """Check whether two sets meet the Jaccard similarity threshold. Accepts Spark columns or NumPy arrays."""
        return (100 + self.percent) * intersection_size >= self.percent * (
            left_size + right_size
        )


def compute_minhash_signatures(
    texts: DataFrame, shingle_words: int, num_hashes: int, with_sets: bool = False
) -> DataFrame:
    """Return each row's document key, `n_shingles`, 128-bit `set_hash`, `signature` and, if `with_sets`, hashed `shingles`.

    A signature holds one *token* per coordinate: a hash of the coordinate and its minimum value.
    """

    def compute_signatures(chunk: pa.RecordBatch) -> Columns:
        shingles, offsets = build_shingle_sets(chunk["text"], shingle_words)
        low, high = (
            range_sums(hashes, offsets[:-1], offsets[1:]).view(np.int64)
            for hashes in (shingles, mix64(shingles))
        )
        return {
            "doc_id": chunk["doc_id"],
            "text_hash": chunk["text_hash"],
            "n_shingles": np.diff(offsets),
            "set_hash": to_struct_array(low=low, high=high),
            "signature": _minhash_shingle_sets(shingles, offsets, num_hashes),
            "shingles": to_list_array(shingles, offsets),
        }

    schema = "doc_id long, text_hash long, n_shingles long, set_hash struct<low: long, high: long>, "
    schema += "signature array<long>"
    return map_chunks(
        texts,
        compute_signatures,
        schema + (", shingles array<long>" if with_sets else ""),
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, and the per-text offsets."""
    words = split_on_space(texts)
    lengths = np.diff(words.offsets)
    widths = np.minimum(lengths, shingle_words)
    counts = np.where(lengths > 0, lengths - widths + 1, 0)
    starts = concat_ranges(words.offsets[:-1], counts)
    shingles = hash_windows(words.hashes(), starts, starts + np.repeat(widths, counts))
    offsets = lengths_to_offsets(counts)

    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[offsets[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        lengths_to_offsets(is_first_occurrence)[offsets],
    )


def _minhash_shingle_sets(
    shingles: np.ndarray, offsets: np.ndarray, num_hashes: int
) -> pa.Array:
    """Compute MinHash signatures, using odd multipliers to permute the hashes. Empty sets get empty signatures."""
    is_non_empty = np.diff(offsets) > 0
    starts = offsets[:-1][is_non_empty]
    permuted = np.empty_like(shingles)
    multipliers = mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)) | np.uint64(1)
    min_hashes = np.stack(
        [
            np.minimum.reduceat(np.multiply(shingles, m, out=permuted), starts)
            for m in multipliers
        ],
        axis=1,
    )
    return to_list_array(
        mix64(min_hashes ^ multipliers).ravel(),
        lengths_to_offsets(is_non_empty * num_hashes),
    )
