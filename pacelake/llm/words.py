"""Tokenize a chunk of texts into words without allocating a Python object per word."""

import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pacelake.llm.ragged import (
    GOLDEN_RATIO_64,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)


class Words(NamedTuple):
    """Word spans over a UTF-8 buffer, where word `i` is `data[starts[i]:ends[i]]`.

    Text `t` starts at byte offset `text_starts[t]` and contains words `offsets[t]:offsets[t + 1]`.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word from all of its bytes, in 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        blocks = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        masks = np.array([2 ** (8 * size) - 1 for size in range(9)], np.uint64)
        lengths = self.ends - self.starts

        def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            return mix64(
                (blocks[positions] & masks[np.minimum(remaining, 8)])
                + remaining.astype(np.uint64) * np.uint64(GOLDEN_RATIO_64)
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        tail_counts = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, tail_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(tail_counts), tail_counts)
        tail_hashes = hash_blocks(
            self.starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
        )
        hashes[long_words] = mix64(
            hashes[long_words]
            + np.add.reduceat(tail_hashes, lengths_to_offsets(tail_counts)[:-1])
        )
        return hashes

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index into them."""
        bounds = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        encoded = (
            from_utf8_bytes(self.data, bounds)
            .take(np.arange(0, len(bounds) - 1, 2))
            .dictionary_encode()
        )
        return encoded.dictionary, encoded.indices.to_numpy()

    def code_points(
        self, text_indices: np.ndarray, byte_offsets: np.ndarray
    ) -> np.ndarray:
        """Convert byte offsets in `data` to code point offsets relative to the start of their texts."""
        continuation_idx = np.flatnonzero(self.data & 0xC0 == 0x80)
        starts = self.text_starts[text_indices]
        return (
            byte_offsets
            - starts
            - (
                np.searchsorted(continuation_idx, byte_offsets)
                - np.searchsorted(continuation_idx, starts)
            )
        )


def split_on_space(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    data, text_starts = to_utf8_bytes(wrap_texts(pc.ascii_lower(texts), "", " "))
    return _runs(data, text_starts, (data != 0x20) & ((data < 0x09) | (data > 0x0D)))


def split_terms(texts: pa.Array, categories: str = "LMN") -> Words:
    """Extract lowercased runs of characters in the given Unicode categories (default: letters, marks, numbers)."""
    data, text_starts = to_utf8_bytes(wrap_texts(pc.utf8_lower(texts), "", " "))
    non_ascii_idx = np.flatnonzero(data >= 0x80)
    code_points = decoded(data[non_ascii_idx])
    is_word_char = np.zeros(int(code_points.max(initial=0xFF)) + 1, bool)
    is_word_char[:0x80] = is_word_char[code_points] = True
    alphabet = np.flatnonzero(is_word_char)
    is_word_char[alphabet] = [
        unicodedata.category(chr(code_point))[0] in categories
        for code_point in alphabet.tolist()
    ]

    is_word_byte = is_word_char.take(data)
    is_word_byte[non_ascii_idx] = is_word_char[code_points][
        np.cumsum(data[non_ascii_idx] >= 0xC0) - 1
    ]
    return _runs(data, text_starts, is_word_byte)


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    """Add a prefix and a suffix to each text."""
    prefix, suffix, separator = (
        pa.scalar(part, texts.type) for part in (prefix, suffix, "")
    )
    return pc.binary_join_element_wise(prefix, texts, suffix, separator)


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes and offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of a string array, which must not contain nulls."""
    return decoded(to_utf8_bytes(texts)[0]), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def decoded(data: np.ndarray) -> np.ndarray:
    """Decode UTF-8 bytes to code points."""
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def from_utf8_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 bytes and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def _runs(data: np.ndarray, text_starts: np.ndarray, is_word_byte: np.ndarray) -> Words:
    boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
    starts = boundaries[0::2].copy()
    ends = boundaries[1::2].copy()
    return Words(data, text_starts, starts, ends, np.searchsorted(starts, text_starts))
