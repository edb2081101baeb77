"""Encode texts into their n-best segmentations with a SentencePiece vocabulary, and decode them.

Each text is split into *segments* (roughly words) at boundaries that no piece can span. The forward
pass runs once per distinct segment in a chunk. A text's n-best paths can differ from its best path
only in the n - 1 segments with the smallest margins, so the backward search is limited to those
segments and its cost is independent of text length. No shuffle is required.
"""

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    lit,
    make_valid_utf8,
    reverse,
    size,
)

from pacelake.llm.chunks import map_values
from pacelake.llm.corpus import doc_id
from pacelake.llm.piece_lattice import UNKNOWN_PIECE, BestPaths, Lattice
from pacelake.llm.ragged import (
    to_list_array,
    to_struct_array,
    lengths_to_offsets,
    range_sums,
    concat_ranges,
)
from pacelake.llm.words import (
    to_code_points,
    from_utf8_bytes,
    wrap_texts,
    to_utf8_bytes,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# Scores are fixed-point, with SCORE_UNIT units per nat. Unknown characters score
# _UNKNOWN_PENALTY nats below the lowest-scoring piece.
SCORE_UNIT = 2**12
_UNKNOWN_PENALTY = 10

_EDIT_TYPE = pa.struct(
    {"start": pa.int32(), "end": pa.int32(), "ids": pa.list_(pa.int32())}
)
_ALTERNATIVES_TYPE = pa.list_(
    pa.struct({"score": pa.float64(), "edits": pa.list_(_EDIT_TYPE)})
)
_ENCODING_SCHEMA = (
    "struct<ids: array<int>, score: double, "
    "alternatives: array<struct<score: double, edits: array<struct<start: int, end: int, ids: array<int>>>>>, "
    "round_trip: boolean>"
)


@dataclass(frozen=True)
class Vocabulary:
    """Surface bytes and scores indexed by piece id, plus id lookups for text pieces and the 256 byte pieces."""

    surfaces: tuple[bytes, ...]
    scores: tuple[int, ...]
    ids: dict[str, int]
    byte_ids: tuple[int, ...]

    @property
    def unknown_score(self) -> int:
        """The score of a character encoded with byte fallback."""
        return min(self.scores) - _UNKNOWN_PENALTY * SCORE_UNIT


def load_vocabulary(model_path: str | None = None) -> Vocabulary:
    """Load a SentencePiece model with byte fallback, defaulting to DEFAULT_MODEL in `TOKENIZER_DIR`.

    Unigram model scores are log probabilities. BPE models provide only a merge order, which follows
    descending frequency, so their scores are estimated with Zipf's law: rank r gets weight 1/r.
    """
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    byte_ids = tuple(model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256))
    if not all(map(model.is_byte, byte_ids)):
        raise ValueError(
            f"{model_path} has no byte fallback, so some texts could not be decoded again."
        )
    special_checks = (
        model.is_byte,
        model.is_control,
        model.is_unknown,
        model.is_unused,
    )
    normal_ids = [
        id_
        for id_ in range(len(model))
        if not any(check(id_) for check in special_checks)
    ]
    ids = {model.id_to_piece(id_).replace("▁", " "): id_ for id_ in normal_ids}

    log_probs = {id_: model.get_score(id_) for id_ in normal_ids}
    if all(score.is_integer() for score in log_probs.values()):
        total_weight = sum(1 / rank for rank in range(1, len(normal_ids) + 1))
        log_probs = {
            id_: -math.log(rank * total_weight)
            for rank, id_ in enumerate(normal_ids, 1)
        }
    surfaces = {id_: text.encode() for text, id_ in ids.items()} | {
        id_: bytes([b]) for b, id_ in enumerate(byte_ids)
    }
    return Vocabulary(
        surfaces=tuple(surfaces.get(id_, b"") for id_ in range(len(model))),
        scores=tuple(
            round(log_probs.get(id_, 0) * SCORE_UNIT) for id_ in range(len(model))
        ),
        ids=ids,
        byte_ids=byte_ids,
    )


def encode_text(text: Column, vocabulary: Vocabulary, n_best: int = 4) -> Column:
    """Encode a text column as a struct of `ids`, `score`, `alternatives` and `round_trip`.

    `ids` is the best segmentation and `score` is its log probability. `alternatives` holds up to
    `n_best - 1` next-best segmentations, each with a `score` and `edits`. An edit replaces the
    `start:end` slice of the best segmentation with its own `ids`; use `expand_alternative` to apply
    the edits. `round_trip` is true if decoding the ids reproduces the text.

    A leading space is added, but the text is not normalized. Null or empty text produces no pieces.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1.")
    valid_text = make_valid_utf8(coalesce(text.cast("string"), lit("")))
    return map_values(valid_text, _Encoder(vocabulary, n_best), _ENCODING_SCHEMA)


def encode(docs: DataFrame, vocabulary: Vocabulary, n_best: int = 4) -> DataFrame:
    """Return `doc_id`, `n_pieces` and the `encode_text` fields for every row, even if its id is null or duplicated.

    Tie-breaking between segmentations depends only on the text. Empty input produces empty output.
    Texts are never truncated, and other columns are ignored.
    """
    encoded = docs.select(
        doc_id(), encode_text(col("text"), vocabulary, n_best).alias("encoding")
    )
    return encoded.select(
        "doc_id", size("encoding.ids").cast("long").alias("n_pieces"), "encoding.*"
    )


def expand_alternative(ids: Column, alternative: Column) -> Column:
    """Apply an alternative's edits to the best segmentation's ids. Returns null if the alternative is null."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        prefix = F.slice(acc, 1, edit["start"])
        suffix = F.slice(acc, edit["end"] + 1, size(acc))
        return concat(prefix, edit["ids"], suffix)

    return aggregate(reverse(alternative["edits"]), ids, apply_edit)


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Decode an array of ids to text. A null array decodes to an empty string.

    Control pieces, null elements and out-of-range ids are skipped. Invalid UTF-8 sequences decode
    to the Unicode replacement character.
    """
    surfaces = pa.array(vocabulary.surfaces, pa.binary())
    valid_ids = F.filter(
        coalesce(ids, array()), lambda id_: id_.between(0, len(surfaces) - 1)
    ).cast("array<int>")
    return make_valid_utf8(
        map_values(
            valid_ids, lambda id_lists: _decode(id_lists, surfaces), "binary"
        ).cast("string")
    )


def _decode(ids: pa.Array, surfaces: pa.Array) -> pa.Array:
    pieces = to_list_array(
        surfaces.take(ids.flatten()), lengths_to_offsets(ids.value_lengths().to_numpy())
    )
    joined = pc.binary_join(pieces, b"")
    return pc.if_else(
        pc.starts_with(joined, " "), pc.binary_replace_slice(joined, 0, 1, ""), joined
    )


class _Segment(NamedTuple):
    """A segment with its per-node forward `scores`, best-path `ids` and their `start` offset in the text's ids."""

    text: str
    scores: np.ndarray
    ids: list[int]
    start: int


class _Encoder:
    """Encodes a chunk of texts."""

    def __init__(self, vocabulary: Vocabulary, n_best: int):
        self._n_best = n_best
        self._byte_ids = vocabulary.byte_ids
        self._lattice = Lattice(
            vocabulary.ids, vocabulary.scores, vocabulary.unknown_score
        )
        self._surfaces = pa.array(vocabulary.surfaces, pa.binary())
        # Boundary lookup for adjacent bytes: true if they belong to different characters and no piece spans them.
        self._parted = np.ones((256, 256), bool)
        self._parted[:, 0x80:0xC0] = False
        for piece in map(str.encode, vocabulary.ids):
            self._parted[list(piece[:-1]), list(piece[1:])] = False

    def __call__(self, texts: pa.Array) -> pa.Array:
        segments, segment_indices, text_offsets = self._segments(texts)
        code_points, offsets = to_code_points(segments)
        paths = self._lattice.forward(code_points, offsets)
        segment_ids = self._best_ids(paths, code_points, offsets)
        ordered_ids = segment_ids.take(segment_indices)
        id_offsets = ordered_ids.offsets.to_numpy()
        ids = to_list_array(ordered_ids.values, id_offsets[text_offsets])
        scores = range_sums(
            paths.scores[offsets[1:] - 1][segment_indices],
            text_offsets[:-1],
            text_offsets[1:],
        )

        alternatives = []
        margins = paths.margins[segment_indices]
        for score, start, end in zip(
            scores.tolist(), text_offsets.tolist(), text_offsets[1:].tolist()
        ):
            positions = sorted(
                (
                    start + _smallest_k_indices(margins[start:end], self._n_best - 1)
                ).tolist()
            )
            candidates = [
                _Segment(
                    text=segments[i].as_py(),
                    scores=paths.scores[offsets[i] : offsets[i + 1]],
                    ids=segment_ids[i].values.to_numpy().tolist(),
                    start=id_start,
                )
                for i, id_start in zip(
                    segment_indices[positions].tolist(),
                    (id_offsets[positions] - id_offsets[start]).tolist(),
                )
            ]
            next_best = islice(self._runners_up(candidates), self._n_best - 1)
            alternatives.append(
                [((score - loss) / SCORE_UNIT, edits) for loss, edits in next_best]
            )
        return to_struct_array(
            ids=ids,
            score=scores / SCORE_UNIT,
            alternatives=pa.array(alternatives, _ALTERNATIVES_TYPE),
            round_trip=pc.equal(_decode(ids, self._surfaces), texts.cast(pa.binary())),
        )

    def _segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Split texts into dictionary-encoded segments: distinct values, indices and per-text offsets into the indices."""
        data, text_starts = to_utf8_bytes(
            pc.if_else(pc.equal(texts, ""), texts, wrap_texts(texts, " ", ""))
        )
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._parted.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = from_utf8_bytes(data, boundaries).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_starts),
        )

    def _best_ids(
        self, paths: BestPaths, code_points: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        """Return the ids on each segment's best path, using byte fallback for unknown characters."""
        pieces = paths.pieces[paths.chosen].astype(np.int32)
        last_code_points = code_points[paths.chosen]
        unknown_idx = np.flatnonzero(pieces == UNKNOWN_PIECE)
        id_counts = np.ones(len(pieces), np.int64)
        id_counts[unknown_idx] = 1 + np.searchsorted(
            [0x80, 0x800, 0x10000], last_code_points[unknown_idx], side="right"
        )
        fallback_bytes = np.frombuffer(
            last_code_points[unknown_idx].tobytes().decode("utf-32-le").encode(),
            np.uint8,
        )
        ids = np.repeat(pieces, id_counts)
        id_offsets = lengths_to_offsets(id_counts)
        ids[concat_ranges(id_offsets[unknown_idx], id_counts[unknown_idx])] = np.array(
            self._byte_ids
        )[fallback_bytes]
        return to_list_array(ids, id_offsets[lengths_to_offsets(paths.chosen)[offsets]])

    def _runners_up(
        self, segments: list[_Segment]
    ) -> Iterator[tuple[int, list[tuple]]]:
        """Yield the score loss and edits of each alternative path through the given segments, best first."""
        texts = [segment.text for segment in segments]
        scores = [segment.scores for segment in segments]
        for loss, path in self._lattice.backward(texts, scores, self._n_best):
            ids = [[] for _ in segments]
            for segment_idx, character, piece in path:
                ids[segment_idx] += (
                    [self._byte_ids[byte] for byte in character.encode()]
                    if piece == UNKNOWN_PIECE
                    else [piece]
                )
            if changed := [
                (segment, new_ids)
                for segment, new_ids in zip(segments, ids)
                if new_ids != segment.ids
            ]:
                yield loss, [
                    (segment.start, segment.start + len(segment.ids), new_ids)
                    for segment, new_ids in changed
                ]


def _smallest_k_indices(values: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` smallest values, breaking ties by lowest index."""
    if len(values) <= k:
        return np.arange(len(values))
    candidates = np.flatnonzero(values <= np.partition(values, k)[k])
    return candidates[np.argsort(values[candidates], kind="stable")[:k]]
