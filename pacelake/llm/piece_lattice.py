"""N-best search over the lattice of all segmentations of a text into vocabulary pieces.

Node `i` is the position after `i` characters, and each matching piece is an edge. A forward Viterbi
pass computes the best path score from the start to each node. A backward A* search uses these scores
as an exact heuristic, so it yields complete paths in score order without wasted expansions (Nagata,
"A Stochastic Japanese Morphological Analyzer Using a Forward-DP Backward-A* N-Best Search", 1994).

Scores are integers, so ties are exact and don't depend on the order of additions.
"""

from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from pacelake.llm.ragged import lengths_to_offsets

# Piece id for an edge over an out-of-vocabulary character.
UNKNOWN_PIECE = 2**20 - 1

NO_PATH = -(2**62)

_PIECE_BITS = 20
_CODE_BITS = 21

# Each vectorised step has a fixed overhead, so the few strings longer than this are processed individually.
_MAX_VECTORISED_LENGTH = 256


class Edge(NamedTuple):
    """A piece on a path, with the index of its `string` and its first `character`."""

    string: int
    character: str
    piece: int


class BestPaths(NamedTuple):
    """Forward pass results for a batch of strings: best `scores` and last `pieces` at the node after each character.

    `chosen` marks the nodes on each string's best path. `margins` holds each string's score gap
    between its best and second-best paths, which is very large if there is only one path.
    """

    scores: np.ndarray
    pieces: np.ndarray
    chosen: np.ndarray
    margins: np.ndarray


class Lattice:
    """Segmentation lattice for a vocabulary, built from a piece-to-id mapping and an integer score per id."""

    def __init__(
        self, ids: Mapping[str, int], scores: Sequence[int], unknown_score: int
    ):
        self._unknown_score = unknown_score
        # Map every piece suffix to its (id, score) if it is itself a piece, otherwise to None.
        self._endings = {piece[i:]: None for piece in ids for i in range(len(piece))}
        self._endings.update({piece: (id_, scores[id_]) for piece, id_ in ids.items()})

        # Build a trie whose states are piece prefixes; the root is state -1.
        prefixes = sorted(
            {piece[:end] for piece in ids for end in range(1, len(piece) + 1)}
        )
        state_by_prefix = {"": -1} | {prefix: i for i, prefix in enumerate(prefixes)}
        self._steps = pd.Index(
            [
                state_by_prefix[prefix[:-1]] << _CODE_BITS | ord(prefix[-1])
                for prefix in prefixes
            ],
            dtype="int64",
        )
        edges = {
            piece: _pack_score_and_piece(scores[id_], id_) for piece, id_ in ids.items()
        }
        self._edges = np.array([edges.get(prefix, NO_PATH) for prefix in prefixes])
        self._widths = np.ones(len(scores) + 1, np.int64)
        self._widths[list(ids.values())] = list(map(len, ids))

    def forward(self, code_points: np.ndarray, offsets: np.ndarray) -> BestPaths:
        """Run the Viterbi forward pass over a batch of non-empty strings."""
        is_long = np.diff(offsets) > _MAX_VECTORISED_LENGTH
        best, second_best = self._arrivals_in_step(
            code_points, offsets[:-1][~is_long], np.diff(offsets)[~is_long]
        )
        for start, end in zip(offsets[:-1][is_long], offsets[1:][is_long]):
            best[start:end], second_best[start:end] = self._arrivals(
                code_points[start:end].tobytes().decode("utf-32-le")
            )

        pieces = best & UNKNOWN_PIECE
        scores = best >> _PIECE_BITS
        on_best_path = np.zeros(len(code_points), bool)
        nodes = offsets[1:] - 1
        string_starts = offsets[:-1]
        while len(nodes):
            on_best_path[nodes] = True
            nodes = nodes - self._widths.take(pieces[nodes], mode="clip")
            nodes, string_starts = (
                nodes[nodes >= string_starts],
                string_starts[nodes >= string_starts],
            )
        # The second-best path merges into the best path at some node via that node's second-best edge.
        losses = scores[on_best_path] - (second_best[on_best_path] >> _PIECE_BITS)
        return BestPaths(
            scores,
            pieces,
            on_best_path,
            np.minimum.reduceat(losses, lengths_to_offsets(on_best_path)[offsets[:-1]]),
        )

    def backward(
        self, strings: Sequence[str], scores: Sequence[np.ndarray], n_paths: int
    ) -> Iterator[tuple[int, list[Edge]]]:
        """Yield the top `n_paths` through the concatenated strings, best first, with their loss relative to the best.

        `scores` come from the forward pass. Pieces never cross string boundaries.
        """
        text = "".join(strings)
        forward_scores = array("q", [0])
        string_starts = []
        for string_scores in scores:
            string_starts.append(len(forward_scores) - 1)
            forward_scores.frombytes((string_scores + forward_scores[-1]).tobytes())

        # Break ties in favour of the node nearest the start, so they don't multiply the work.
        queue, push_count = [(0, len(text), 0, None)], 0
        while queue:
            loss, end, _, tail = queue.pop(0)
            if end == 0:
                n_paths -= 1
                yield loss, _linked_list_to_path(tail)
            else:
                string_index = bisect_left(string_starts, end) - 1
                for start, piece, score in self._edges_into(
                    text, end, string_starts[string_index]
                ):
                    push_count += 1
                    edge_loss = forward_scores[end] - score - forward_scores[start]
                    insort(
                        queue,
                        (
                            loss + edge_loss,
                            start,
                            push_count,
                            (string_index, text[start], piece, tail),
                        ),
                    )
            # The heuristic is exact, so each entry yields a path with exactly that loss and the rest can be pruned.
            del queue[n_paths:]

    def _edges_into(
        self, text: str, end: int, min_start: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (start, piece, score) for each edge into node `end` that starts at or after `min_start`."""
        for start in range(end - 1, min_start - 1, -1):
            entry = self._endings.get(text[start:end], False)
            if entry or start == end - 1:
                yield start, *(entry or (UNKNOWN_PIECE, self._unknown_score))
            if entry is False:
                return

    def _arrivals(self, text: str) -> tuple[Sequence[int], Sequence[int]]:
        """Return the packed path score and piece for the two best incoming edges of each node after the first."""
        best, second_best = array("q", [0]), array("q")
        for end in range(1, len(text) + 1):
            edges = self._edges_into(text, end, 0)
            candidates = [
                (best[start] & ~UNKNOWN_PIECE) + _pack_score_and_piece(score, piece)
                for start, piece, score in edges
            ]
            *_, node_second_best, node_best = sorted([NO_PATH, *candidates])
            best.append(node_best)
            second_best.append(node_second_best)
        return best[1:], second_best

    def _arrivals_in_step(
        self, code_points: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Compute `_arrivals` for a batch of strings, advancing one character per vectorised step."""
        longest_first = np.argsort(-lengths, kind="stable")
        sorted_starts = starts[longest_first]
        active_counts = np.searchsorted(
            -lengths[longest_first], -np.arange(lengths.max(initial=0))
        )
        top_two = np.empty((2, len(code_points)), np.int64)

        # Each partial match traverses the trie from an earlier node of its string and stores that node's score.
        string_indices, states, base_scores = np.empty((3, 0), np.int64)
        best = np.zeros(len(lengths), np.int64)
        for step, n_active in enumerate(active_counts.tolist()):
            nodes = sorted_starts[:n_active] + step
            active_matches = np.flatnonzero((string_indices < n_active) & (states >= 0))
            string_indices = np.concatenate(
                [np.arange(n_active), string_indices[active_matches]]
            )
            base_scores = np.concatenate(
                [best[:n_active] & ~UNKNOWN_PIECE, base_scores[active_matches]]
            )
            states = np.concatenate([np.full(n_active, -1), states[active_matches]])
            states = self._steps.get_indexer(
                states << _CODE_BITS | code_points[nodes][string_indices]
            )

            edges = np.where(states >= 0, self._edges[states], NO_PATH)
            edges[:n_active][edges[:n_active] == NO_PATH] = _pack_score_and_piece(
                self._unknown_score, UNKNOWN_PIECE
            )
            incoming = np.flatnonzero(edges != NO_PATH)
            targets = string_indices[incoming]
            candidates = base_scores[incoming] + edges[incoming]
            best, second_best = np.full((2, n_active), NO_PATH)
            np.maximum.at(best, targets, candidates)
            np.maximum.at(
                second_best,
                targets,
                np.where(candidates == best[targets], NO_PATH, candidates),
            )
            top_two[:, nodes] = best, second_best
        return top_two


def _linked_list_to_path(tail: tuple | None) -> list[Edge]:
    path = []
    while tail:
        *edge, tail = tail
        path.append(Edge(*edge))
    return path


def _pack_score_and_piece(score: int, piece: int) -> int:
    """Pack the score into the high bits and the piece id into the low bits, so a maximum also identifies its piece."""
    return score << _PIECE_BITS | piece
