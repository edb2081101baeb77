"""Patience diff: align two sequences on lines that are unique in both, then align the gaps between them."""

from bisect import bisect_left
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


def find_common_blocks(
    earlier: Sequence[Hashable], later: Sequence[Hashable]
) -> list[range]:
    """Return the index ranges in `later` that align with `earlier`, followed by moved or repeated blocks.

    The alignment preserves order, so unaligned lines are looked up in `earlier` and the match is extended from there.
    """
    aligned_pairs = [(j, i) for i, j in align_lines(earlier, later)]
    aligned = dict(aligned_pairs)
    positions = _index_line_positions(earlier, 0, len(earlier))
    moved = {}
    for j, line in enumerate(later):
        if j not in aligned and line in positions:
            next_pos = moved.get(j - 1, len(earlier)) + 1
            moved[j] = (
                next_pos
                if next_pos < len(earlier) and earlier[next_pos] == line
                else positions[line][0]
            )
    return _runs(aligned_pairs) + _runs(moved.items())


def align_lines(a: Sequence[Hashable], b: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching lines, increasing in both sequences."""
    matches, gaps = [], [((0, 0), (len(a), len(b)))]
    while gaps:
        (i, j), (a_end, b_end) = gaps.pop()
        while i < a_end and j < b_end and a[i] == b[j]:
            matches.append((i, j))
            i, j = i + 1, j + 1
        while i < a_end and j < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            matches.append((a_end, b_end))
        if (
            i < a_end
            and j < b_end
            and (
                anchors := _find_anchors(
                    _index_line_positions(a, i, a_end),
                    _index_line_positions(b, j, b_end),
                )
            )
        ):
            matches += anchors
            bounds = pairwise([(i - 1, j - 1), *anchors, (a_end, b_end)])
            gaps += [
                ((before[0] + 1, before[1] + 1), after) for before, after in bounds
            ]
    return sorted(matches)


def _runs(matches: Iterable[Match]) -> list[range]:
    """Group matches into runs where both indices are consecutive, and return each run's range of first indices."""
    blocks = []
    for _, run in groupby(
        enumerate(matches), lambda item: [pos - item[0] for pos in item[1]]
    ):
        positions = [j for _, (j, _) in run]
        blocks.append(range(positions[0], positions[-1] + 1))
    return blocks


def _index_line_positions(
    lines: Sequence[Hashable], start: int, end: int
) -> dict[Hashable, list[int]]:
    positions = defaultdict(list)
    for i in range(start, end):
        positions[lines[i]].append(i)
    return positions


def _find_anchors(
    a_positions: dict[Hashable, list[int]], b_positions: dict[Hashable, list[int]]
) -> list[Match]:
    """Return a longest common subsequence of the unique lines. If none is unique, pair repeated lines in order."""
    common = [
        (positions, b_positions[line])
        for line, positions in a_positions.items()
        if line in b_positions
    ]
    unique = [(left, right) for left, right in common if len(left) == len(right) == 1]
    return _longest_increasing_subsequence(
        sorted(match for left, right in unique or common for match in zip(left, right))
    )


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Return a longest subsequence with increasing second indices, using patience sorting."""
    pile_tops, predecessors = [], {}
    for match in matches:
        pile = bisect_left(pile_tops, match[1], key=lambda top: top[1])
        predecessors[match] = pile_tops[pile - 1] if pile else None
        pile_tops[pile : pile + 1] = [match]
    subsequence = pile_tops[-1:]
    while subsequence and predecessors[subsequence[-1]]:
        subsequence.append(predecessors[subsequence[-1]])
    return subsequence[::-1]
