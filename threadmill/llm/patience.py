"""Patience diff: align two sequences of lines, anchoring on lines that occur exactly once in each."""

from bisect import bisect_left
from collections import Counter
from collections.abc import Hashable, Sequence
from itertools import groupby, pairwise

Match = tuple[int, int]


def _longest_increasing_subsequence(matches: list[Match]) -> list[Match]:
    """Given matches sorted by left index, find the longest subsequence increasing in right index by patience sorting."""
    pile_tops: list[int] = []
    chains: list[tuple] = [()]
    for match in matches:
        pile = bisect_left(pile_tops, match[1])
        pile_tops[pile : pile + 1] = [match[1]]
        chains[pile + 1 : pile + 2] = [(match, chains[pile])]
    subsequence, chain = [], chains[-1]
    while chain:
        match, chain = chain
        subsequence.append(match)
    return subsequence[::-1]


def _find_anchors(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return in-order matches of lines unique on both sides, falling back to first occurrences of any common lines."""
    left_counts = Counter(left)
    right_counts = Counter(right)
    common = left_counts.keys() & right_counts.keys()
    candidates = {
        line for line in common if left_counts[line] == right_counts[line] == 1
    } or common
    left_first_index, right_first_index = (
        dict(zip(reversed(side), reversed(range(len(side))))) for side in (left, right)
    )
    return _longest_increasing_subsequence(
        sorted((left_first_index[line], right_first_index[line]) for line in candidates)
    )


def align_lines(left: Sequence[Hashable], right: Sequence[Hashable]) -> list[Match]:
    """Return the index pairs of matching lines, in ascending order on both sides."""
    matches = []
    gaps = [(0, len(left), 0, len(right))]
    while gaps:
        left_start, left_end, right_start, right_end = gaps.pop()
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_start] == right[right_start]
        ):
            matches.append((left_start, right_start))
            left_start, right_start = left_start + 1, right_start + 1
        while (
            left_start < left_end
            and right_start < right_end
            and left[left_end - 1] == right[right_end - 1]
        ):
            left_end, right_end = left_end - 1, right_end - 1
            matches.append((left_end, right_end))
        if (
            left_start == left_end
            or right_start == right_end
            or set(left[left_start:left_end]).isdisjoint(right[right_start:right_end])
        ):
            continue
        anchors = [
            (left_start + i, right_start + j)
            for i, j in _find_anchors(
                left[left_start:left_end], right[right_start:right_end]
            )
        ]
        matches += anchors
        gap_bounds = pairwise(
            [(left_start - 1, right_start - 1), *anchors, (left_end, right_end)]
        )
        gaps += [
            (before[0] + 1, after[0], before[1] + 1, after[1])
            for before, after in gap_bounds
        ]
    return sorted(matches)


def find_common_blocks(
    left: Sequence[Hashable], right: Sequence[Hashable]
) -> list[list[int]]:
    """Return the ``left`` indices of each run of aligned lines that is contiguous on both sides."""
    runs = groupby(
        enumerate(align_lines(left, right)),
        lambda entry: (entry[1][0] - entry[0], entry[1][1] - entry[0]),
    )
    return [[position for _, (position, _) in run] for _, run in runs]
