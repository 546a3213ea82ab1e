"""Build a bin-packing plan from a histogram of piece lengths.

The plan is a list of patterns, each shared by any number of sequences. Plan size and planning time
depend only on the sequence capacity, so a corpus of any size can be planned globally.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from math import comb
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """Piece counts by length (`pieces`) and the number of `sequences` that use this layout."""

    pieces: Counter[int]
    sequences: int

    @property
    def tokens(self) -> int:
        return sum(length * count for length, count in self.pieces.items())


class _PieceInventory:
    """Counts of the pieces still to be packed, with a subset-sum index over their lengths.

    `_ways[n][s]` is the number of ways to write s as a sum of n available lengths. It is indexed by
    sum, so one lookup tells whether a gap has an exact complement of one, two or three pieces.
    """

    def __init__(self, length_counts: Mapping[int, int], capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(length_counts)] = list(length_counts.values())
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length in np.flatnonzero(self.counts):
            for num_parts in (3, 2, 1):
                self._index(length, num_parts, 1)

    def _index(self, length: int, num_parts: int, sign: int) -> None:
        """Add or remove the sums that use `length`. Sums with fewer parts must not include it."""
        for repeats in range(1, min(num_parts, self.capacity // length) + 1):
            remainder_ways = self._ways[
                num_parts - repeats, : self.capacity + 1 - repeats * length
            ]
            self._ways[num_parts, repeats * length :] += (
                sign * comb(num_parts, repeats) * remainder_ways
            )

    def take(self, pieces: Counter[int], repeats: int) -> None:
        for length, count in pieces.items():
            self.counts[length] -= count * repeats
            if not self.counts[length]:
                for num_parts in (1, 2, 3):
                    self._index(length, num_parts, -1)

    def times_available(self, pieces: Counter[int]) -> int:
        return min(
            int(self.counts[length]) // count for length, count in pieces.items()
        )

    def _sums(
        self, total: int, num_parts: int, min_length: int = 1
    ) -> Iterator[tuple[int, ...]]:
        """Yield length tuples that sum to `total`, most balanced first to conserve short pieces."""
        if num_parts == 0:
            yield ()
        elif self._ways[num_parts, total]:
            candidates = np.arange(total // num_parts, min_length - 1, -1)
            is_feasible = (self.counts[candidates] > 0) & (
                self._ways[num_parts - 1, total - candidates] > 0
            )
            for first in candidates[is_feasible].tolist():
                yield from (
                    (first, *rest)
                    for rest in self._sums(total - first, num_parts - 1, first)
                )

    def exact_filling(self, length: int) -> Counter[int] | None:
        """Return available pieces, including one of `length`, that exactly fill a sequence, or None.

        Greedily adds the longest pieces that fit until at most three more can fill the gap.
        """
        selected = Counter({length: 1})
        gap = self.capacity - length
        while gap:
            for num_parts in (1, 2, 3):
                for complement in self._sums(gap, num_parts):
                    if self.times_available(
                        combination := selected + Counter(complement)
                    ):
                        return combination
            candidates = np.flatnonzero(self.counts[: gap + 1])[::-1].tolist()
            longest = next(
                (size for size in candidates if self.counts[size] > selected[size]),
                None,
            )
            if longest is None:
                return None
            num_added = max(
                min(int(self.counts[longest]) - selected[longest], gap // longest - 3),
                1,
            )
            selected[longest] += num_added
            gap -= num_added * longest
        return selected


def plan_packing(
    length_counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return patterns that pack `length_counts[length]` pieces of each length from 1 to `capacity`.

    Lengths are processed in descending order. A new sequence is filled exactly if the remaining
    pieces allow it, and that combination is repeated as often as possible. Otherwise the sequence
    stays open, and shorter pieces go to the best-fit open sequence before starting new ones.
    """
    inventory = _PieceInventory(length_counts, capacity)
    patterns_by_gap: list[list[PackingPattern]] = [[] for _ in range(capacity + 1)]

    def add_pattern(pattern: PackingPattern) -> None:
        if pattern.sequences:
            patterns_by_gap[capacity - pattern.tokens].append(pattern)

    for length in sorted(length_counts, reverse=True):
        while remaining := int(inventory.counts[length]):
            gap = next(
                (gap for gap in range(length, capacity) if patterns_by_gap[gap]),
                capacity,
            )
            target = (
                patterns_by_gap[gap].pop()
                if gap < capacity
                else PackingPattern(Counter(), remaining)
            )
            new_pieces = None if target.pieces else inventory.exact_filling(length)
            new_pieces = new_pieces or Counter({length: min(gap // length, remaining)})
            repeats = min(target.sequences, inventory.times_available(new_pieces))
            inventory.take(new_pieces, repeats)
            add_pattern(PackingPattern(target.pieces + new_pieces, repeats))
            if target.pieces:
                add_pattern(PackingPattern(target.pieces, target.sequences - repeats))
    return [pattern for patterns in patterns_by_gap for pattern in patterns]
