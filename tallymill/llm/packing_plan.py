"""Bin packing of piece lengths into sequences: exact complements first, then best fit for the remainder.

Pieces of equal length are interchangeable, so planning uses a length histogram of the whole corpus. Its size
depends only on the sequence capacity, regardless of the number of pieces.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Filling a long piece's gap with several short pieces can leave unpaired a medium piece that nearly filled it.
# The best slack to allow, as a fraction of capacity, depends on the corpus, so each of these values is tried.
_SLACK_FRACTIONS = (0, 1 / 512, 1 / 128, 1 / 32)


class PackingPattern(NamedTuple):
    """A combination of piece ``lengths`` that share a sequence, repeated ``sequences`` times."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover ``counts``, the number of pieces of each length from 1 to ``capacity``."""
    plans = (
        _plan_with_slack(counts, capacity, int(fraction * capacity))
        for fraction in _SLACK_FRACTIONS
    )
    return min(
        plans, key=lambda patterns: sum(pattern.sequences for pattern in patterns)
    )


def _plan_with_slack(
    counts: Mapping[int, int], capacity: int, max_slack: int
) -> list[PackingPattern]:
    index = _SumIndex(counts, capacity)
    lengths_desc = sorted(counts, reverse=True)
    patterns = []
    # Pairing two pieces that exactly fill a sequence is always optimal, so match those first.
    for length in lengths_desc:
        while lengths := index.exact_fill(length, complement_pieces=1):
            patterns.append(index.consume(lengths))
    for length in lengths_desc:
        while index.stock[length]:
            exact_fit = index.exact_fill(length, complement_pieces=3)
            best_pair = index.tightest_partner(length)
            lengths = (
                best_pair
                if best_pair and capacity - sum(best_pair) <= max_slack
                else exact_fit or best_pair
            )
            if not lengths:
                break
            patterns.append(index.consume(lengths))
    return _pack_best_fit(
        {length: int(index.stock[length]) for length in lengths_desc},
        patterns,
        capacity,
    )


class _SumIndex:
    """Index of available piece lengths, keyed by the sum of one, two or three lengths.

    A pair is stored under its sum as its longer length. A triple is stored likewise, with its other two lengths
    looked up as a pair.
    """

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self.stock = np.zeros(capacity + 1, np.int64)
        self.stock[list(counts)] = list(counts.values())
        lengths = np.flatnonzero(self.stock)[::-1]
        self._pairs: dict[int, np.ndarray] = {}
        self._triples: dict[int, np.ndarray] = {}
        is_pair_sum = np.zeros(capacity + 1, bool)
        for total in range(2, capacity):
            shorter = lengths[lengths < total]
            self._pairs[total] = shorter[
                (2 * shorter >= total) & (self.stock[total - shorter] > 0)
            ]
            self._triples[total] = shorter[
                (3 * shorter >= total) & is_pair_sum[total - shorter]
            ]
            is_pair_sum[total] = len(self._pairs[total]) > 0

    def exact_fill(self, length: int, complement_pieces: int) -> tuple[int, ...] | None:
        """Find available lengths that exactly fill a sequence: ``length`` plus up to ``complement_pieces`` more.

        If ``length`` is too short for any complement to fill the gap, it is repeated as many times as needed.
        """
        min_copies = (
            max(-(-self._capacity // length) - 3, 1) if complement_pieces > 1 else 1
        )
        if self.stock[length] < min_copies:
            return None
        self.stock[length] -= min_copies
        complement = self._complement(
            self._capacity - min_copies * length, complement_pieces
        )
        self.stock[length] += min_copies
        return None if complement is None else (length,) * min_copies + complement

    def tightest_partner(self, length: int) -> tuple[int, int] | None:
        """Pair a ``length`` of more than half the capacity with the longest available length that still fits."""
        candidates = np.flatnonzero(self.stock[: self._capacity - length + 1])
        return (
            (length, int(candidates[-1]))
            if 2 * length > self._capacity and len(candidates)
            else None
        )

    def consume(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Remove as many copies of the combination as are available and return the resulting pattern."""
        required = Counter(lengths)
        num_sequences = min(
            int(self.stock[length]) // count for length, count in required.items()
        )
        self.stock[list(required)] -= [
            num_sequences * count for count in required.values()
        ]
        return PackingPattern(lengths, num_sequences)

    def _complement(self, gap: int, max_pieces: int) -> tuple[int, ...] | None:
        if not gap:
            return ()
        if self.stock[gap]:
            return (gap,)
        return (self._pair(gap) or self._triple(gap)) if max_pieces > 1 else None

    def _pair(self, gap: int) -> tuple[int, int] | None:
        """Return the most abundant pair summing to ``gap``, saving rare lengths for gaps with no alternative."""
        longer = self._pairs.get(gap)
        if longer is None or not len(longer):
            return None
        available = np.minimum(self.stock[longer], self.stock[gap - longer]) // (
            1 + (2 * longer == gap)
        )
        best = int(longer[available.argmax()])
        return (best, gap - best) if available.any() else None

    def _triple(self, gap: int) -> tuple[int, int, int] | None:
        longest = self._triples.get(gap, np.zeros(0, int))
        for first in longest[self.stock[longest] > 0][::-1].tolist():
            self.stock[first] -= 1
            pair = self._pair(gap - first)
            self.stock[first] += 1
            if pair:
                return (first, *pair)
        return None


def _pack_best_fit(
    counts_by_length_desc: Mapping[int, int],
    patterns: list[PackingPattern],
    capacity: int,
) -> list[PackingPattern]:
    """Pack into existing ``patterns`` and new sequences by best-fit decreasing, batching identical placements."""
    by_gap = sorted((capacity - sum(pattern.lengths), pattern) for pattern in patterns)
    for length, count in counts_by_length_desc.items():
        while count:
            best_idx = bisect_left(by_gap, (length,))
            gap, best_fit = (
                by_gap.pop(best_idx)
                if best_idx < len(by_gap)
                else (capacity, PackingPattern((), count))
            )
            pieces_per_sequence = min(gap // length, count)
            num_sequences = min(best_fit.sequences, count // pieces_per_sequence)
            insort(
                by_gap,
                (
                    gap - pieces_per_sequence * length,
                    PackingPattern(
                        best_fit.lengths + (length,) * pieces_per_sequence,
                        num_sequences,
                    ),
                ),
            )
            if best_fit.lengths and num_sequences < best_fit.sequences:
                insort(
                    by_gap,
                    (
                        gap,
                        PackingPattern(
                            best_fit.lengths, best_fit.sequences - num_sequences
                        ),
                    ),
                )
            count -= pieces_per_sequence * num_sequences
    return [pattern for _, pattern in by_gap]
