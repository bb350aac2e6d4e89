"""Bin packing of pieces into sequences, planned from a histogram of piece lengths.

A plan lists length patterns and their repeat counts, so its size depends only on the sequence capacity.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Mapping
from operator import itemgetter
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """A multiset of piece ``lengths`` and the number of ``sequences`` packed with it."""

    lengths: Counter[int]
    sequences: int


class _LengthIndex:
    """Unpacked pieces, indexed by the sums reachable with one, two or three of their lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self.counts = +Counter(counts)
        self._size = capacity + 1
        length_mask = np.zeros(self._size, np.int64)
        length_mask[list(self.counts)] = 1
        # _ways[k][total] is the number of ordered k-tuples of available lengths that sum to total.
        self._ways = [np.eye(1, self._size, dtype=np.int64)[0]]
        for _ in range(3):
            self._ways.append(np.convolve(self._ways[-1], length_mask)[: self._size])

    def complement(self, free_space: int, packed: Counter[int]) -> Counter[int] | None:
        """Find up to three available pieces that exactly fill ``free_space``, excluding those already packed."""
        for num_pieces in (1, 2, 3):
            for lengths in map(Counter, self._combinations(free_space, num_pieces)):
                if all(
                    self.counts[length] >= required + packed[length]
                    for length, required in lengths.items()
                ):
                    return lengths
        return None

    def longest_within(self, free_space: int, packed: Counter[int]) -> int | None:
        """Return the longest available length that fits ``free_space``, excluding pieces already packed."""
        candidates = map(int, np.flatnonzero(self._ways[1][: free_space + 1])[::-1])
        return next(
            (length for length in candidates if self.counts[length] > packed[length]),
            None,
        )

    def take(self, length: int, count: int) -> None:
        """Remove ``count`` pieces of a length. Once it is exhausted, drop its contributions to the indexed sums."""
        self.counts[length] -= count
        if self.counts[length]:
            return
        del self.counts[length]
        for num_pieces, repeats, arrangements in (
            (1, 1, 1),
            (2, 1, 2),
            (2, 2, 1),
            (3, 1, 3),
            (3, 2, 3),
            (3, 3, 1),
        ):
            if (offset := repeats * length) < self._size:
                self._ways[num_pieces][offset:] -= (
                    arrangements
                    * self._ways[num_pieces - repeats][: self._size - offset]
                )

    def _combinations(self, total: int, num_pieces: int) -> Iterator[tuple[int, ...]]:
        """Yield available lengths summing to ``total``, most balanced first to save short pieces for small gaps."""
        if not self._ways[num_pieces][total]:
            return
        if num_pieces == 1:
            yield (total,)
            return
        candidates = np.arange(total // num_pieces, 0, -1)
        is_feasible = (self._ways[1][candidates] > 0) & (
            self._ways[num_pieces - 1][total - candidates] > 0
        )
        for length in map(int, candidates[is_feasible]):
            for rest in self._combinations(total - length, num_pieces - 1):
                yield length, *rest


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Build packing patterns that use exactly ``counts[length]`` pieces of each length.

    Start each sequence with the longest available piece and search the index for an exact fill of the remaining
    space. Until one is found, add the longest piece that fits and retry. Repeat a full pattern as often as the
    remaining counts allow. If no exact fill is found for a starting length, it falls back to best-fit decreasing.
    """
    if any(not 0 < length <= capacity for length in counts):
        raise ValueError(f"Every length must be from 1 to {capacity}.")
    index = _LengthIndex(counts, capacity)
    exact_patterns = []
    residual_counts = {}
    while index.counts:
        if lengths := _find_exact_fill(index, capacity):
            num_sequences = min(
                index.counts[length] // required for length, required in lengths.items()
            )
            exact_patterns.append(PackingPattern(lengths, num_sequences))
            for length, required in lengths.items():
                index.take(length, required * num_sequences)
        else:
            max_length = max(index.counts)
            residual_counts[max_length] = index.counts[max_length]
            index.take(max_length, residual_counts[max_length])
    return exact_patterns + best_fit_decreasing(residual_counts, capacity)


def _find_exact_fill(index: _LengthIndex, capacity: int) -> Counter[int] | None:
    packed, free_space = Counter(), capacity
    while length := index.longest_within(free_space, packed):
        packed[length] += 1
        free_space -= length
        if not free_space:
            return packed
        if complement := index.complement(free_space, packed):
            return packed + complement
    return None


def best_fit_decreasing(
    counts: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Pack pieces, longest first, into the tightest-fitting sequence. Identical sequences are updated in bulk."""
    bins: list[tuple[int, PackingPattern]] = []
    sort_key = itemgetter(0)
    for length in sorted(counts, reverse=True):
        remaining = counts[length]
        while remaining:
            best_index = bisect_left(bins, length, key=sort_key)
            is_new_bin = best_index == len(bins)
            free_space, pattern = (
                (capacity, PackingPattern(Counter(), remaining))
                if is_new_bin
                else bins.pop(best_index)
            )
            per_bin = min(free_space // length, remaining)
            updated = PackingPattern(
                pattern.lengths + Counter({length: per_bin}),
                min(pattern.sequences, remaining // per_bin),
            )
            insort(bins, (free_space - per_bin * length, updated), key=sort_key)
            if not is_new_bin and pattern.sequences > updated.sequences:
                insort(
                    bins,
                    (
                        free_space,
                        PackingPattern(
                            pattern.lengths, pattern.sequences - updated.sequences
                        ),
                    ),
                    key=sort_key,
                )
            remaining -= per_bin * updated.sequences
    return [pattern for _, pattern in bins]
