"""Executor-side NumPy helpers for hashing and ragged arrays."""

from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values: a bijection with full avalanche."""
    values = (values ^ (values >> 30)) * _FIRST
    values = (values ^ (values >> 27)) * _SECOND
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def batch_slices(costs: np.ndarray, max_cost: int) -> Iterator[slice]:
    """Yield consecutive slices costing at most `max_cost`. An oversized item gets its own slice."""
    offsets, start = counts_to_offsets(costs), 0
    while start < len(costs):
        candidate_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_cost, "right")) - 1
        )
        stop = max(candidate_stop, start + 1)
        yield slice(start, stop)
        start = stop


class Lists(NamedTuple):
    """A ragged array in which list `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def joined(cls, chunks: Sequence["Lists"]) -> "Lists":
        """Concatenate ragged arrays in order."""
        if not chunks:
            return cls(np.zeros(0, np.int64), np.zeros(1, np.int64))
        starts = counts_to_offsets([len(chunk.values) for chunk in chunks])
        shifted_offsets = [
            chunk.offsets[1:] + start for chunk, start in zip(chunks[1:], starts[1:])
        ]
        values = np.concatenate([chunk.values for chunk in chunks])
        return cls(values, np.concatenate([chunks[0].offsets, *shifted_offsets]))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes)

    def each(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    def take(self, indices: np.ndarray) -> "Lists":
        starts = self.offsets[indices]
        sizes = self.offsets[indices + 1] - starts
        return Lists(
            self.values[concat_ranges(starts, sizes)], counts_to_offsets(sizes)
        )

    def where(self, mask: np.ndarray) -> "Lists":
        """Filter the values in each list by a flat boolean `mask`."""
        indices = np.flatnonzero(mask)
        return Lists(self.values[indices], np.searchsorted(indices, self.offsets))

    def sums(self, weights: np.ndarray, dtype: type = np.float64) -> np.ndarray:
        """Sum `weights`, which has one entry per value, within each list."""
        totals = np.zeros(len(self.offsets) - 1, dtype)
        non_empty = self.sizes > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=dtype
        )
        return totals

    def tallied(self) -> tuple["Lists", np.ndarray]:
        """Return each list's distinct values in ascending order, along with their counts."""
        values, offsets = sorted_lists = Lists(self.values.copy(), self.offsets)
        for sublist in sorted_lists.each():
            sublist.sort()
        is_run_start = np.ones(len(values) + 1, bool)
        is_run_start[1:-1] = values[1:] != values[:-1]
        is_run_start[offsets] = True
        run_starts = np.flatnonzero(is_run_start)
        return Lists(
            values[run_starts[:-1]], np.searchsorted(run_starts, offsets)
        ), np.diff(run_starts)
