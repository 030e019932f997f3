"""Utilities for ragged arrays (flat values with offsets) and 64-bit hashing."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash ordered pairs of a 64-bit hash and an integer."""
    return mix64(first * GOLDEN + second.astype(np.uint64, copy=False))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the total length."""
    offsets = np.zeros(len(counts) + 1, dtype=np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def expand(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand segment sizes into each element's segment index and position within that segment."""
    segment_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        segment_idx,
        np.arange(len(segment_idx)) - counts_to_offsets(counts)[segment_idx],
    )


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + count)`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of `values` with `ufunc`, returning 0 for empty segments."""
    dtype = np.int64 if values.dtype == bool else values.dtype
    result = np.zeros((len(offsets) - 1, *values.shape[1:]), dtype)
    non_empty = offsets[1:] > offsets[:-1]
    result[non_empty] = ufunc.reduceat(values, offsets[:-1][non_empty], dtype=dtype)
    return result


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.zeros(len(columns[0]) + 1, dtype=bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def reduce_sliding_windows(
    merge: Callable[[np.ndarray, np.ndarray], np.ndarray],
    values: np.ndarray,
    width: int,
) -> np.ndarray:
    """Reduce each sliding window of `width` values by doubling. The subwindows passed to `merge` may overlap."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = merge(values[:-step], values[step:])
        current_width += step
    return values


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length `size` marking the union of the half-open ranges."""
    order = np.argsort(starts, kind="stable")
    bounds = np.maximum.accumulate(
        np.column_stack([starts[order], ends[order]]).ravel()
    )
    return np.repeat(
        np.arange(len(bounds) + 1) % 2 == 1, np.diff(bounds, prepend=0, append=size)
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into consecutive slices of total size at most `limit`. An oversized row gets its own slice."""
    offsets, start = counts_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


class SparseRows(NamedTuple):
    """Sparse matrix in CSR format. Row `i` has its sorted `keys` and their `weights` at `offsets[i]:offsets[i + 1]`."""

    keys: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The row index of each key."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))

    def sum(self, values: np.ndarray) -> np.ndarray:
        """Sum `values`, which has one entry per key, by row."""
        return reduce_segments(np.add, values, self.offsets)

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with a dense vector indexed by key."""
        return self.sum(vector[self.keys] * self.weights)

    def take(self, rows: np.ndarray) -> "SparseRows":
        """Select rows by index."""
        sizes = np.diff(self.offsets)[rows]
        indices = ranges(self.offsets[rows], sizes)
        return SparseRows(
            self.keys[indices], self.weights[indices], counts_to_offsets(sizes)
        )

    def split(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return a `(keys, weights)` pair for each row."""
        return list(
            zip(
                np.split(self.keys, self.offsets[1:-1]),
                np.split(self.weights, self.offsets[1:-1]),
            )
        )
