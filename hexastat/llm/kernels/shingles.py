"""Weighted word shingle sets and exact pairwise similarity within a bounded batch of texts."""

import numpy as np
import pyarrow as pa

from hexastat.llm.kernels.arrays import (
    SparseRows,
    combine,
    expand,
    counts_to_offsets,
    ranges,
    run_offsets,
)
from hexastat.llm.kernels.text import split_words

# Shingles that occur in more sets than this are counted by matrix multiplication; rarer ones are counted pairwise.
_FREQUENT = 8
_COLUMNS_PER_PRODUCT = 2048


def count_shingles(texts: pa.Array, width: int) -> SparseRows:
    """Count the shingles of `width` words in each text. A shorter text with at least one word yields one shingle."""
    words = split_words(texts)
    hashes = words.hashes()
    shingle_counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    text_idx, positions = expand(shingle_counts)
    starts = words.offsets[text_idx] + positions
    word_counts = words.counts[text_idx]
    shingles = hashes[starts]
    for step in range(1, width):
        shingles = combine(
            shingles, hashes.take(starts + step, mode="clip") * (step < word_counts)
        )
    offsets = counts_to_offsets(shingle_counts)
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    runs = run_offsets(text_idx, shingles)
    return SparseRows(
        shingles[runs[:-1]], np.diff(runs), np.searchsorted(runs, offsets)
    )


def similarity_matrix(sets: SparseRows) -> np.ndarray:
    """Compute pairwise weighted Jaccard similarity: the sum of minimum weights over the sum of maximum weights."""
    totals = sets.sum(sets.weights)
    intersections = _intersection_weights(sets)
    np.fill_diagonal(intersections, totals)
    return intersections / np.maximum(totals[:, None] + totals - intersections, 1)


def _intersection_weights(sets: SparseRows) -> np.ndarray:
    # Treat the n-th occurrence of a shingle as a distinct element, so summed minimum weights are intersection sizes.
    key_idx, occurrence = expand(sets.weights)
    elements = combine(sets.keys[key_idx], occurrence)
    order = np.argsort(elements)
    set_idx = sets.owners[key_idx[order]]
    runs = run_offsets(elements[order])
    is_shared = np.diff(runs) > 1
    starts = runs[:-1][is_shared]
    sizes = np.diff(runs)[is_shared]
    num_sets = len(sets.offsets) - 1

    intersections = np.zeros((num_sets, num_sets))
    for lag in range(1, min(num_sets, _FREQUENT)):
        is_rare = (sizes > lag) & (sizes <= _FREQUENT)
        positions = ranges(starts[is_rare], sizes[is_rare] - lag)
        np.add.at(
            intersections.reshape(-1),
            set_idx[positions] * num_sets + set_idx[positions + lag],
            1.0,
        )
    intersections = intersections + intersections.T
    frequent_idx = np.flatnonzero(sizes > _FREQUENT)
    for batch_start in range(0, len(frequent_idx), _COLUMNS_PER_PRODUCT):
        columns = frequent_idx[batch_start : batch_start + _COLUMNS_PER_PRODUCT]
        incidence = np.zeros((num_sets, len(columns)), dtype=np.float32)
        incidence[
            set_idx[ranges(starts[columns], sizes[columns])], expand(sizes[columns])[0]
        ] = 1
        intersections += incidence @ incidence.T
    return intersections
