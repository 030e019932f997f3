"""Find repeats in a sequence of non-negative integers using suffix and longest common prefix (LCP) arrays."""

import numpy as np

from hexastat.llm.kernels.arrays import run_offsets

# Maximum number of symbols compared per step when extending common prefixes.
_COMPARISONS = 2**21


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order, using prefix doubling on suffixes that are still tied."""
    size = len(symbols)
    suffix_array = np.arange(size)
    tied = np.arange(size)
    rank = np.zeros(size + 1, dtype=np.int64)
    keys, width = symbols, 1
    while len(tied):
        key_order = np.argsort(keys)
        suffix_array[tied] = suffixes = suffix_array[tied][key_order]
        runs = run_offsets(keys[key_order])
        lengths = np.diff(runs)
        rank[suffixes] = np.repeat(tied[runs[:-1]] + 1, lengths)
        tied = tied[np.repeat(lengths > 1, lengths)]
        keys = (
            rank[suffix_array[tied]] * (size + 1)
            + rank[np.minimum(suffix_array[tied] + width, size)]
        )
        width *= 2
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the LCP length of each suffix and its predecessor in `suffix_array`.

    Only adjacent suffixes preceded by different symbols are compared. Every other LCP is one less than that of the
    suffix starting one position earlier (Kärkkäinen, Manzini and Puglisi, 2009), so the work is O(n log n).
    """
    terminated = np.append(symbols, -1)
    is_irreducible = (
        terminated[suffix_array[1:] - 1] != terminated[suffix_array[:-1] - 1]
    )
    current = suffix_array[1:][is_irreducible]
    previous = suffix_array[:-1][is_irreducible]
    match_ends = np.arange(len(symbols))
    match_ends[current] += _match_lengths(terminated, current, previous)
    return np.maximum.accumulate(match_ends)[suffix_array] - suffix_array


def _match_lengths(
    terminated: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lengths, active, width = (
        np.zeros(len(left), dtype=np.int64),
        np.arange(len(left)),
        1,
    )
    while len(active):
        offsets = lengths[active, None] + np.arange(width)
        left_symbols, right_symbols = (
            terminated.take(side[active, None] + offsets, mode="clip")
            for side in (left, right)
        )
        num_matched = np.logical_and.accumulate(
            left_symbols == right_symbols, axis=1
        ).sum(axis=1)
        lengths[active] += num_matched
        active = active[num_matched == width]
        width = max(1, min(2 * width, _COMPARISONS // (len(active) + 1)))
    return lengths


def find_maximal_repeats(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and lengths of repeated substring occurrences that are not contained in a longer one.

    Suffixes that begin with the same repeat form an LCP interval of the suffix array. The depth of the innermost
    interval containing a suffix is the length of the longest repeat starting at that position.
    """
    suffix_array = build_suffix_array(symbols)
    lcp = np.append(build_lcp_array(symbols, suffix_array), 0)
    depth = np.empty(len(symbols), dtype=np.int64)
    depth[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    starts = np.flatnonzero((depth > 0) & (np.diff(depth, prepend=0) >= 0))
    return starts, depth[starts]
