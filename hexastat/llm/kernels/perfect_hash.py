"""A minimal perfect hash of 128-bit keys as a cascade of bit arrays (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

from typing import NamedTuple

import numpy as np

from hexastat.llm.kernels.arrays import combine, mix64, counts_to_offsets

# Bits allocated per remaining key at each level, for a total of about 3.3 bits per key across all levels.
_BITS_PER_KEY = 2


def _bit_positions(
    high: np.ndarray, low: np.ndarray, level: int, num_words: int
) -> np.ndarray:
    return (
        combine(mix64(high + np.uint64(level)), low) % np.uint64(64 * num_words)
    ).view(np.int64)


class PerfectHash(NamedTuple):
    """Minimal perfect hash where each key sets a bit in its first collision-free level and maps to that bit's rank."""

    bits: np.ndarray
    level_words: np.ndarray

    @classmethod
    def of(cls, high: np.ndarray, low: np.ndarray) -> "PerfectHash":
        """Build the hash function for one or more distinct keys, given as their unsigned high and low halves."""
        levels = []
        while len(high):
            num_words = _BITS_PER_KEY * len(high) // 64 + 1
            positions = _bit_positions(high, low, len(levels), num_words)
            is_unique = np.bincount(positions, minlength=64 * num_words) == 1
            levels.append(np.packbits(is_unique, bitorder="little").view("<u8"))
            high = high[~is_unique[positions]]
            low = low[~is_unique[positions]]
        return cls(
            np.concatenate(levels),
            np.array([len(level) for level in levels], dtype=np.int64),
        )

    def slots(self, high: np.ndarray, low: np.ndarray) -> np.ndarray:
        """Map each of the n known keys to a unique slot in [0, n). Unknown keys map to an arbitrary slot or -1."""
        ranks = counts_to_offsets(np.bitwise_count(self.bits))
        level_starts = counts_to_offsets(self.level_words)
        slots = np.full(len(high), -1)
        pending = np.arange(len(high))
        for level, num_words in enumerate(self.level_words):
            positions = _bit_positions(high[pending], low[pending], level, num_words)
            word_idx = level_starts[level] + positions // 64
            prefix_bits = self.bits[word_idx] << (63 - positions % 64).view(np.uint64)
            is_set = prefix_bits >> 63 == 1
            slots[pending[is_set]] = (
                ranks[word_idx] + np.bitwise_count(prefix_bits) - 1
            )[is_set]
            pending = pending[~is_set]
        return slots
