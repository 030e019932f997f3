"""64-bit vector codes and multi-index hashing (Gong and Lazebnik, 2011; Norouzi, Punjani and Fleet, 2012)."""

import math
from collections.abc import Iterator
from itertools import pairwise
from statistics import NormalDist
from typing import NamedTuple

import numpy as np

from hexastat.llm.kernels.arrays import counts_to_offsets, ranges

BITS = 64


class Coder(NamedTuple):
    """Binary encoder that represents a vector by the signs of its rotated principal components."""

    mean: np.ndarray
    projection: np.ndarray

    @classmethod
    def learn(cls, sample: np.ndarray, iterations: int, seed: int) -> "Coder":
        """Fit by iterative quantization (ITQ), alternating code and rotation updates to minimize quantization error."""
        mean = sample.mean(axis=0)
        centred = sample - mean
        centred /= np.abs(centred).max() or 1
        axes = np.linalg.eigh(centred.T @ centred)[1][:, -BITS:]
        components = centred @ axes
        target = np.random.default_rng(seed).standard_normal((axes.shape[1], BITS))
        for _ in range(iterations + 1):
            left, _, right = np.linalg.svd(target, full_matrices=False)
            rotation = left @ right
            target = components.T @ np.where(components @ rotation > 0, 1.0, -1.0)
        return cls(mean, axes @ rotation)

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Encode each row as a 64-bit code."""
        return (
            np.packbits((vectors - self.mean) @ self.projection > 0, axis=1)
            .view("<u8")
            .ravel()
        )


class _SubstringTable:
    """Inverted index from the values of one code substring to row indices."""

    def __init__(self, codes: np.ndarray, shift: int, width: int):
        self._shift, self._mask = shift, 2**width - 1
        values = (codes >> shift & self._mask).view(np.int64)
        self._rows = np.argsort(values)
        self._counts = np.bincount(values, minlength=2**width)
        self._starts = counts_to_offsets(self._counts)
        popcounts = np.bitwise_count(np.arange(2**width))
        self._flips = [
            np.flatnonzero(popcounts == num_bits) for num_bits in range(width + 2)
        ]

    def probe(self, code: int, flipped_bits: int) -> np.ndarray:
        buckets = self._flips[flipped_bits] ^ (code >> self._shift & self._mask)
        return self._rows[ranges(self._starts[buckets], self._counts[buckets])]


class MultiIndex:
    """Index that splits codes into substrings of about log2(n) bits, with one lookup table per substring."""

    def __init__(self, codes: np.ndarray):
        self._codes = codes
        num_tables = round(BITS / min(max(math.log2(len(codes) + 1), 4), 16))
        bounds = pairwise(BITS * i // num_tables for i in range(num_tables + 1))
        self._tables = [
            _SubstringTable(codes, start, end - start) for start, end in bounds
        ]

    def shells(self, code: int) -> Iterator[np.ndarray]:
        """Yield the indices of all rows at Hamming distance 0 from `code`, then at distance 1, and so on.

        With m tables, step r probes table r mod m with r div m bits flipped. A code not found by then differs in
        more bits than were flipped in every table, so by the pigeonhole principle its total distance exceeds r.
        """
        seen = np.zeros(len(self._codes), dtype=bool)
        rows = np.empty(0, np.int64)
        distances = np.empty(0, np.uint8)
        for radius in range(BITS + 1):
            flipped_bits, table_idx = divmod(radius, len(self._tables))
            candidates = self._tables[table_idx].probe(code, flipped_bits)
            candidates = candidates[~seen[candidates]]
            seen[candidates] = True
            rows = np.concatenate([rows, candidates])
            distances = np.concatenate(
                [distances, np.bitwise_count(self._codes[candidates] ^ np.uint64(code))]
            )
            yield rows[distances == radius]


def estimate_search_radius(
    distance: float, norm: float, norm_range: tuple[float, float], recall: float
) -> float:
    """Estimate the Hamming radius that contains a vector closer than `distance` with probability `recall`.

    `norm` is the query's distance from the mean, and `norm_range` bounds that distance for the other vectors.
    Together they bound the angle between the query and a neighbour. Each bit differs with probability angle / pi.
    """
    other_norm = min(
        max(math.sqrt(max(norm * norm - distance * distance, 0)), norm_range[0]),
        norm_range[1],
    )
    if not 0 < norm * other_norm < math.inf or math.isinf(distance):
        return BITS
    cosine = (norm * norm + other_norm * other_norm - distance * distance) / (
        2 * norm * other_norm
    )
    flip_prob = math.acos(min(max(cosine, -1), 1)) / math.pi
    return (
        BITS * flip_prob
        + NormalDist().inv_cdf(recall) * math.sqrt(BITS * flip_prob * (1 - flip_prob))
        + 1
    )
