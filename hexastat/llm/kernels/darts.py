"""DartMinHash signatures of weighted sets (Christiani, 2020)."""

import math

import numpy as np

from hexastat.llm.kernels.arrays import SparseRows, combine, expand

# Poisson(1) quantile table that maps 16 hash bits to the number of darts in a cell of unit area.
_DARTS_PER_CELL = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def compute_signatures(sets: SparseRows, num_hashes: int, seed: int) -> np.ndarray:
    """Return one signature per set. Two signatures match at a position with probability equal to the sets' similarity.

    Each element has fixed pseudo-random points (darts) in the weight-rank plane, and darts below a set's weights
    hit that set. Each dart is hashed to one signature position, which keeps the hit with the lowest rank.
    Only about k log k darts are generated for k hashes, with more for the few sets that leave a position empty.
    """
    totals = sets.sum(sets.weights)
    min_ranks = np.full((len(totals), num_hashes), np.inf)
    pending = np.flatnonzero(totals)
    expected_hits = num_hashes * (math.log(num_hashes) + 2)
    while len(pending):
        set_idx, rank, hash_bits = _generate_dart_hits(
            sets.take(pending), expected_hits / totals[pending], seed
        )
        np.minimum.at(
            min_ranks.reshape(-1),
            pending[set_idx] * num_hashes + (hash_bits * num_hashes >> 16),
            rank,
        )
        pending = pending[np.isinf(min_ranks[pending]).any(axis=1)]
        expected_hits = 2 * expected_hits
    return combine(min_ranks.view(np.uint64), np.arange(num_hashes))


def _generate_dart_hits(
    sets: SparseRows, rank_limits: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the set index, rank and 16 unused hash bits of each dart that hits a set below its rank limit.

    Region `r` spans the weights from 2^r - 1 to 2^(r+1) - 1 and is divided by rank into cells of unit area.
    """
    element_idx, region = expand(np.ceil(np.log2(sets.weights + 1)).astype(np.int64))
    set_idx = sets.owners[element_idx]
    width = 1 << region
    coverage = (sets.weights[element_idx] + 1 - width) / width
    cell_limit = rank_limits[set_idx] * width
    region_hashes = combine(sets.keys[element_idx], region + 64 * seed)

    region_idx, cell = expand(np.ceil(cell_limit).astype(np.int64))
    cell_hashes = combine(region_hashes[region_idx], cell)
    cell_idx, dart_idx = expand(_DARTS_PER_CELL.take(cell_hashes.astype(np.uint16)))
    darts = combine(cell_hashes[cell_idx], dart_idx)
    region_idx = region_idx[cell_idx]
    scaled_rank = cell[cell_idx] + darts.astype(np.uint32) / 2**32
    hits = np.flatnonzero(
        (scaled_rank < cell_limit[region_idx])
        & ((darts >> 32).astype(np.uint16) < 2**16 * coverage[region_idx])
    )
    region_idx = region_idx[hits]
    return (
        set_idx[region_idx],
        scaled_rank[hits] / width[region_idx],
        (darts[hits] >> 48).view(np.int64),
    )
