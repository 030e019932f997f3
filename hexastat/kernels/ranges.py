"""Count the targets within a radius of each centre in a tile, without a brute-force pairwise comparison."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PAIR_BATCH_SIZE = 50_000


class Bundles(NamedTuple):
    """Points of shape `(axes, n)` sorted by `owner`. `is_partial` flags owners with only some of their ID's points."""

    positions: np.ndarray
    owner: np.ndarray
    is_partial: np.ndarray

    def only(self, selection: np.ndarray) -> "Bundles":
        """Return the selected points, preserving owner indices and `is_partial` flags."""
        return Bundles(
            self.positions[:, selection], self.owner[selection], self.is_partial
        )


def _group_by_point_count(centres: Bundles) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group owners by point count, yielding owner indices and a `(points, axes, owners)` coordinate array."""
    counts = np.bincount(centres.owner)
    for count in np.unique(counts[counts > 0]):
        owners = np.flatnonzero(counts == count)
        point_indices = (
            np.searchsorted(centres.owner, owners) + np.arange(count)[:, None]
        )
        yield owners, centres.positions[:, point_indices].swapaxes(0, 1)


def _iter_blocks_in_range(
    centres: np.ndarray, targets: Bundles, radius: float
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Yield `(centre indices, target indices, mask)` blocks covering each pair with any points in range exactly once.

    The mask marks the pairs in range, or is None if all of them are. Centres are recursively bisected, so a target
    can be accepted or pruned for a whole block based on its distance to the block's bounding boxes.
    """
    owner = targets.owner
    stack = [(np.arange(centres.shape[2]), np.arange(len(owner)))]
    while stack:
        centre_indices, candidates = stack.pop()
        block, coords = centres[:, :, centre_indices], targets.positions[:, candidates]
        low = block.min(axis=2, keepdims=True)
        high = block.max(axis=2, keepdims=True)
        intersects_box = (
            ((coords - np.clip(coords, low, high)) ** 2).sum(axis=1) <= radius**2
        ).any(axis=0)
        covers_box = (
            (np.maximum(coords - low, high - coords) ** 2).sum(axis=1) <= radius**2
        ).any(axis=0)
        accepted_owners = np.unique(owner[candidates[covers_box]])
        yield centre_indices, accepted_owners, None

        candidates = candidates[
            intersects_box & ~np.isin(owner[candidates], accepted_owners)
        ]
        if len(centre_indices) * len(candidates) > _PAIR_BATCH_SIZE:
            split_order = centre_indices[
                np.argsort(
                    block.reshape(-1, len(centre_indices))[np.argmax(high - low)]
                )
            ]
            stack += [(half, candidates) for half in np.array_split(split_order, 2)]
        elif len(candidates):
            coords, in_range = targets.positions[:, candidates], False
            for points in block:
                in_range = in_range | (
                    sum((c[:, None] - p) ** 2 for c, p in zip(points, coords))
                    <= radius**2
                )
            owners, first_indices = np.unique(owner[candidates], return_index=True)
            yield centre_indices, owners, np.logical_or.reduceat(
                in_range, first_indices, axis=1
            )


def count_in_range(
    centres: Bundles, targets: Bundles, weights: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each centre, sum the `weights` of the targets within `radius` of any of its points.

    Return the sums, followed by the centre and target indices of deferred pairs. A pair is deferred instead of
    counted when either side is partial, so that it can be deduplicated and counted once downstream.
    """
    counts = np.zeros(len(centres.is_partial), dtype=np.int64)
    deferred_pairs = [np.zeros(0, dtype=np.int64)]
    for centre_owners, positions in _group_by_point_count(centres):
        for block_indices, target_indices, in_range in _iter_blocks_in_range(
            positions, targets, radius
        ):
            centre_indices = centre_owners[block_indices]
            partial_centres = centres.is_partial[centre_indices]
            partial_targets = targets.is_partial[target_indices]
            complete_weights = np.where(partial_targets, 0, weights[target_indices])
            # Encode each pair as one integer: centre index * number of targets + target index.
            offsets = centre_indices * len(weights)
            if in_range is None:
                counts[centre_indices] += complete_weights.sum()
                deferred_pairs.append(
                    np.add.outer(offsets, target_indices[partial_targets]).ravel()
                )
                deferred_pairs.append(
                    np.add.outer(
                        offsets[partial_centres], target_indices[~partial_targets]
                    ).ravel()
                )
            else:
                counts[centre_indices] += in_range @ complete_weights
                rows, columns = np.nonzero(
                    in_range & (partial_centres[:, None] | partial_targets)
                )
                deferred_pairs.append(offsets[rows] + target_indices[columns])
    return np.where(centres.is_partial, 0, counts), *np.divmod(
        np.concatenate(deferred_pairs), len(weights)
    )
