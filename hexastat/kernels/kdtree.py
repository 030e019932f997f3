"""Vectorized exact k-nearest-neighbour search within a single tile."""

import numpy as np

_QUERY_BATCH_SIZE = 2048
_MAX_OPEN_NODES = 250_000


def _rank_duplicate_points(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the stable sort order of the points and each sorted point's zero-based rank among its duplicates."""
    order = np.lexsort(points[::-1])
    sorted_points = points.take(order, axis=1)
    indices = np.arange(len(order))
    is_first = np.append(
        True, (sorted_points[:, 1:] != sorted_points[:, :-1]).any(axis=0)
    )
    return order, indices - np.maximum.accumulate(indices * is_first)


class KdTree:
    """A balanced k-d tree over an `(axes, points)` array for k-nearest-neighbour queries."""

    def __init__(self, points: np.ndarray, k: int):
        self.size = points.shape[1]
        self.k = min(k, self.size)
        # Among points with identical coordinates, only the first k can appear in a result.
        sort_order, duplicate_rank = _rank_duplicate_points(points)
        eligible = sort_order[duplicate_rank < k]
        points = points.take(eligible, axis=1)
        num_points = len(eligible)
        depth = max(num_points // max(k, 8), 1).bit_length() - 1
        ranks = np.argsort(np.argsort(points, axis=1), axis=1)
        order = np.arange(num_points)
        self.boxes = []
        for level in range(depth + 1):
            offsets = (np.arange((1 << level) + 1) * num_points) >> level
            sorted_points = points.take(order, axis=1)
            low, high = (
                ufunc.reduceat(sorted_points, offsets[:-1], axis=1)
                for ufunc in (np.minimum, np.maximum)
            )
            self.boxes.append((low, high))
            node = np.repeat(np.arange(1 << level), np.diff(offsets))
            widest_axis = np.argmax(high - low, axis=0)
            order = order[
                np.argsort(
                    node * num_points
                    + ranks.take(widest_axis[node] * num_points + order)
                )
            ]
        # Leaf sizes differ by at most one; pad the smaller leaves with a point at infinity.
        slots = offsets[:-1, None] + np.arange(np.diff(offsets).max())
        members = order[np.minimum(slots, num_points - 1)]
        self.leaf_members = eligible[members]
        self.leaf_points = np.where(
            slots < offsets[1:, None], points.take(members, axis=1), np.inf
        )

    def nearest(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and squared distances of the `self.k` nearest points, flattened in query order.

        Ties are broken by lowest index. Duplicate queries are searched only once.
        """
        order, duplicate_rank = _rank_duplicate_points(queries)
        unique_indices = order[duplicate_rank == 0]
        group_ids = np.cumsum(duplicate_rank == 0) - 1
        indices, distances = (
            np.empty((len(order), self.k), dtype=dtype) for dtype in (np.int32, float)
        )
        # Write each batch directly into the output arrays to avoid holding a second copy of the results.
        for start in range(0, len(unique_indices), _QUERY_BATCH_SIZE):
            batch_results = self._search(
                queries.take(unique_indices[start : start + _QUERY_BATCH_SIZE], axis=1)
            )
            batch_slice = slice(
                *np.searchsorted(group_ids, [start, start + _QUERY_BATCH_SIZE])
            )
            for output, result in zip((indices, distances), batch_results):
                output[order[batch_slice]] = result.reshape(-1, self.k)[
                    group_ids[batch_slice] - start
                ]
        return indices.ravel(), distances.ravel()

    def _search_parts(
        self, query_batches: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        indices, distances = zip(*map(self._search, query_batches))
        return np.concatenate(indices), np.concatenate(distances)

    def _search(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        num_queries = queries.shape[1]
        radius_sq = self._first_reach(queries)
        query = np.arange(num_queries)
        node = np.zeros(num_queries, dtype=np.int64)
        for level in range(1, len(self.boxes)):
            query = np.repeat(query, 2)
            node = np.repeat(2 * node, 2)
            node[1::2] += 1
            in_range = np.flatnonzero(
                self._box_distances(queries.take(query, axis=1), level, node)
                <= radius_sq[query]
            )
            query, node = query[in_range], node[in_range]
            if len(query) > _MAX_OPEN_NODES and num_queries > 1:
                return self._search_parts(np.array_split(queries, 2, axis=1))
        distances = self._leaf_distances(queries.take(query, axis=1), node)
        rows, slots = np.nonzero(distances <= radius_sq[query, None])
        query = query[rows]
        indices = self.leaf_members[node[rows], slots]
        distances = distances[rows, slots]
        # Pack query, distance rank and point index into one integer key, which sorts much faster than three keys.
        _, distance_rank = np.unique(distances, return_inverse=True)
        order = np.argsort(
            (query * len(distances) + distance_rank) * self.size + indices
        )
        top_k = order[
            (
                np.searchsorted(query, np.arange(num_queries))[:, None]
                + np.arange(self.k)
            ).ravel()
        ]
        return indices[top_k], distances[top_k]

    def _first_reach(self, queries: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's squared k-th neighbour distance, using up to four nearby leaves."""
        depth = len(self.boxes) - 1
        num_leaves = min(4, 1 << depth)
        node = np.zeros(queries.shape[1], dtype=np.int64)
        for level in range(1, depth - 1):
            node *= 2
            node += self._box_distances(queries, level, node + 1) < self._box_distances(
                queries, level, node
            )
        distances = np.hstack(
            [
                self._leaf_distances(queries, node * num_leaves + leaf)
                for leaf in range(num_leaves)
            ]
        )
        return np.partition(distances, self.k - 1, axis=1)[:, self.k - 1]

    def _box_distances(
        self, queries: np.ndarray, level: int, node: np.ndarray
    ) -> np.ndarray:
        axis_bounds = zip(queries, *self.boxes[level])
        return sum(
            (q - np.minimum(np.maximum(q, low[node]), high[node])) ** 2
            for q, low, high in axis_bounds
        )

    def _leaf_distances(self, queries: np.ndarray, leaf: np.ndarray) -> np.ndarray:
        return sum(
            (q[:, None] - points.take(leaf, axis=0)) ** 2
            for q, points in zip(queries, self.leaf_points)
        )
