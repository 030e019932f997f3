"""Connected components of one bounded batch of edges."""

import numpy as np
import pyarrow as pa


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, node_count: int
) -> np.ndarray:
    """Return the smallest node ID in each node's connected component. Node IDs are zero-based."""
    parents = np.arange(node_count)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        is_unmerged = parents[src] != parents[dst]
        src = parents[src[is_unmerged]]
        dst = parents[dst[is_unmerged]]
    return parents


def local_roots(edges: pa.Table) -> pa.RecordBatch:
    """Map each node in edges `(a, b, a_priority, b_priority)` to the minimum-priority node in its component."""
    endpoints = pa.concat_arrays(
        edges["a"].chunks + edges["b"].chunks
    ).dictionary_encode()
    nodes = endpoints.dictionary
    codes = endpoints.indices.to_numpy()
    priority = np.empty(len(nodes), dtype=np.int64)
    priority[codes] = np.concatenate(
        [edges["a_priority"].to_numpy(), edges["b_priority"].to_numpy()]
    )
    priority_order = np.argsort(priority)
    src, dst = np.split(np.argsort(priority_order)[codes], 2)
    nodes = nodes.take(priority_order)
    return pa.record_batch(
        [nodes, nodes.take(find_component_roots(src, dst, len(nodes)))],
        ["node", "root"],
    )
