"""BK-trees over 64-bit fingerprints. See Burkhard and Keller, "Some approaches to best-match file searching" (1973).

A node has at most one child per Hamming distance, and every node in that child's subtree is at exactly that
distance from it. A tree is stored as two arrays, fingerprints and parent indices, so it fits in one row.
Insertions and queries are vectorized and traverse the tree one level at a time.
"""

from collections.abc import Iterator

import numpy as np

FINGERPRINT_BITS = 64
_NO_NODE = -1


def hamming_distance(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count((left ^ right).view(np.uint64)).astype(np.int64)


def build_tree(fingerprints: np.ndarray) -> np.ndarray:
    """Insert the fingerprints in order and return the parent index of each. The first is the root."""
    parents = np.full(len(fingerprints), _NO_NODE, np.int32)
    pending = np.arange(1, len(fingerprints))
    nodes = np.zeros_like(pending)
    while len(pending):
        edges = nodes * (FINGERPRINT_BITS + 1) + hamming_distance(
            fingerprints[pending], fingerprints[nodes]
        )
        _, first_indices, edge_indices = np.unique(
            edges, return_index=True, return_inverse=True
        )
        parents[pending[first_indices]] = nodes[first_indices]
        children = pending[first_indices][edge_indices]
        is_pending = pending != children
        pending = pending[is_pending]
        nodes = children[is_pending]
    return parents


def search_tree(
    fingerprints: np.ndarray, parents: np.ndarray, queries: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and node indices of all pairs within Hamming distance ``radius``, one tree level at a time.

    By the triangle inequality, a query at distance d from a node follows only the edges from d - radius to
    d + radius.
    """
    children = np.full(
        (len(fingerprints), FINGERPRINT_BITS + 1 + 2 * radius), _NO_NODE, np.int32
    )
    non_root_nodes = np.arange(1, len(fingerprints))
    children[
        parents[1:],
        radius + hamming_distance(fingerprints[1:], fingerprints[parents[1:]]),
    ] = non_root_nodes
    children_within_radius = np.lib.stride_tricks.sliding_window_view(
        children, 2 * radius + 1, axis=1
    )

    query_indices = np.arange(len(queries))
    nodes = np.zeros_like(query_indices)
    while len(query_indices):
        distances = hamming_distance(queries[query_indices], fingerprints[nodes])
        is_match = distances <= radius
        yield query_indices[is_match], nodes[is_match]
        candidates = children_within_radius[nodes, distances]
        pair_indices, edge_indices = np.nonzero(candidates != _NO_NODE)
        query_indices = query_indices[pair_indices]
        nodes = candidates[pair_indices, edge_indices]
