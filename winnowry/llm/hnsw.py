"""Hierarchical navigable small-world (HNSW) graphs over unit vectors. See Malkov and Yashunin (2018).

Vectors are expected in random order, and the earliest ones get the highest levels. Each upper layer is therefore a
snapshot of the base layer taken during construction. Insertions and searches are batched so NumPy can vectorize them.

A vector very close to an existing node becomes a member of that node and gets no edges of its own. Otherwise a large
cluster of near duplicates would saturate the surrounding beams and adjacency lists and disconnect the graph.
"""

from dataclasses import dataclass

import numpy as np

NO_NODE = -1

_MAX_BATCH_SIZE = 256
# A beam entry is packed into one sortable int64. From high to low bits: distance, node id, expanded flag.
_NODE_MASK = (1 << 31) - 1
_EMPTY_ENTRY = np.iinfo(np.int64).max


@dataclass
class HnswGraph:
    """HNSW index. ``layers[level][node]`` lists neighbors, padded with ``NO_NODE``. Each layer holds a prefix of the nodes."""

    vectors: np.ndarray
    layers: list[np.ndarray]

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``beam`` nearest nodes found for each query, nearest first, and their cosine similarities.

        The search is exhaustive when ``beam`` is at least the number of nodes.
        """
        n_nodes = len(self.layers[0])
        if beam >= n_nodes:
            entries = np.sort(
                _pack_entries(queries @ self.vectors[:n_nodes].T, np.arange(n_nodes))
            )
        else:
            entries = _pack_entries(queries @ self.vectors[:1].T, np.zeros(1, np.int64))
            for level in reversed(range(len(self.layers))):
                entries = self._search_layer(
                    self.layers[level],
                    queries,
                    entries,
                    1 + beam // 8 if level else beam,
                )
        is_valid = entries != _EMPTY_ENTRY
        cosines = 2 - (entries >> 32).astype(np.int32).view(np.float32)
        return np.where(is_valid, entries >> 1 & _NODE_MASK, NO_NODE), np.where(
            is_valid, cosines, -np.inf
        )

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entries: np.ndarray,
        beam_width: int,
    ) -> np.ndarray:
        beams = np.full((len(queries), beam_width), _EMPTY_ENTRY)
        beams[:, : entries.shape[1]] = np.where(
            entries == _EMPTY_ENTRY, _EMPTY_ENTRY, entries & ~1
        )
        # The last column is a sentinel for NO_NODE padding and is marked visited up front.
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        active = np.arange(len(queries))
        visited[
            active[:, None],
            np.where(entries == _EMPTY_ENTRY, NO_NODE, entries >> 1 & _NODE_MASK),
        ] = True
        while True:
            best_idx = (beams[active] & 1).argmin(1)
            is_unexpanded = beams[active, best_idx] & 1 == 0
            active = active[is_unexpanded]
            best_idx = best_idx[is_unexpanded]
            if not len(active):
                return beams
            beams[active, best_idx] |= 1
            neighbors = layer[beams[active, best_idx] >> 1 & _NODE_MASK]
            candidates = _pack_entries(
                _cosine_similarities(self.vectors.take(neighbors, 0), queries[active]),
                neighbors,
            )
            candidates[visited[active[:, None], neighbors]] = _EMPTY_ENTRY
            visited[active[:, None], neighbors] = True
            beams[active] = np.sort(np.hstack([beams[active], candidates]))[
                :, :beam_width
            ]


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, join_cosine: float
) -> tuple[HnswGraph, np.ndarray]:
    """Index float32 vectors and return the graph and each vector's node id. A node stores its first member's vector.

    A new node links to ``degree`` neighbors and keeps at most twice as many edges. A vector is merged into a node
    found by its search if their cosine similarity is at least ``join_cosine``.
    """
    edges = np.full((len(vectors), 2 * degree), NO_NODE, np.int32)
    graph = HnswGraph(vectors.copy(), [edges[:1]])
    node_ids = np.zeros(len(vectors), np.int64)
    n_indexed, n_nodes, next_layer_size = 1, 1, degree
    while n_indexed < len(vectors):
        if n_nodes >= next_layer_size:
            graph.layers.insert(1, edges[:n_nodes].copy())
            next_layer_size = n_nodes * degree
        batch = vectors[n_indexed : n_indexed + min(n_indexed, _MAX_BATCH_SIZE)]
        neighbors, cosines = graph.search(batch, beam)
        assignments, is_new = _assign_nodes(
            batch, neighbors[:, 0], cosines[:, 0], n_nodes, join_cosine
        )
        node_ids[n_indexed : n_indexed + len(batch)] = assignments
        n_indexed = n_indexed + len(batch)
        n_nodes = n_nodes + int(is_new.sum())
        graph.vectors[assignments[is_new]] = batch[is_new]
        graph.layers[0] = edges[:n_nodes]
        if is_new.any():
            _link_new_nodes(
                graph,
                assignments[is_new],
                neighbors[is_new],
                cosines[is_new],
                degree,
                beam,
            )
    return HnswGraph(graph.vectors[:n_nodes], graph.layers), node_ids


def _pack_entries(cosines: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    return (2 - cosines).view(np.int32).astype(np.int64) << 32 | nodes << 1


def _cosine_similarities(candidates: np.ndarray, queries: np.ndarray) -> np.ndarray:
    return np.matmul(candidates, queries[:, :, None])[:, :, 0]


def _assign_nodes(
    batch: np.ndarray,
    nearest_nodes: np.ndarray,
    cosines: np.ndarray,
    n_nodes: int,
    join_cosine: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's node id and whether it creates that node. Nodes created earlier in the batch can be reused."""
    assignments = nearest_nodes.copy()
    is_new = cosines < join_cosine
    is_similar = np.tril(batch @ batch.T >= join_cosine, -1)
    for row in np.flatnonzero(is_new):
        representatives = np.flatnonzero(is_similar[row] & is_new)
        if len(representatives):
            assignments[row], is_new[row] = assignments[representatives[0]], False
        else:
            assignments[row], n_nodes = n_nodes, n_nodes + 1
    return assignments, is_new


def _link_new_nodes(
    graph: HnswGraph,
    new_nodes: np.ndarray,
    neighbors: np.ndarray,
    cosines: np.ndarray,
    degree: int,
    beam: int,
) -> None:
    """Link new nodes to the best candidates among their search results and each other, then add the reverse edges."""
    edges = graph.layers[0]
    batch_cosines = graph.vectors[new_nodes] @ graph.vectors[new_nodes].T
    np.fill_diagonal(batch_cosines, -np.inf)
    candidates = np.hstack([neighbors, np.broadcast_to(new_nodes, batch_cosines.shape)])
    selected = _select_diverse_neighbors(
        graph.vectors, candidates, np.hstack([cosines, batch_cosines]), degree, beam
    )
    edges[new_nodes, : selected.shape[1]] = selected

    rows, columns = np.nonzero(selected != NO_NODE)
    sources = new_nodes[rows]
    targets = selected[rows, columns]
    missing_reverse = np.flatnonzero((edges[targets] != sources[:, None]).all(1))
    missing_reverse = missing_reverse[
        np.argsort(targets[missing_reverse], kind="stable")
    ]
    unique_targets, offsets, counts = np.unique(
        targets[missing_reverse], return_index=True, return_counts=True
    )
    for count in np.unique(counts):
        group = np.flatnonzero(counts == count)
        for chunk in np.array_split(group, 1 + len(group) // _MAX_BATCH_SIZE):
            _add_edges(
                graph,
                unique_targets[chunk],
                sources[missing_reverse[offsets[chunk, None] + np.arange(count)]],
            )


def _add_edges(graph: HnswGraph, nodes: np.ndarray, new_neighbors: np.ndarray) -> None:
    edges = graph.layers[0]
    max_degree = edges.shape[1]
    merged = np.sort(np.hstack([edges[nodes], new_neighbors]))[:, ::-1]
    edges[nodes] = merged[:, :max_degree]
    needs_pruning = merged[:, max_degree] != NO_NODE
    nodes = nodes[needs_pruning]
    merged = merged[needs_pruning]
    cosines = np.where(
        merged == NO_NODE,
        -np.inf,
        _cosine_similarities(graph.vectors.take(merged, 0), graph.vectors[nodes]),
    )
    edges[nodes] = _select_diverse_neighbors(
        graph.vectors, merged, cosines, max_degree, merged.shape[1]
    )


def _select_diverse_neighbors(
    vectors: np.ndarray,
    candidates: np.ndarray,
    cosines: np.ndarray,
    k: int,
    max_candidates: int,
) -> np.ndarray:
    """Select ``k`` of each row's nearest candidates, preferring those not occluded by a nearer selected neighbor."""
    order = np.argsort(-cosines, kind="stable")[:, :max_candidates]
    candidates = np.take_along_axis(candidates, order, 1)
    cosines = np.take_along_axis(cosines, order, 1)
    candidate_vectors = vectors.take(candidates, 0)
    occludes = np.triu(
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > cosines[:, None, :],
        1,
    )
    is_occluded = np.isneginf(cosines)
    for rank in range(candidates.shape[1]):
        is_occluded |= occludes[:, rank] & ~is_occluded[:, rank, None]
    selected_idx = np.argsort(is_occluded, kind="stable")[:, :k]
    return np.take_along_axis(
        np.where(np.isneginf(cosines), NO_NODE, candidates), selected_idx, 1
    )
