"""HNSW-indexed vector shards: range search, recall-based beam width tuning, and exact candidate verification."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from winnowry.llm.batches import to_list_array, concat_ranges, run_bounds
from winnowry.llm.hnsw import NO_NODE, HnswGraph, build_graph

_CELLS_PER_BLOCK = 1 << 20
_QUERY_BATCH_SIZE = 512
# Graphs use single precision. This margin prevents rounding errors from dropping a match.
_COSINE_MARGIN = 1e-4


@dataclass(frozen=True)
class GraphSearchConfig:
    """Graph search settings. Two vectors match if their cosine similarity is at least ``min_cosine``.

    The beam width starts at ``beam`` and doubles until two samples of ``audit_queries`` queries both reach
    ``min_recall``. A shard holds about ``shard_rows`` vectors, or fewer if they would exceed ``shard_bytes``.
    """

    min_cosine: float = 0.95
    min_recall: float = 0.99
    audit_queries: int = 256
    beam: int = 32
    build_beam: int = 48
    degree: int = 16
    shard_rows: int = 65_536
    shard_bytes: int = 32 * 1024 * 1024
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.min_cosine <= 1
            and self.min_recall <= 1
            and self.degree > 1
            and self.beam > 0
        ):
            raise ValueError(
                "Cosine and recall must lie between 0 and 1, the degree above 1 and the beam above 0."
            )


def to_unit_vectors(column: pa.ChunkedArray) -> np.ndarray:
    vectors = (
        column.combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(column), -1)
        .astype(np.float64)
    )
    # Scale by the largest component first so that the squares cannot overflow or underflow.
    vectors /= np.abs(vectors).max(1, keepdims=True)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors


def index_shard(rows: pa.Table, config: GraphSearchConfig) -> pa.Table:
    """Build the graph and add ``node`` and ``edges``. A node's first member stores its edges, lowest layer first."""
    rows = rows.sort_by("draw")
    vectors = to_unit_vectors(rows["vector"]).astype(np.float32)
    graph, node_ids = build_graph(
        vectors, config.degree, config.build_beam, config.min_cosine
    )
    representatives = np.unique(node_ids, return_index=True)[1]
    source_rows = np.concatenate(
        [
            np.repeat(representatives[: len(layer)], layer.shape[1])
            for layer in graph.layers
        ]
    )
    order = np.argsort(source_rows, kind="stable")
    edges = to_list_array(
        source_rows[order], np.concatenate(graph.layers).ravel()[order], len(rows)
    )
    return rows.append_column("node", pa.array(node_ids)).append_column("edges", edges)


class IndexedShard:
    """The output of ``index_shard``, sorted so that each node's members are contiguous, representative first."""

    def __init__(self, rows: pa.Table, config: GraphSearchConfig):
        self.search = config
        n_edges = rows["edges"].combine_chunks().value_lengths().to_numpy()
        order = np.lexsort([rows["draw"].to_numpy(), -n_edges, rows["node"].to_numpy()])
        rows = rows.take(order)
        self.ids, self.copies, self.node_of = (
            rows[name].to_numpy() for name in ("vec_id", "copies", "node")
        )
        self.vectors = to_unit_vectors(rows["vector"])
        _, self._firsts, self.sizes = np.unique(
            self.node_of, return_index=True, return_counts=True
        )

        edges = (
            rows["edges"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, 2 * config.degree)
        )
        n_levels = n_edges[order][self._firsts] // edges.shape[1]
        levels = concat_ranges(np.zeros_like(n_levels), n_levels)
        centers = self.vectors[self._firsts]
        self.graph = HnswGraph(
            centers.astype(np.float32),
            [edges[levels == level] for level in range(n_levels.max())],
        )

        # A query can match a member only if its angle to the center is at most the threshold angle plus the node radius.
        radius_cosines = np.minimum.reduceat(
            np.einsum("ij,ij->i", self.vectors, centers[self.node_of]), self._firsts
        )
        self._reach = (
            np.cos(
                np.arccos(np.clip(radius_cosines, -1, 1)) + math.acos(config.min_cosine)
            )
            - _COSINE_MARGIN
        )

    def __len__(self) -> int:
        return len(self.ids)

    def members(self, nodes: np.ndarray) -> np.ndarray:
        return concat_ranges(self._firsts[nodes], self.sizes[nodes])

    def nodes_in_reach(
        self, queries: np.ndarray, beam: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield candidate (query, node) pairs. Queries whose hits fill over half the beam are retried with a wider one."""
        pending = np.arange(len(queries))
        while len(pending):
            retry_ids = []
            batch_size = max(1, min(_QUERY_BATCH_SIZE, _CELLS_PER_BLOCK // beam))
            for query_ids in np.split(
                pending, range(batch_size, len(pending), batch_size)
            ):
                nodes, cosines = self.graph.search(
                    queries[query_ids].astype(np.float32), beam
                )
                in_range = (nodes != NO_NODE) & (cosines >= self._reach[nodes])
                is_saturated = (2 * in_range.sum(1) > beam) & (beam < len(self.sizes))
                retry_ids.append(query_ids[is_saturated])
                rows, cols = np.nonzero(in_range & ~is_saturated[:, None])
                yield query_ids[rows], nodes[rows, cols]
            pending = np.concatenate(retry_ids)
            beam = 4 * beam

    def audited_beam(self, queries: np.ndarray) -> tuple[int, float]:
        """Return the first beam width that meets the recall target against brute force, and its measured recall.

        Recall is measured on two query sets. The first is a sample of the real queries. Since few of those may have
        a match, the second is a sample of the shard's own vectors, perturbed to lie just within the threshold.
        """
        rng = np.random.default_rng(self.search.seed)
        query_sets = [
            self._sample(queries, rng),
            self._displace(self._sample(self.vectors, rng), rng),
        ]
        beam = self.search.beam
        while True:
            recall = min(self._recall(query_set, beam) for query_set in query_sets)
            if recall >= self.search.min_recall or beam >= len(self.sizes):
                return beam, recall
            beam *= 2

    def _sample(self, vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        return rng.choice(
            vectors, min(len(vectors), self.search.audit_queries), replace=False
        )

    def _displace(self, vectors: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        if vectors.shape[1] == 1:
            return vectors
        orthogonal = rng.standard_normal(vectors.shape)
        orthogonal -= vectors * (orthogonal * vectors).sum(1, keepdims=True)
        angle = 0.99 * math.acos(self.search.min_cosine)
        return math.cos(angle) * vectors + math.sin(
            angle
        ) * orthogonal / np.linalg.norm(orthogonal, axis=1, keepdims=True)

    def _recall(self, queries: np.ndarray, beam: int) -> float:
        """Return the mean per-query recall over the queries that have at least one true match."""
        retrieved = np.zeros((len(queries), len(self.sizes)), bool)
        for query_ids, nodes in self.nodes_in_reach(queries, beam):
            retrieved[query_ids, nodes] = True
        n_true = np.zeros(len(queries))
        n_retrieved = np.zeros(len(queries))
        for rows, is_match in _blockwise_matches(
            queries, self.vectors, self.search.min_cosine
        ):
            n_true[rows], n_retrieved[rows] = is_match.sum(1), (
                is_match & retrieved[rows][:, self.node_of]
            ).sum(1)
        return (
            float(np.mean(n_retrieved[n_true > 0] / n_true[n_true > 0]))
            if n_true.any()
            else 1.0
        )


def find_candidate_pairs(
    query_shard: IndexedShard, target_shard: IndexedShard, beam: int
) -> np.ndarray:
    """Search the target shard's graph with every vector of the query shard, and return the distinct node pairs."""
    hits = target_shard.nodes_in_reach(query_shard.vectors, beam)
    packed_pairs = [
        np.unique(query_shard.node_of[query_ids] << 32 | nodes)
        for query_ids, nodes in hits
    ]
    return np.column_stack(np.divmod(np.unique(np.concatenate(packed_pairs)), 1 << 32))


def verify_candidate_pairs(
    left: IndexedShard, right: IndexedShard, pairs: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of member pairs that match in double precision. The node ``pairs`` must be sorted and distinct."""
    for start, end in run_bounds(pairs[:, 0]):
        left_members = left.members(pairs[start, :1])
        right_members = right.members(pairs[start:end, 1])
        for rows, is_match in _blockwise_matches(
            left.vectors[left_members],
            right.vectors[right_members],
            left.search.min_cosine,
        ):
            left_indices, right_indices = np.nonzero(is_match)
            yield left_members[rows][left_indices], right_members[right_indices]


def _blockwise_matches(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> Iterator[tuple[slice, np.ndarray]]:
    block_size = max(1, _CELLS_PER_BLOCK // len(right))
    for start in range(0, len(left), block_size):
        rows = slice(start, start + block_size)
        yield rows, left[rows] @ right.T >= min_cosine
