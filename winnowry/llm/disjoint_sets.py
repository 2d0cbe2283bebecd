"""Vectorized union-find, used within a task to reduce its edges to at most one per node."""

import numpy as np


class DisjointSets:
    """Disjoint sets over the integers in ``range(size)``. The root of each set is its smallest member."""

    def __init__(self, size: int):
        self._parent = np.arange(size)

    def find(self, nodes: np.ndarray) -> np.ndarray:
        roots = self._parent[nodes]
        while not np.array_equal(parents := self._parent[roots], roots):
            self._parent[nodes] = roots = parents
        return roots

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        while len(left):
            left, right = self.find(left), self.find(right)
            is_disjoint = left != right
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(
                self._parent, np.maximum(left, right), np.minimum(left, right)
            )

    def roots(self) -> np.ndarray:
        return self.find(np.arange(len(self._parent)))
