"""A vantage-point tree for batched maximum inner product search.

The inner product is not a metric. Adding one dimension maps all vectors onto a sphere, where the
maximum inner product corresponds to the minimum Euclidean distance (Bachrach et al., 2014) and the
triangle inequality applies (Yianilos, 1993).
"""

from dataclasses import dataclass

import numpy as np

# Floating-point tolerances for unit-sphere distances and cosine similarities.
_DISTANCE_TOLERANCE = 1e-6
_COSINE_TOLERANCE = 1e-12


@dataclass(frozen=True)
class _Node:
    """A node over rows ``start:stop``; ``inner`` rows are within ``radius`` of the vantage point."""

    start: int
    stop: int
    vantage: np.ndarray | None = None
    radius: float = 0.0
    inner: "_Node | None" = None
    outer: "_Node | None" = None


class VantagePointTree:
    """An index of finite, non-zero vectors with the same dimension and unique ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_size: int):
        scaled = vectors / np.abs(vectors).max()
        scaled /= np.linalg.norm(scaled, axis=1).max()
        extra_dim = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        self.ids = ids
        self.vectors = vectors
        self.points = np.column_stack([scaled, extra_dim])
        self.order = np.argsort(ids)
        self.root = self._build(0, len(ids), leaf_size)

    def _build(self, start: int, stop: int, leaf_size: int) -> _Node:
        if stop - start <= leaf_size:
            return _Node(start, stop)
        rows = self.order[start:stop]
        # The row farthest from the parent's vantage point is on the boundary, where distances vary most.
        vantage = self.points[rows[-1]]
        distances = _cosine_to_euclidean(self.points[rows] @ vantage)
        distance_order = np.argsort(distances, kind="stable")
        rows[:] = rows[distance_order]
        middle = (start + stop) // 2
        children = self._build(start, middle, leaf_size), self._build(
            middle, stop, leaf_size
        )
        return _Node(
            start, stop, vantage, distances[distance_order[middle - start]], *children
        )


class TreeSearch:
    """Finds each query's top ``k`` neighbours as ``scores`` and ``ids``, excluding self-matches.

    A subtree is pruned if ``relaxation`` times its distance lower bound exceeds the current k-th
    best distance; a value of 1 gives exact search. Unfilled result slots have a score of ``-inf``.
    """

    def __init__(
        self,
        tree: VantagePointTree,
        ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._query_ids = ids
        self._queries = queries
        self._k, self._relaxation = k, relaxation
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        self._points = np.pad(unit_vectors, [(0, 0), (0, 1)])
        self._cosines = np.full((len(ids), k), -np.inf)
        self._homes = np.empty(len(ids), np.int64)
        self.scores = np.full((len(ids), k), -np.inf)
        self.ids = np.zeros((len(ids), k), np.int64)
        self.comparisons = 0
        self._scan_homes(tree.root, np.arange(len(ids)))
        self._explore(tree.root, np.arange(len(ids)))

    def _scan_homes(self, node: _Node, query_indices: np.ndarray) -> None:
        """Scan the leaf containing each query first to get a tight initial pruning bound."""
        if node.vantage is None:
            self._homes[query_indices] = node.start
            self._scan(node, query_indices)
        elif len(query_indices):
            is_inside = (
                _cosine_to_euclidean(self._points[query_indices] @ node.vantage)
                < node.radius
            )
            self._scan_homes(node.inner, query_indices[is_inside])
            self._scan_homes(node.outer, query_indices[~is_inside])

    def _explore(self, node: _Node, query_indices: np.ndarray) -> None:
        if node.vantage is None:
            self._scan(node, query_indices[self._homes[query_indices] != node.start])
        elif len(query_indices):
            signed_distance = (
                _cosine_to_euclidean(self._points[query_indices] @ node.vantage)
                - node.radius
            )
            for child, lower_bound in (
                (node.inner, signed_distance),
                (node.outer, -signed_distance),
            ):
                search_radius = _cosine_to_euclidean(self._cosines[query_indices, -1])
                self._explore(
                    child,
                    query_indices[
                        self._relaxation * (lower_bound - _DISTANCE_TOLERANCE)
                        <= search_radius
                    ],
                )

    def _scan(self, leaf: _Node, query_indices: np.ndarray) -> None:
        rows = self._tree.order[leaf.start : leaf.stop]
        self.comparisons += len(query_indices) * len(rows)
        cosines = self._points[query_indices] @ self._tree.points[rows].T
        cosines[self._query_ids[query_indices, None] == self._tree.ids[rows]] = -np.inf
        threshold = self._cosines[query_indices, -1:]
        if len(rows) >= self._k and np.isinf(threshold).any():
            threshold = np.maximum(
                threshold, np.partition(cosines, -self._k, axis=1)[:, -self._k, None]
            )
        query_pos, row_pos = np.nonzero(cosines > threshold - _COSINE_TOLERANCE)
        if len(query_pos):
            self._admit(
                query_indices[query_pos], rows[row_pos], cosines[query_pos, row_pos]
            )

    def _admit(
        self, query_indices: np.ndarray, rows: np.ndarray, cosines: np.ndarray
    ) -> None:
        """Score candidate pairs on the original vectors and merge them into the current top k."""
        # Matmul rounding depends on position. A fixed summation order gives equal vectors equal scores.
        scores = np.zeros(len(rows))
        for query_coords, vector_coords in zip(
            self._queries.T, self._tree.vectors.T, strict=True
        ):
            scores += query_coords[query_indices] * vector_coords[rows]
        unique_queries = np.unique(query_indices)
        query_keys = np.concatenate([np.repeat(unique_queries, self._k), query_indices])
        result_arrays = self.scores, self.ids, self._cosines
        merged = [
            np.concatenate([array[unique_queries].ravel(), new_values])
            for array, new_values in zip(
                result_arrays, (scores, self._tree.ids[rows], cosines), strict=True
            )
        ]
        order = np.lexsort((merged[1], -merged[0], query_keys))
        top_k = order[
            np.searchsorted(query_keys[order], unique_queries)[:, None]
            + np.arange(self._k)
        ]
        for array, values in zip(result_arrays, merged, strict=True):
            array[unique_queries] = values[top_k]


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
