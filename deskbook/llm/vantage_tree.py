"""A vantage-point tree for batched maximum inner product search (MIPS) over one shard of vectors.

Inner products do not satisfy the triangle inequality, so MIPS is reduced to nearest-neighbour search (Neyshabur and
Srebro, 2015). Vectors are scaled into the unit ball and given an extra coordinate that lifts them onto the unit sphere.
The vector with the largest inner product is then the one with the smallest Euclidean distance to the normalized query.
The tree is built in this transformed space.
"""

import io
from typing import NamedTuple, Self

import numpy as np

LEAF_SIZE = 128

# Floating-point tolerances. Distances need a larger one because they are square roots of cosine differences.
_COSINE_TOLERANCE = 1e-12
_DISTANCE_TOLERANCE = 1e-6


class VantageTree(NamedTuple):
    """An array-backed VP-tree with rows in tree order. Node n splits at the median distance from its vantage point.

    The inner child is node 2n + 1 and the outer child is node 2n + 2. `shells[n]` holds each child's minimum and
    maximum distance from the vantage point.
    """

    ids: np.ndarray
    vectors: np.ndarray
    vantages: np.ndarray
    shells: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray) -> Self:
        points = _lift_to_unit_sphere(vectors)
        order = np.argsort(ids, kind="stable")
        n_internal = (1 << ((len(ids) - 1) // LEAF_SIZE).bit_length()) - 1
        vantage_points = np.empty((n_internal, points.shape[1]))
        shells = np.empty((n_internal, 2, 2))
        ranges = [(0, len(ids))]
        for node in range(n_internal):
            start, end = ranges[node]
            node_points = points[order[start:end]]
            mid = (end - start) // 2
            # Pick the point farthest from the centroid: peripheral points give the widest spread of distances.
            vantage_points[node] = node_points[
                np.argmin(node_points @ node_points.mean(axis=0))
            ]
            distances = _cosine_to_euclidean(node_points @ vantage_points[node])
            distance_order = np.argsort(distances, kind="stable")
            order[start:end] = order[start:end][distance_order]
            shells[node] = distances[distance_order[[0, mid - 1, mid, -1]]].reshape(
                2, 2
            )
            ranges += [(start, start + mid), (start + mid, end)]
        return cls(ids[order], vectors[order], vantage_points, shells)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, **self._asdict())
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(**np.load(io.BytesIO(data)))


class TreeSearch:
    """Finds the top `k` rows by inner product for each query, excluding rows with the query's own id.

    A subtree is pruned if its triangle-inequality lower bound, scaled by `relaxation`, exceeds the current k-th best
    distance. A relaxation of 1 gives exact results. `n_compared` counts the query-row pairs evaluated.
    """

    def __init__(
        self,
        tree: VantageTree,
        query_ids: np.ndarray,
        queries: np.ndarray,
        k: int,
        relaxation: float,
    ):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._relaxation = relaxation
        self._points = _lift_to_unit_sphere(tree.vectors)
        scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
        self._directions = np.pad(
            scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
        )
        # Top-k cosines per query, with the smallest in column 0.
        self._best = np.full((len(queries), k), -np.inf)
        self._seen: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.n_compared = 0

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query ids, row ids and inner products, at most k per query. Ties are broken by the smaller row id."""
        self._visit(0, 0, len(self._points), np.arange(len(self._queries)))
        query_idx, row_idx, cosines = map(np.concatenate, zip(*self._seen))
        is_candidate = cosines >= self._best[query_idx, 0] - _COSINE_TOLERANCE
        query_idx = query_idx[is_candidate]
        row_idx = row_idx[is_candidate]
        # Sum in coordinate order so that identical vectors get exactly the same score in every shard.
        scores = np.zeros(len(query_idx))
        for query_values, row_values in zip(
            self._queries.T.copy(), self._tree.vectors.T.copy()
        ):
            scores += query_values[query_idx] * row_values[row_idx]
        order = np.lexsort((self._tree.ids[row_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order])
            < self._k
        ]
        return (
            self._query_ids[query_idx[top_k]],
            self._tree.ids[row_idx[top_k]],
            scores[top_k],
        )

    def _visit(self, node: int, start: int, end: int, query_idx: np.ndarray) -> None:
        if node >= len(self._tree.vantages):
            self._compare(start, end, query_idx)
            return
        distances = _cosine_to_euclidean(
            self._directions[query_idx] @ self._tree.vantages[node]
        )
        lower_bounds = [
            self._gap(distances, *shell) for shell in self._tree.shells[node]
        ]
        offsets = (start, (start + end) // 2, end)
        outer_first = lower_bounds[1] < lower_bounds[0]
        # Three passes let every query visit its closer child first while keeping query batches large.
        for child, query_mask in ((0, ~outer_first), (1, True), (0, outer_first)):
            in_range = lower_bounds[
                child
            ] - _DISTANCE_TOLERANCE <= _cosine_to_euclidean(self._best[query_idx, 0])
            if (active_idx := query_idx[query_mask & in_range]).size:
                self._visit(
                    2 * node + 1 + child, offsets[child], offsets[child + 1], active_idx
                )

    def _gap(
        self, distances: np.ndarray, min_radius: float, max_radius: float
    ) -> np.ndarray:
        """Return the relaxed lower bound on the distance to a shell's rows, given query distances to its centre.

        For a distant query, all rows of a small shell are almost equidistant, so scaling the bound would prune the
        best of them. The bound is therefore capped at what dividing the shell's radius by `relaxation` would give.
        """
        relaxed = (
            np.maximum(min_radius - distances, distances - max_radius)
            * self._relaxation
        )
        return np.where(
            distances > max_radius,
            np.minimum(relaxed, distances - max_radius / self._relaxation),
            relaxed,
        )

    def _compare(self, start: int, end: int, query_idx: np.ndarray) -> None:
        cosines = self._directions[query_idx] @ self._points[start:end].T
        is_not_self = self._query_ids[query_idx, None] != self._tree.ids[start:end]
        cosines[~is_not_self] = -np.inf
        self._best[query_idx] = np.partition(
            np.hstack([self._best[query_idx], cosines]), -self._k, axis=1
        )[:, -self._k :]
        hit_queries, hit_rows = np.nonzero(
            is_not_self & (cosines >= self._best[query_idx, :1] - _COSINE_TOLERANCE)
        )
        self._seen.append(
            (query_idx[hit_queries], start + hit_rows, cosines[hit_queries, hit_rows])
        )
        self.n_compared += cosines.size


def _lift_to_unit_sphere(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max()
    scaled /= np.linalg.norm(scaled, axis=1).max()
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled * scaled).sum(axis=1), 0))]
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))
