"""KD-tree for maximum inner product search over one shard of arbitrary-precision integer vectors."""

import heapq
from itertools import count
from typing import NamedTuple

import numpy as np

NO_SCORE = -np.inf

# Conservative bound below which float64 represents every integer, and so every integer sum, exactly.
_FLOAT64_EXACT_LIMIT = 2**52


class _Node(NamedTuple):
    """A minimum bounding box with either two children or, for a leaf, its points' sorted row indices.

    `corners` holds the upper corner followed by the lower corner. `reach` is their maximum absolute coordinate.
    """

    corners: np.ndarray
    reach: float
    children: tuple
    rows: np.ndarray


class KdTree:
    """KD-tree that splits at the median of the widest dimension until leaves have at most `leaf_rows` points."""

    def __init__(self, points: np.ndarray, leaf_rows: int = 128):
        self.points, self.leaf_rows = points, leaf_rows
        self.root = self._node(np.arange(len(points)))
        self.n_scored = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        min_scores: np.ndarray,
        excluded_rows: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top `k` scores, padded with `NO_SCORE`, and their row indices.

        Ties are broken by the lower row index. Each query skips scores below its `min_scores` entry
        and its own row, given in `excluded_rows`. All queries share one best-first traversal, and
        each prunes any node whose upper bound is below its current k-th best score.
        """
        signed_parts = np.hstack([np.maximum(queries, 0), np.minimum(queries, 0)])
        l1_norms = (
            np.abs(queries.astype(np.float64))
            .clip(max=_FLOAT64_EXACT_LIMIT)
            .sum(axis=1)
        )

        def fits_float64(query_ids: np.ndarray, node: _Node) -> bool:
            return float(l1_norms[query_ids].max()) * node.reach < _FLOAT64_EXACT_LIMIT

        all_query_ids = np.arange(len(queries))
        tiebreaker = count()
        if fits_float64(all_query_ids, self.root):
            min_scores = np.clip(
                min_scores, -2 * _FLOAT64_EXACT_LIMIT, 2 * _FLOAT64_EXACT_LIMIT
            ).astype(np.float64)
        else:
            min_scores = min_scores.astype(object)
        scores = np.full((len(queries), k), NO_SCORE, min_scores.dtype)
        rows = np.full((len(queries), k), -1)
        heap = [
            (
                0,
                next(tiebreaker),
                self.root,
                all_query_ids,
                np.full(len(queries), np.inf),
            )
        ]
        while heap:
            _, _, node, query_ids, upper_bounds = heapq.heappop(heap)
            query_ids = query_ids[upper_bounds >= min_scores[query_ids]]
            if not len(query_ids):
                continue
            for child in node.children:
                upper_bounds = _exact_matmul(
                    signed_parts[query_ids],
                    child.corners,
                    fits_float64(query_ids, child),
                )
                heapq.heappush(
                    heap,
                    (
                        -int(upper_bounds.max()),
                        next(tiebreaker),
                        child,
                        query_ids,
                        upper_bounds,
                    ),
                )
            if node.children:
                continue
            leaf_scores = _exact_matmul(
                queries[query_ids],
                self.points[node.rows].T,
                fits_float64(query_ids, node),
            )
            self.n_scored += leaf_scores.size
            is_hit = (leaf_scores >= min_scores[query_ids, None]) & (
                node.rows != excluded_rows[query_ids, None]
            )
            has_hit = is_hit.any(axis=1)
            query_ids, leaf_scores = query_ids[has_hit], np.where(
                is_hit[has_hit], leaf_scores[has_hit], NO_SCORE
            )
            all_scores = np.hstack([scores[query_ids], leaf_scores])
            all_rows = np.hstack(
                [rows[query_ids], np.broadcast_to(node.rows, leaf_scores.shape)]
            )
            top_k = np.lexsort((all_rows, -all_scores))[:, :k]
            scores[query_ids] = np.take_along_axis(all_scores, top_k, 1)
            rows[query_ids] = np.take_along_axis(all_rows, top_k, 1)
            min_scores[query_ids] = np.maximum(
                min_scores[query_ids], scores[query_ids, -1]
            )
        return scores, rows

    def _node(self, rows: np.ndarray) -> _Node:
        points = self.points[rows]
        corners = np.concatenate([points.max(axis=0), points.min(axis=0)])
        high, low = np.split(corners.astype(np.float64), 2)
        max_abs = float(max(high.max(), -low.min()))
        if len(rows) <= self.leaf_rows:
            return _Node(corners, max_abs, (), np.sort(rows))
        middle = len(rows) // 2
        rows = rows[np.argpartition(points[:, (high / 2 - low / 2).argmax()], middle)]
        return _Node(
            corners,
            max_abs,
            (self._node(rows[:middle]), self._node(rows[middle:])),
            rows[:0],
        )


def _exact_matmul(left: np.ndarray, right: np.ndarray, use_float64: bool) -> np.ndarray:
    """Multiply matrices exactly. float64 is faster, so Python integers are used only for nodes that need them."""
    if use_float64:
        return left.astype(np.float64, copy=False) @ right.astype(
            np.float64, copy=False
        )
    to_python_ints = np.frompyfunc(int, 1, 1)
    return to_python_ints(left) @ to_python_ints(right)
