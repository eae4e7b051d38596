"""A KD-tree over one shard of vectors, with best-first top-k search vectorised over a batch of queries."""

import heapq
from itertools import count

import numpy as np

NO_ID = np.iinfo(np.int64).max

# Bounds and scores accumulate rounding error differently, so bounds are relaxed by this relative tolerance.
_ROUNDING_TOLERANCE = 1e-12


class InnerProduct:
    """Inner product similarity metric."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the score matrix, with one row per query and one column per point."""
        return queries @ points.T

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score within a bounding box."""
        half_widths = (high - low) / 2 + _ROUNDING_TOLERANCE * (
            np.abs(high) + np.abs(low)
        )
        return queries @ ((high + low) / 2) + np.abs(queries) @ half_widths


class Euclidean:
    """Negative squared Euclidean distance metric."""

    @staticmethod
    def scores(queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Return the score matrix, with one row per query and one column per point."""
        return -sum(
            np.subtract.outer(query_dim, point_dim) ** 2
            for query_dim, point_dim in zip(queries.T, points.T)
        )

    @staticmethod
    def bounds(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return an upper bound on each query's score within a bounding box."""
        return ((queries - np.clip(queries, low, high)) ** 2).sum(axis=1) * (
            _ROUNDING_TOLERANCE - 1
        )


METRICS = {"inner_product": InnerProduct, "euclidean": Euclidean}


class KdTree:
    """A node with a tight bounding box. Above ``leaf_size`` points it splits at the median of its widest dimension."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int):
        self.low = points.min(axis=0)
        self.high = points.max(axis=0)
        self.children = []
        if len(ids) <= leaf_size:
            self.ids, self.points = ids, points
        else:
            order = np.lexsort([ids, points[:, np.argmax(self.high - self.low)]])
            self.children = [
                KdTree(ids[half], points[half], leaf_size)
                for half in np.array_split(order, 2)
            ]

    def search(
        self,
        queries: np.ndarray,
        query_ids: np.ndarray,
        kth_scores: np.ndarray,
        kth_ids: np.ndarray,
        k: int,
        metric,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each query's top ``k`` points among those that outrank its current kth result, excluding self-matches.

        Returns the query index, point id and score of every match. Nodes are visited in descending order of their best
        upper bound, and a node is pruned for queries whose kth score exceeds their bound. Ties go to the smaller id.
        """
        scores = np.repeat(kth_scores[:, None], k, axis=1)
        ids = np.repeat(kth_ids[:, None], k, axis=1)
        frontier, tiebreaker = [], count()

        def push_node(node: KdTree, active: np.ndarray) -> None:
            bounds = metric.bounds(queries[active], node.low, node.high)
            heapq.heappush(
                frontier, (-bounds.max(), next(tiebreaker), node, active, bounds)
            )

        push_node(self, np.arange(len(queries)))
        while frontier:
            _, _, node, active, bounds = heapq.heappop(frontier)
            if not len(active := active[bounds >= scores[active, -1]]):
                continue
            for child in node.children:
                push_node(child, active)
            if not node.children:
                leaf_scores = metric.scores(queries[active], node.points)
                thresholds = scores[active, -1]
                # A query with no kth score yet needs only the leaf's top k + 1 points, as one may be a self-match.
                unbounded = np.isinf(thresholds)
                cutoff = max(len(node.ids) - k - 1, 0)
                thresholds[unbounded] = np.partition(
                    leaf_scores[unbounded], cutoff, axis=1
                )[:, cutoff]
                rows, columns = np.divmod(
                    np.flatnonzero(leaf_scores >= thresholds[:, None]), len(node.ids)
                )
                _merge_top_k(
                    scores,
                    ids,
                    active[rows],
                    leaf_scores[rows, columns],
                    node.ids[columns],
                    query_ids,
                )
        rows, columns = np.nonzero(
            (scores != kth_scores[:, None]) | (ids != kth_ids[:, None])
        )
        return rows, ids[rows, columns], scores[rows, columns]


def _merge_top_k(scores, ids, rows, new_scores, new_ids, query_ids) -> None:
    """Merge candidates into ``scores`` and ``ids`` in place, keeping each row sorted by descending score."""
    is_better = (new_ids != query_ids[rows]) & (
        (new_scores > scores[rows, -1]) | (new_ids < ids[rows, -1])
    )
    updated_rows, counts = np.unique(rows[is_better], return_counts=True)
    k = scores.shape[1]
    all_scores = np.concatenate([scores[updated_rows].ravel(), new_scores[is_better]])
    all_ids = np.concatenate([ids[updated_rows].ravel(), new_ids[is_better]])
    order = np.lexsort(
        [
            all_ids,
            -all_scores,
            np.concatenate([np.repeat(updated_rows, k), rows[is_better]]),
        ]
    )
    top_k = order[(np.cumsum(counts + k) - counts - k)[:, None] + np.arange(k)]
    scores[updated_rows], ids[updated_rows] = all_scores[top_k], all_ids[top_k]
