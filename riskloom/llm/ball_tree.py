"""Exact maximum inner-product search within one shard, by branch and bound (Ram and Gray, 2012).

For a query q, the score of any point in a ball is at most dot(q, centre) + |q| * radius. Balls are
visited in descending order of this upper bound, and are pruned for a query when the bound is below
its current kth score. Queries traverse the tree in batches, so each step is one matrix product.
"""

import heapq
from dataclasses import dataclass
from itertools import count

import numpy as np

LOWEST = int(np.iinfo(np.int64).min)
HIGHEST = int(np.iinfo(np.int64).max)

# Relative margin added to the bounds, well above any floating-point rounding error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ball:
    """A ball tree node with children in `halves` or, for a leaf, point indices in `rows`."""

    centre: np.ndarray
    radius: float
    halves: tuple["Ball", ...] = ()
    rows: np.ndarray | None = None


def build_tree(
    points: np.ndarray, leaf_size: int, rows: np.ndarray | None = None
) -> Ball:
    """Build a ball tree by splitting at the median along the axis between two distant points.

    The tree stays balanced even with duplicate points.
    """
    rows = np.arange(len(points)) if rows is None else rows
    node_points = points[rows]
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    radius = distances.max() + _ROUNDING_TOLERANCE * (
        distances.max() + np.linalg.norm(centre)
    )
    if len(rows) <= leaf_size:
        return Ball(centre, radius, rows=rows)
    pivot_a = node_points[distances.argmax()]
    pivot_b = node_points[np.linalg.norm(node_points - pivot_a, axis=1).argmax()]
    splits = np.array_split(rows[np.argsort(node_points @ (pivot_a - pivot_b))], 2)
    return Ball(
        centre, radius, tuple(build_tree(points, leaf_size, split) for split in splits)
    )


class TopKSearch:
    """Top-k search for a batch of queries. Vector components are integers stored as doubles.

    Each query's results are initialised with k copies of its lower bound (`floor`): the kth
    (score, id) found in other shards. `scored_pairs` counts the inner products computed after
    pruning.
    """

    def __init__(
        self,
        query_ids: np.ndarray,
        queries: np.ndarray,
        floor_scores: np.ndarray,
        floor_ids: np.ndarray,
        k: int,
    ) -> None:
        self.query_ids = query_ids
        self.queries = queries
        self.k = k
        self.norms = np.linalg.norm(queries, axis=1)
        self.floor = floor_scores[:, None], floor_ids[:, None]
        self.scores, self.ids = (values.repeat(k, axis=1) for values in self.floor)
        self.scored_pairs = 0

    def run(
        self, root: Ball, ids: np.ndarray, points: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, id and score of each top-k point that outranks its `floor`."""
        all_queries = np.arange(len(self.queries))
        seeded_by_leaf = {}
        for leaf, query_idx in self._most_promising_leaves(root, all_queries):
            self._offer(query_idx, ids[leaf.rows], points[leaf.rows])
            seeded_by_leaf[id(leaf)] = query_idx

        tiebreaker = count()
        frontier = [
            (0.0, next(tiebreaker), root, all_queries, self._bounds(root, all_queries))
        ]
        while frontier:
            *_, ball, query_idx, bounds = heapq.heappop(frontier)
            query_idx = query_idx[bounds >= self.scores[query_idx, -1]]
            if id(ball) in seeded_by_leaf:
                query_idx = np.setdiff1d(
                    query_idx, seeded_by_leaf[id(ball)], assume_unique=True
                )
            if not len(query_idx):
                continue
            if not ball.halves:
                self._offer(query_idx, ids[ball.rows], points[ball.rows])
            for child in ball.halves:
                bounds = self._bounds(child, query_idx)
                heapq.heappush(
                    frontier,
                    (-bounds.max(), next(tiebreaker), child, query_idx, bounds),
                )

        above_floor = _ranks_higher(self.scores, self.ids, *self.floor)
        return (
            np.nonzero(above_floor)[0],
            self.ids[above_floor],
            self.scores[above_floor],
        )

    def _bounds(self, ball: Ball, query_idx: np.ndarray) -> np.ndarray:
        bounds = (
            self.queries[query_idx] @ ball.centre + self.norms[query_idx] * ball.radius
        )
        return np.maximum(bounds, LOWEST)

    def _most_promising_leaves(self, ball: Ball, query_idx: np.ndarray) -> list[tuple]:
        """Greedily route each query to a leaf by upper bound, to raise its kth score early."""
        if not len(query_idx):
            return []
        if not ball.halves:
            return [(ball, query_idx)]
        left, right = ball.halves
        goes_left = self._bounds(left, query_idx) >= self._bounds(right, query_idx)
        return [
            *self._most_promising_leaves(left, query_idx[goes_left]),
            *self._most_promising_leaves(right, query_idx[~goes_left]),
        ]

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, points: np.ndarray
    ) -> None:
        """Merge a leaf's points into the top k of the given queries, excluding self-matches."""
        is_self_match = self.query_ids[query_idx, None] == ids
        scores = np.where(is_self_match, LOWEST, self._exact_scores(query_idx, points))
        ids = np.where(is_self_match, HIGHEST, ids)
        self.scored_pairs += scores.size

        improves = _ranks_higher(
            scores, ids, self.scores[query_idx, -1:], self.ids[query_idx, -1:]
        ).any(axis=1)
        query_idx = query_idx[improves]
        scores = np.hstack([self.scores[query_idx], scores[improves]])
        ids = np.hstack([self.ids[query_idx], ids[improves]])
        top_k = np.lexsort((ids, ~scores))[:, : self.k]
        self.scores[query_idx] = np.take_along_axis(scores, top_k, axis=1)
        self.ids[query_idx] = np.take_along_axis(ids, top_k, axis=1)

    def _exact_scores(self, query_idx: np.ndarray, points: np.ndarray) -> np.ndarray:
        """Compute inner products, falling back to Python ints as doubles are exact only to 2^53."""
        if self.norms[query_idx].max() * np.linalg.norm(points, axis=1).max() < 2**52:
            return (self.queries[query_idx] @ points.T).astype(np.int64)
        to_int = np.frompyfunc(int, 1, 1)
        return (
            (to_int(self.queries[query_idx]) @ to_int(points).T)
            .clip(LOWEST, HIGHEST)
            .astype(np.int64)
        )


def _ranks_higher(
    scores: np.ndarray, ids: np.ndarray, ref_scores: np.ndarray, ref_ids: np.ndarray
):
    return (scores > ref_scores) | ((scores == ref_scores) & (ids < ref_ids))
