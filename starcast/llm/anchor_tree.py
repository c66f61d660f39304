"""Prune candidates by propagating score bounds along a spanning tree of anchors.

By the Cauchy-Schwarz inequality, the score of a candidate x against an anchor is within
|anchor - parent| * |x| of its score against the anchor's parent. Each anchor therefore derives
per-candidate bounds from its parent and rescores only the candidates whose bounds overlap the query
range. Rescoring tightens the bounds to the exact score, which the anchor's children then start from.
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np

from starcast.llm.vector_blocks import MAX_SCORE, IntegerVectors

# Building a tree takes time quadratic in its size, and traversing it takes memory linear in its depth.
ANCHORS_PER_TREE = 256
# Each edge length is padded by this fraction of its two anchors' norms, well above any rounding error.
ROUNDING_TOLERANCE = 1e-9


class ScoreBounds:
    """The ``lower`` and ``upper`` bounds on one anchor's score against each candidate."""

    def __init__(
        self,
        anchor: np.ndarray,
        candidates: IntegerVectors,
        lower: np.ndarray,
        upper: np.ndarray,
    ) -> None:
        self._anchor = anchor
        self._candidates = candidates
        self.lower, self.upper = lower, upper

    def within(
        self, eligible: np.ndarray, low: float, high: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and exact scores of the ``eligible`` candidates that score in ``[low, high]``."""
        indices = np.flatnonzero(eligible & (self.upper >= low) & (self.lower <= high))
        scores = self._candidates.products(indices, self._anchor)
        self.lower[indices] = self.upper[indices] = scores
        in_range = (scores >= low) & (scores <= high)
        return indices[in_range], scores[in_range]


def build_spanning_forest(
    anchors: np.ndarray, anchors_per_tree: int = ANCHORS_PER_TREE
) -> tuple[np.ndarray, np.ndarray]:
    """Build a minimum spanning tree over each consecutive batch of ``anchors_per_tree`` rows.

    Returns the row indices in depth-first order, and each row's parent position in that order (-1 for a root).
    """
    order, parents = [], []
    for start in range(0, len(anchors), anchors_per_tree):
        children = _minimum_spanning_tree(
            anchors[start : start + anchors_per_tree].astype(np.float64)
        )
        stack = [(0, -1)]
        while stack:
            node, parent = stack.pop()
            stack += [(child, len(order)) for child in children[node]]
            order.append(start + node)
            parents.append(parent)
    return np.array(order), np.array(parents, np.int32)


def iter_score_bounds(
    anchors: np.ndarray, parents: np.ndarray, candidates: IntegerVectors
) -> Iterator[ScoreBounds]:
    """Yield each anchor's bounds in ``build_spanning_forest`` order, caching them only while children need them."""
    remaining_children = Counter(parents.tolist())
    cached_bounds = {}
    for index, (anchor, parent) in enumerate(
        zip(anchors, parents.tolist(), strict=True)
    ):
        anchor_vec = anchor.astype(np.float64)
        # A root uses the zero vector as its parent, against which every candidate scores zero.
        parent_vec = (
            anchors[parent].astype(np.float64)
            if parent >= 0
            else np.zeros_like(anchor_vec)
        )
        lower, upper = cached_bounds.get(parent, (0, 0))
        edge_length = np.linalg.norm(anchor_vec - parent_vec) + ROUNDING_TOLERANCE * (
            np.linalg.norm(anchor_vec) + np.linalg.norm(parent_vec)
        )
        margins = edge_length * candidates.norms
        bounds = ScoreBounds(anchor, candidates, lower - margins, upper + margins)
        yield bounds
        remaining_children[parent] -= 1
        if not remaining_children[parent]:
            cached_bounds.pop(parent, None)
        if remaining_children[index]:
            cached_bounds[index] = bounds.lower, bounds.upper


def select_top_k_candidates(
    bounds: ScoreBounds, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a superset of the top ``k`` eligible candidates: those scoring at least the k-th highest lower bound."""
    lower = bounds.lower[eligible]
    threshold = np.partition(lower, -k)[-k] if len(lower) > k else -np.inf
    return bounds.within(eligible, threshold, MAX_SCORE)


def _minimum_spanning_tree(points: np.ndarray) -> list[list[int]]:
    """Run Prim's algorithm from the first point and return the children of each point."""
    squared_norms = np.square(points).sum(axis=1)
    distances = squared_norms[:, None] + squared_norms - 2 * points @ points.T
    children = [[] for _ in points]
    min_distances = np.full(len(points), np.inf)
    nearest = np.zeros(len(points), np.int64)
    is_unvisited, node = np.ones(len(points), bool), 0
    for _ in range(len(points) - 1):
        is_unvisited[node], min_distances[node] = False, np.inf
        is_closer = is_unvisited & (distances[node] < min_distances)
        min_distances[is_closer], nearest[is_closer] = distances[node, is_closer], node
        node = int(min_distances.argmin())
        children[nearest[node]].append(node)
    return children
