"""A hierarchical k-means tree with best-bin-first traversal (Muja and Lowe, "Scalable Nearest Neighbor Algorithms for
High Dimensional Data", 2014), for maximum inner product search.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from starloom.llm.vectors.geometry import k_means, nearest_centre

_ROOT = 0

# A node's best point is expected to outscore its centre by this many standard deviations per level of its subtree.
_SPREAD_MULTIPLIER = 2.0


@dataclass(frozen=True)
class KMeansTree:
    """A k-means tree with integer node ids.

    ``promise`` estimates how much higher than its centre a node's points may score against a unit query.
    """

    centres: np.ndarray
    children: list[range]
    promise: np.ndarray

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return each point's leaf, found by descending to the nearest centre at every level."""
        leaves = np.empty(len(points), np.int64)
        stack = [(_ROOT, np.arange(len(points)))]
        while stack:
            node, rows = stack.pop()
            leaves[rows] = node
            if len(rows) and (children := self.children[node]):
                assignments = nearest_centre(
                    points[rows], self.centres[children.start : children.stop]
                )
                stack += [
                    (child, rows[assignments == i]) for i, child in enumerate(children)
                ]
        return leaves

    def best_bins_first(self, query: np.ndarray) -> Iterator[int]:
        """Yield all leaves in best-bin-first order, keeping unexplored branches in a priority queue."""
        query_norm = np.linalg.norm(query)
        queue = [(0.0, _ROOT)]
        while queue:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                child_slice = slice(children.start, children.stop)
                estimated_scores = (
                    self.centres[child_slice] @ query
                    + query_norm * self.promise[child_slice]
                )
                for entry in zip((-estimated_scores).tolist(), children):
                    heapq.heappush(queue, entry)
            else:
                yield node


def fit_tree(
    sample: np.ndarray, branching_factor: int, leaf_size: int, seed: int
) -> KMeansTree:
    """Recursively split the sample by k-means until each leaf has about ``leaf_size`` points or only identical ones."""
    centres, children, spreads, stack = (
        [sample.mean(axis=0)],
        [range(0)],
        {},
        [(_ROOT, sample)],
    )
    while stack:
        node, points = stack.pop()
        k = min(branching_factor, round(len(points) / leaf_size))
        child_centres = (
            k_means(points, k, seed + node) if k > 1 else centres[node][None]
        )
        assignments = nearest_centre(points, child_centres)
        if len(np.unique(assignments)) < 2:
            spreads[node] = _spread(points, centres[node])
            continue
        spreads[node], children[node] = _spread(child_centres, centres[node]), range(
            len(centres), len(centres) + len(child_centres)
        )
        stack += [
            (child, points[assignments == i]) for i, child in enumerate(children[node])
        ]
        centres += list(child_centres)
        children += [range(0)] * len(child_centres)

    score_margins = np.zeros(len(centres))
    for node in reversed(range(len(centres))):
        score_margins[node] = _SPREAD_MULTIPLIER * spreads[node] + max(
            (score_margins[child] for child in children[node]), default=0.0
        )
    return KMeansTree(np.array(centres), children, score_margins)


def _spread(points: np.ndarray, centre: np.ndarray) -> float:
    """Return the standard deviation of the points around the centre, pooled over all dimensions."""
    return math.sqrt(((points - centre) ** 2).sum() / max(points.size, 1))
