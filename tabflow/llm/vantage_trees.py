"""Vantage-point trees over 64-bit fingerprints, using masked Hamming distance."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """An internal node. Points are ordered by distance from the vantage point, then by value."""

    vantage: np.uint64
    farthest_inside: int
    nearest_outside: int
    first_outside: np.uint64
    inside: "Split | slice"
    outside: "Split | slice"


class VantageTree:
    """A VP-tree of distinct fingerprints. Each leaf is a slice of the reordered ``points``."""

    def __init__(self, points: np.ndarray, mask: int, leaf_size: int) -> None:
        self.points = np.sort(points)
        self._mask = np.uint64(mask)
        self._leaf_size = leaf_size
        self._root = self._grow(0, len(points))

    def _distances(self, values: np.ndarray, vantage: np.uint64) -> np.ndarray:
        return np.bitwise_count((values ^ vantage) & self._mask).view(np.int8)

    def _grow(self, start: int, stop: int) -> Split | slice:
        points = self.points[start:stop]
        size = stop - start
        if size <= self._leaf_size:
            return slice(start, stop)
        vantage = points[size // 2]
        distances = self._distances(points, vantage)
        order = np.lexsort((points, distances))
        points[:], distances = points[order], distances[order]
        # Splitting between distinct distances prunes best, but if that is too unbalanced,
        # split at the midpoint even though it separates tied points.
        median = distances[size // 2]
        candidate_splits = [
            int(np.searchsorted(distances, median, side)) for side in ("left", "right")
        ]
        split_index = min(candidate_splits, key=lambda index: abs(2 * index - size))
        if not size < 4 * split_index < 3 * size:
            split_index = size // 2
        # Leave no gap between the bounds, so they also hold for points assigned to leaves later.
        radius = int(distances[split_index - 1])
        bounds = (
            radius,
            min(int(distances[split_index]), radius + 1),
            points[split_index],
        )
        children = self._grow(start, start + split_index), self._grow(
            start + split_index, stop
        )
        return Split(vantage, *bounds, *children)

    def visits(
        self, queries: np.ndarray, reach: int | None
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each leaf with the indices of queries that may match it within radius ``reach``.

        Subtrees are pruned by the triangle inequality: the distance between two points is at least
        the difference of their distances from a vantage point. If ``reach`` is None, each query is
        routed to the single leaf it belongs to.
        """
        stack = [(self._root, np.arange(len(queries)))]
        while stack:
            node, query_indices = stack.pop()
            if not len(query_indices):
                continue
            if isinstance(node, slice):
                yield node, query_indices
                continue
            values = queries[query_indices]
            distances = self._distances(values, node.vantage)
            if reach is None:
                outside_on_tie = (distances == node.nearest_outside) & (
                    values >= node.first_outside
                )
                outside = (distances > node.farthest_inside) | outside_on_tie
                inside = ~outside
            else:
                inside = distances <= node.farthest_inside + reach
                outside = distances >= node.nearest_outside - reach
            stack += [
                (node.inside, query_indices[inside]),
                (node.outside, query_indices[outside]),
            ]


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run union-find in place over the given pairs. Each item's root is its set's smallest item."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents
