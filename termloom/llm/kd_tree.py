"""A kd-tree over a bounded number of low-dimensional points, with incremental nearest-neighbour search."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np


class KdTree:
    """A kd-tree that splits at the median of the highest-variance axis until no leaf exceeds ``leaf_size`` points.

    The tree is complete, so node ``n`` has the children ``2n`` and ``2n + 1``, and the root is node 1.
    """

    def __init__(self, points: np.ndarray, leaf_size: int):
        leaves, splits = [np.arange(len(points))], [(0, 0.0)]
        while max(map(len, leaves)) > max(leaf_size, 2):
            children = []
            for indices in leaves:
                axis = int(points[indices].var(axis=0).argmax())
                lower, upper = np.array_split(
                    indices[np.argsort(points[indices, axis], kind="stable")], 2
                )
                splits.append((axis, points[lower[-1], axis]))
                children += [lower, upper]
            leaves = children
        self._points, self._leaves = points, leaves
        self.splits = np.array(splits)
        self._lows = np.array([points[indices].min(axis=0) for indices in leaves])
        self._highs = np.array([points[indices].max(axis=0) for indices in leaves])

    def neighbours(
        self, point: np.ndarray, batch_size: int = 32
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices and squared distances of all points, nearest first, in batches of growing size.

        Leaves are visited by bounding-box distance. A point is yielded once no unvisited leaf can hold a closer one.
        """
        bounds = squared_box_distances(point, self._lows, self._highs)
        unvisited = np.argsort(bounds)
        indices, distances, leaves_per_step = np.empty(0, int), np.empty(0), 2
        while len(unvisited):
            new_indices, unvisited = (
                np.concatenate(
                    [self._leaves[leaf] for leaf in unvisited[:leaves_per_step]]
                ),
                unvisited[leaves_per_step:],
            )
            deltas = self._points[new_indices] - point
            indices = np.append(indices, new_indices)
            distances = np.append(distances, np.einsum("ij,ij->i", deltas, deltas))
            is_ready = distances <= (bounds[unvisited[0]] if len(unvisited) else np.inf)
            ready = np.flatnonzero(is_ready)[np.argsort(distances[is_ready])]
            while len(ready):
                yield indices[ready[:batch_size]], distances[ready[:batch_size]]
                ready = ready[batch_size:]
                batch_size = 2 * batch_size
            indices, distances, leaves_per_step = (
                indices[~is_ready],
                distances[~is_ready],
                8 * leaves_per_step,
            )


def assign_leaves(splits: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Return the leaf index of each point in the tree defined by ``splits``."""
    nodes = np.ones(len(points), np.int64)
    for _ in range(len(splits).bit_length() - 1):
        axes, medians = splits[nodes].T
        nodes = 2 * nodes + (points[np.arange(len(points)), axes.astype(int)] > medians)
    return nodes - len(splits)


def squared_box_distances(
    point: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the squared distance from a point to each bounding box."""
    return np.square(point - np.clip(point, lows, highs)).sum(axis=1)
