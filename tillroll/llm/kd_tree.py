"""A balanced kd-tree over a matrix of points, with vectorized batch queries."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class KdTree:
    """A kd-tree with internal nodes stored in heap order as split ``axes`` and split values (``cuts``).

    Each leaf has row indices and a bounding box. The boxes partition the entire space, so points that were not used to
    build the tree also map to a leaf.
    """

    axes: np.ndarray
    cuts: np.ndarray
    leaves: list[np.ndarray]
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray, leaf_size: float) -> "KdTree":
        """Split at the median of the highest-variance axis until no leaf has more than ``leaf_size`` points."""
        axes, split_values = [], []
        level = [
            (
                np.arange(len(points)),
                np.full(points.shape[1], -np.inf),
                np.full(points.shape[1], np.inf),
            )
        ]
        for _ in range(math.ceil(math.log2(max(len(points) / max(leaf_size, 2), 1)))):
            parents, level = level, []
            for rows, low, high in parents:
                axis = points[rows].var(axis=0).argmax()
                left_rows, right_rows = np.split(
                    rows[np.argsort(points[rows, axis], kind="stable")],
                    [len(rows) // 2],
                )
                split_value = points[right_rows[0], axis]
                axis_mask = np.arange(len(low)) == axis
                axes.append(axis)
                split_values.append(split_value)
                level += [
                    (left_rows, low, np.where(axis_mask, split_value, high)),
                    (right_rows, np.where(axis_mask, split_value, low), high),
                ]
        leaves, lows, highs = zip(*level)
        return cls(
            np.array(axes, np.int64),
            np.array(split_values),
            list(leaves),
            np.array(lows),
            np.array(highs),
        )

    def leaf_of(self, points: np.ndarray) -> np.ndarray:
        """Return the index of the leaf whose bounding box contains each point."""
        nodes = np.zeros(len(points), np.int64)
        for _ in range(len(self.leaves).bit_length() - 1):
            nodes = (
                2 * nodes
                + 1
                + (points[np.arange(len(points)), self.axes[nodes]] >= self.cuts[nodes])
            )
        return nodes - len(self.axes)

    def gaps(self, points: np.ndarray) -> np.ndarray:
        """Return the squared distance from each point to each leaf's bounding box."""
        squared_distances = np.zeros((len(points), len(self.leaves)))
        for axis in np.unique(self.axes):
            values = points[:, axis, None]
            squared_distances += (
                np.maximum(
                    np.maximum(
                        self.lows[:, axis] - values, values - self.highs[:, axis]
                    ),
                    0,
                )
                ** 2
            )
        return squared_distances
