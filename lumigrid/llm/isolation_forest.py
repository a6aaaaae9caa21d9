"""Isolation forest (Liu, Ting and Zhou, 2008): random splits isolate outliers at shallow depths."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np


def mean_path_length(num_points: int) -> float:
    """Return the expected path length to isolate one of ``num_points`` points by random splits."""
    if num_points <= 2:
        return max(num_points - 1, 0)
    return (
        2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )


@dataclass(frozen=True)
class IsolationForest:
    """Trees stored as arrays indexed by tree and node. Node ``i`` has children ``2i``, ``2i + 1``.

    A leaf above the maximum depth routes every point left, so all traversals take the same number
    of steps.
    """

    features: np.ndarray
    splits: np.ndarray
    path_lengths: np.ndarray
    points_per_tree: int

    @classmethod
    def grow(
        cls, points: np.ndarray, num_trees: int, points_per_tree: int, seed: int
    ) -> IsolationForest:
        """Fit each tree on an independent random sample of the rows of ``points``."""
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        shape = (num_trees, 1 << max(sample_size - 1, 1).bit_length())
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            sample_size,
        )
        for tree in range(num_trees):
            sample_indices = rng.choice(len(points), sample_size, replace=False)
            forest._split(tree, 1, points[sample_indices], rng)
        return forest

    @property
    def depth(self) -> int:
        """The maximum number of splits from the root to a leaf."""
        return self.splits.shape[1].bit_length() - 1

    def _split(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        level = node.bit_length() - 1
        candidate_features = np.flatnonzero((points != points[:1]).any(axis=0))
        if level == self.depth or not len(candidate_features):
            leaf = (node << self.depth - level) - (1 << self.depth)
            self.path_lengths[tree, leaf] = level + mean_path_length(len(points))
            return
        feature = candidate_features[rng.integers(len(candidate_features))]
        values = points[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        self.features[tree, node], self.splits[tree, node] = feature, threshold
        self._split(tree, 2 * node, points[values <= threshold], rng)
        self._split(tree, 2 * node + 1, points[values > threshold], rng)

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score: near 1 for outliers, about 0.5 or less for inliers."""
        row_indices = np.arange(len(points))[:, None]
        tree_indices = np.arange(len(self.splits))
        nodes = np.ones((len(points), len(tree_indices)), np.intp)
        for _ in range(self.depth):
            values = points[row_indices, self.features[tree_indices, nodes]]
            nodes = 2 * nodes + (values > self.splits[tree_indices, nodes])
        mean_lengths = self.path_lengths[tree_indices, nodes - (1 << self.depth)].mean(
            axis=1
        )
        return np.exp2(-mean_lengths / max(mean_path_length(self.points_per_tree), 1))
