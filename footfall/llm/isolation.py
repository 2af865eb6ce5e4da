"""Isolation forest (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate."""

from dataclasses import dataclass
from math import ceil, log2

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees in heap order, one row per tree, rooted at index 1.

    A node that does not split has an infinite threshold in `cuts`, so all points go left.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        is_inlier: np.ndarray,
        trees: int,
        tree_rows: int,
        seed: int,
    ) -> "IsolationForest":
        """Fit each tree on an independent random sample of `tree_rows` points.

        Splits are drawn from all points, but a path ends once fewer than two inliers remain. This
        prevents similar anomalies from masking each other. Features are sampled in proportion to
        their range in the node (Guha et al., 2016), so they must be on comparable scales.
        """
        rng = np.random.default_rng(seed)
        tree_rows = min(tree_rows, len(points))
        height = ceil(log2(max(tree_rows, 2)))
        features = np.zeros((trees, 1 << height), np.int64)
        thresholds = np.full((trees, 1 << height), np.inf)
        path_lengths = np.zeros((trees, 1 << height))
        for tree in range(trees):
            stack = [(1, 0, rng.choice(len(points), tree_rows, replace=False))]
            while stack:
                node, depth, rows = stack.pop()
                num_inliers = is_inlier[rows].sum()
                sample = points[rows]
                if (
                    depth == height
                    or num_inliers < 2
                    or not (ranges := np.ptp(sample, axis=0)).any()
                ):
                    leaf = (node << (height - depth)) - (1 << height)
                    path_lengths[tree, leaf] = depth + _mean_path_length(num_inliers)
                    continue
                feature = features[tree, node] = rng.choice(
                    len(ranges), p=ranges / ranges.sum()
                )
                values = sample[:, feature]
                thresholds[tree, node] = rng.uniform(values.min(), values.max())
                right = values > thresholds[tree, node]
                stack.append((2 * node, depth + 1, rows[~right]))
                stack.append((2 * node + 1, depth + 1, rows[right]))
        return cls(
            features, thresholds, path_lengths, _mean_path_length(max(tree_rows, 2))
        )

    def score(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores between 0 and 1. A shorter mean path length scores higher."""
        trees, leaves = self.cuts.shape
        tree = np.arange(trees)
        point = np.arange(len(points))[:, None]
        nodes = np.ones((len(points), trees), np.int64)
        for _ in range(leaves.bit_length() - 1):
            nodes = 2 * nodes + (
                points[point, self.features[tree, nodes]] > self.cuts[tree, nodes]
            )
        return 2.0 ** (
            -self.path_lengths[tree, nodes - leaves].mean(axis=1) / self.usual_length
        )


def _mean_path_length(num_points: int) -> float:
    """Return the expected depth at which random splits isolate one of `num_points` points."""
    return 2 * sum(1 / count for count in range(2, num_points + 1))
