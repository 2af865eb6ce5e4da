"""The in-memory part of a vector index: balanced centroids and a nearest-neighbor search graph."""

from collections.abc import Iterator

import numpy as np

_BLOCK_CELLS = 1 << 21
_SPLIT_PASSES = 4
_POINTS_PER_BATCH = 128


def fit_balanced_centroids(
    points: np.ndarray, num_centroids: int, seed: int
) -> np.ndarray:
    """Return up to `num_centroids` distinct, L2-normalized centroids of equal-sized clusters.

    Uses bisecting k-means, with each split point chosen to keep cluster sizes balanced.
    """
    rng = np.random.default_rng(seed)
    centroids = []
    stack = [(points, min(num_centroids, len(points)))]
    while stack:
        members, k = stack.pop()
        if k == 1:
            centroids.append(members.mean(axis=0))
            continue
        split_idx = len(members) * (k // 2) // k
        direction = rng.standard_normal(members.shape[1])
        for _ in range(_SPLIT_PASSES):
            members = members[np.argsort(members @ direction, kind="stable")]
            direction = members[split_idx:].mean(axis=0) - members[:split_idx].mean(
                axis=0
            )
        stack += (members[:split_idx], k // 2), (members[split_idx:], k - k // 2)
    # Without normalization, a high-variance cluster's centroid would appear close to every point.
    norms = np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    return np.unique((centroids / norms).astype(np.float32), axis=0).astype(np.float64)


class CentroidGraph:
    """An undirected neighbor graph of centroids, with a random cycle to ensure connectivity."""

    def __init__(self, centroids: np.ndarray, seed: int, degree: int = 12):
        self.centroids = centroids
        self._squares = (centroids**2).sum(axis=1)
        n = len(centroids)
        cycle = np.random.default_rng(seed).permutation(n)
        blocks = np.array_split(cycle, 1 + n**2 // _BLOCK_CELLS)
        neighbors = np.concatenate(
            [self._neighbours(block, degree) for block in blocks]
        )
        targets = np.column_stack([neighbors, np.roll(cycle, -1)])
        edges = np.union1d(cycle[:, None] * n + targets, targets * n + cycle[:, None])
        self._links = np.split(edges % n, np.searchsorted(edges, n * np.arange(1, n)))
        self._entries = cycle[:degree]

    def _neighbours(self, nodes: np.ndarray, degree: int) -> np.ndarray:
        """Return each node's `degree` nearest neighbors, plus `degree` directionally diverse ones.

        Each diverse neighbor is the nearest candidate that is closer to the node than to any
        previously selected one. These edges let a search leave a dense cluster of centroids, where
        all nearest neighbors belong to the same cluster.
        """

        def distances_from(source_nodes: np.ndarray) -> np.ndarray:
            dot_products = self.centroids[source_nodes] @ self.centroids.T
            return self._squares[source_nodes, None] - 2 * dot_products + self._squares

        candidate_distances = distances_from(nodes)
        candidate_distances[np.arange(len(nodes)), nodes] = np.inf
        selected = [np.argsort(candidate_distances)[:, :degree]]
        for _ in range(degree):
            selected.append(candidate_distances.argmin(axis=1))
            candidate_distances[distances_from(selected[-1]) <= candidate_distances] = (
                np.inf
            )
        return np.column_stack(selected)

    def distances(self, point: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return squared distances to `nodes`, clamped above zero so that ratios are defined."""
        sq_distances = (
            self._squares[nodes] - 2 * (self.centroids[nodes] @ point) + point @ point
        )
        return np.maximum(sq_distances, 1e-12)

    def search(
        self, point: np.ndarray, beam: int, ratio: float = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a beam search and return the centroids seen and their `distances`, nearest first.

        Each step expands the `beam` nearest centroids so far, plus any within a factor of `ratio`
        of the smallest squared distance.
        """
        seen = np.zeros(len(self.centroids), bool)
        new_nodes = nodes = self._entries
        distances = self.distances(point, nodes)
        unexpanded = np.ones(len(nodes), bool)
        while True:
            seen[new_nodes] = True
            beam_distances = np.sort(distances)[:beam]
            to_expand = unexpanded & (
                distances <= max(beam_distances[-1], ratio * beam_distances[0])
            )
            if not to_expand.any():
                order = np.argsort(distances, kind="stable")
                return nodes[order], distances[order]
            neighbors = np.concatenate(
                [self._links[node] for node in nodes[to_expand].tolist()]
            )
            new_nodes = np.flatnonzero(np.bincount(neighbors[~seen[neighbors]]))
            nodes = np.concatenate([nodes, new_nodes])
            distances = np.concatenate([distances, self.distances(point, new_nodes)])
            unexpanded = np.concatenate(
                [unexpanded & ~to_expand, np.ones(len(new_nodes), bool)]
            )

    def nearest(
        self, points: np.ndarray, beam: int, within: float
    ) -> Iterator[np.ndarray]:
        """Yield each point's `search` centroids up to `within` times the smallest squared distance.

        With a narrow beam, the overhead of small array operations dominates, so the search is
        vectorized over batches of points.
        """
        for start in range(0, len(points), _POINTS_PER_BATCH):
            yield from self._walk_together(
                points[start : start + _POINTS_PER_BATCH], beam, within
            )

    def _walk_together(
        self, points: np.ndarray, beam: int, within: float
    ) -> list[np.ndarray]:
        """Run a batched beam search over point-centroid pairs (`rows`, `nodes`), sorted by point.

        The beam threshold never increases, so a centroid is expanded when first seen or not at all.
        """
        seen = np.zeros((len(points), len(self.centroids)), bool)
        beam_distances = np.full((len(points), beam), np.inf)
        rows = np.repeat(np.arange(len(points)), len(self._entries))
        nodes, steps = np.tile(self._entries, len(points)), []
        while len(nodes):
            seen[rows, nodes] = True
            offsets = np.searchsorted(rows, np.arange(len(points) + 1))
            distances = self._pair_distances(points, offsets, nodes)
            steps.append((rows, nodes, distances))

            point_distances = np.full((len(points), np.diff(offsets).max()), np.inf)
            point_distances[rows, np.arange(len(rows)) - offsets[rows]] = distances
            beam_distances = np.partition(
                np.hstack([beam_distances, point_distances]), beam - 1
            )[:, :beam]
            to_expand = distances <= beam_distances[rows, -1]
            if not to_expand.any():
                break
            neighbors = [self._links[node] for node in nodes[to_expand].tolist()]
            source_rows = np.repeat(rows[to_expand], list(map(len, neighbors)))
            pairs = source_rows * len(self.centroids) + np.concatenate(neighbors)
            new_pairs = np.sort(pairs[~seen.take(pairs)])
            rows, nodes = np.divmod(
                new_pairs[np.diff(new_pairs, prepend=-1) > 0], len(self.centroids)
            )

        rows, nodes, distances = map(np.concatenate, zip(*steps))
        matches = np.flatnonzero(distances <= within * beam_distances.min(axis=1)[rows])
        matches = matches[np.lexsort((distances[matches], rows[matches]))]
        return np.split(
            nodes[matches], np.searchsorted(rows[matches], np.arange(1, len(points)))
        )

    def _pair_distances(
        self, points: np.ndarray, offsets: np.ndarray, nodes: np.ndarray
    ) -> np.ndarray:
        """Compute `distances` from each point to its slice of `nodes`, with identical rounding."""
        segments = zip(points, offsets.tolist(), offsets[1:].tolist())
        dot_products = [
            self.centroids.take(nodes[a:b], 0) @ point
            for point, a, b in segments
            if a < b
        ]
        sq_norms = np.repeat(np.vecdot(points, points), np.diff(offsets))
        return np.maximum(
            self._squares[nodes] - 2 * np.concatenate(dot_products) + sq_norms, 1e-12
        )
