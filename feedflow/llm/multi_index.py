"""Inverted multi-index (Babenko and Lempitsky, 2012) for unit vectors.

Each half of a vector has its own codebook of K centroids, and the centroid pairs form a K x K grid
of cells. A vector's squared distance to a cell is the sum of the squared distances of its halves,
so its nearest cells can be found from two sorted lists without scanning the whole grid.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

_KMEANS_ITERATIONS = 8
_SAMPLES_PER_CENTROID = 8
_CALIBRATION_PAIRS = 4096
_PIVOT_CANDIDATES = 512
_MIN_CLUSTER_SIZE = 16
_BLOCK_SIZE = 1024


@dataclass(frozen=True)
class MultiIndex:
    codebooks: tuple[np.ndarray, np.ndarray]
    visits: int
    """Number of cells probed per query."""
    pivots: np.ndarray
    """Dense cluster centroids. All vectors within ``crowd_cosine`` of one match each other."""
    crowd_cosine: float

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_cells: int, threshold: float, recall: float
    ) -> MultiIndex:
        """Fit an index of about ``num_cells`` cells that achieves ``recall`` at ``threshold``."""
        rng = np.random.default_rng(0)
        # Use half the threshold angle, minus a margin well above any rounding error.
        cluster_cosine = math.cos(math.acos(threshold) / 2) + 1e-9
        pivots, train_vectors = _collapse_dense_clusters(sample, cluster_cosine)
        num_centroids = max(
            1,
            min(
                round(math.sqrt(num_cells)), len(train_vectors) // _SAMPLES_PER_CENTROID
            ),
        )
        codebooks = tuple(
            _kmeans(half, num_centroids, rng)
            for half in _split_subvectors(train_vectors)
        )
        index = cls(codebooks, 1, pivots, cluster_cosine)
        if index.is_exhaustive:
            return index
        return index._calibrated(
            *_make_threshold_pairs(train_vectors, threshold, rng), recall
        )

    @property
    def words(self) -> int:
        return len(self.codebooks[0])

    @property
    def is_exhaustive(self) -> bool:
        return self.visits >= self.words**2

    def widened(self) -> MultiIndex:
        return replace(self, visits=min(2 * self.visits, self.words**2))

    def nearest_cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's ``visits`` nearest cells in order, starting with its assigned cell."""
        return np.concatenate(
            [self._traverse(block) for block in _split_blocks(vectors)]
        )

    def crowd_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's 1-based dense cluster id, or 0 if it belongs to none."""
        cutoff = np.full((len(vectors), 1), self.crowd_cosine)
        return np.hstack([cutoff, vectors @ self.pivots.T]).argmax(axis=1)

    def _traverse(self, vectors: np.ndarray) -> np.ndarray:
        """Run the multi-sequence algorithm, vectorized over a batch.

        With both codebooks sorted by distance, the visited cells form a prefix of each grid row.
        The queue holds each row's next cell. Each step pops the nearest and advances that row.
        """
        distances = [
            _distances(*pair)
            for pair in zip(_split_subvectors(vectors), self.codebooks)
        ]
        orders = [np.argsort(dists, axis=1)[:, : self.visits] for dists in distances]
        row_dists, col_dists = (
            np.take_along_axis(*pair, axis=1) for pair in zip(distances, orders)
        )
        col_dists = np.pad(col_dists, [(0, 0), (0, 1)], constant_values=np.inf)
        queue = row_dists + col_dists[:, :1]
        next_cols = np.zeros(row_dists.shape, np.intp)
        vector_idx = np.arange(len(vectors))
        cells = np.empty((len(vectors), self.visits), np.int32)
        for step in range(self.visits):
            row = queue[:, : step + 1].argmin(axis=1)
            col = next_cols[vector_idx, row]
            cells[:, step] = (
                orders[0][vector_idx, row] * self.words + orders[1][vector_idx, col]
            )
            next_cols[vector_idx, row] = col + 1
            queue[vector_idx, row] = (
                row_dists[vector_idx, row] + col_dists[vector_idx, col + 1]
            )
        return cells

    def _calibrated(
        self, queries: np.ndarray, neighbors: np.ndarray, recall: float
    ) -> MultiIndex:
        """Return a copy with the fewest probes that achieve ``recall`` on the query-neighbor pairs."""
        target_cells = self.nearest_cells(neighbors)[:, :1]
        index = self
        while True:
            cumulative_hits = np.cumsum(
                (index.nearest_cells(queries) == target_cells).sum(axis=0)
            )
            if cumulative_hits[-1] >= recall * len(queries):
                return replace(
                    self,
                    visits=int(np.argmax(cumulative_hits >= recall * len(queries))) + 1,
                )
            index = index.widened()


def _split_subvectors(vectors: np.ndarray) -> list[np.ndarray]:
    return np.array_split(vectors, 2, axis=1)


def _split_blocks(vectors: np.ndarray) -> list[np.ndarray]:
    return np.split(vectors, range(_BLOCK_SIZE, len(vectors), _BLOCK_SIZE))


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances minus each point's squared norm, which does not affect ranking."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _kmeans(points: np.ndarray, k: int, rng: np.random.Generator) -> np.ndarray:
    if k == 1:
        return np.zeros((1, points.shape[1]))
    centroids = points[rng.choice(len(points), k, replace=False)]
    for _ in range(_KMEANS_ITERATIONS):
        labels = np.concatenate(
            [
                _distances(block, centroids).argmin(axis=1)
                for block in _split_blocks(points)
            ]
        )
        sums = np.zeros_like(centroids)
        sizes = np.bincount(labels, minlength=k)[:, None]
        np.add.at(sums, labels, points)
        centroids = np.where(sizes > 0, sums / np.maximum(sizes, 1), centroids)
    return centroids


def _collapse_dense_clusters(
    sample: np.ndarray, cluster_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return dense cluster centroids, and the sample with each cluster replaced by its centroid."""
    is_unassigned = np.ones(len(sample), bool)
    pivots = [sample[:0]]
    for i, candidate in enumerate(sample[:_PIVOT_CANDIDATES]):
        if is_unassigned[i]:
            is_neighbor = is_unassigned & (sample @ candidate > cluster_cosine)
            if is_neighbor.sum() >= _MIN_CLUSTER_SIZE:
                centroid = sample[is_neighbor].sum(axis=0, keepdims=True)
                pivots.append(centroid / np.linalg.norm(centroid))
                is_unassigned &= ~is_neighbor
    return np.concatenate(pivots), np.concatenate([*pivots, sample[is_unassigned]])


def _make_threshold_pairs(
    sample: np.ndarray, threshold: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build worst-case matches by rotating sampled vectors toward others by the threshold angle."""
    queries, targets = sample[rng.integers(len(sample), size=(2, _CALIBRATION_PAIRS))]
    targets = targets + rng.normal(scale=1e-6, size=targets.shape)
    orthogonal = targets - queries * (targets * queries).sum(axis=1, keepdims=True)
    orthogonal /= np.maximum(np.linalg.norm(orthogonal, axis=1, keepdims=True), 1e-12)
    return queries, threshold * queries + math.sqrt(1 - threshold**2) * orthogonal
