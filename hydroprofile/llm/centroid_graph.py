"""Balanced clustering of unit vectors, and an in-memory graph for centroid search on executors."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_DEGREE = 16
_BEAM = 24
_MAX_CELLS_PER_BATCH = 2**17


@dataclass(frozen=True)
class CentroidGraph:
    """Nearest-neighbour graph over centroids, with a few long-range edges for connectivity."""

    centroids: np.ndarray
    neighbours: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_centroids: int, seed: int) -> "CentroidGraph":
        """Recursively bisect a sample into equal-sized clusters and build the centroid graph."""
        rng = np.random.default_rng(seed)
        centroids = _refine_centroids(
            sample, np.array(list(_balanced_centroids(sample, n_centroids, rng)))
        )
        nearest = [
            np.argsort(-batch @ centroids.T, axis=1)[:, : _DEGREE + 1].copy()
            for batch in _parts(centroids, n_centroids)
        ]
        # Clusters are numbered in tree order, so these skip edges cross subtrees at every level.
        skips = np.arange(n_centroids)[:, None] + 4 ** np.arange(
            n_centroids.bit_length() // 2 + 1
        )
        return cls(centroids, np.hstack([np.vstack(nearest), skips % n_centroids]))

    def closure(
        self, points: np.ndarray, replicas: int, ratio: float
    ) -> Iterator[np.ndarray]:
        """Yield masks assigning points to their nearest posting list, replicating boundary points.

        An additional centroid must be within ``ratio`` times the nearest distance, and closer to
        the point than to any selected centroid, so that replicas cover different directions.
        """
        for batch in _parts(points, len(self.centroids)):
            distances = self.search(batch, 1.0)
            order = np.argsort(distances, axis=1)[:, : 2 * replicas]
            top_dist = np.take_along_axis(distances, order, axis=1)
            candidates = self.centroids[order]
            pair_dist = _cosine_to_euclidean(candidates @ candidates.transpose(0, 2, 1))
            selected = top_dist <= ratio * top_dist[:, :1]
            for rank in range(1, order.shape[1]):
                prior = selected[:, :rank]
                pruned = (
                    prior & (pair_dist[:, rank, :rank] < top_dist[:, rank, None])
                ).any(axis=1)
                selected[:, rank] &= ~pruned & (prior.sum(axis=1) < replicas)
            mask = np.zeros(distances.shape, dtype=bool)
            np.put_along_axis(mask, order, selected, axis=1)
            yield mask

    def probes(
        self, points: np.ndarray, ratio: float, fewest: int
    ) -> Iterator[np.ndarray]:
        """Yield masks of the posting lists to probe for each point.

        Selects all lists within ``ratio`` times the nearest distance, and at least ``fewest``.
        """
        for batch in _parts(points, len(self.centroids)):
            distances = self.search(batch, ratio, max(fewest, _BEAM))
            yield distances <= _neighbour_radius(distances.copy(), ratio, fewest)

    def search(
        self, points: np.ndarray, ratio: float, beam_width: int = _BEAM
    ) -> np.ndarray:
        """Return centroid distances from a batched beam search; unvisited centroids get infinity.

        Each search expands its ``beam_width`` nearest centroids and any within ``ratio`` times the
        nearest distance. This radius only shrinks, so each centroid is checked once, when visited.
        """
        # Use one row per centroid to vectorize its expansion across all query points.
        distances = np.full((len(self.centroids), len(points)), np.inf)
        visited, visiting = np.zeros((2, *distances.shape), dtype=bool)
        visiting[:: max(len(self.centroids) // _BEAM, 1)] = True
        radius = np.full(len(points), np.inf)
        while visiting.any():
            distances[visiting] = _cosine_to_euclidean(self._cosines(points, visiting))
            visited |= visiting
            improved = (visiting & (distances < radius)).any(axis=0)
            radius[improved] = _neighbour_radius(
                distances.T[improved], ratio, beam_width
            )[:, 0]
            frontier = visiting & (distances <= radius)
            for centroid in np.flatnonzero(frontier.any(axis=1)):
                visiting[self.neighbours[centroid]] |= frontier[centroid]
            visiting &= ~visited
        return distances.T

    def ratios(self, points: np.ndarray) -> np.ndarray:
        """Return each point's distance to every centroid, divided by its nearest distance."""
        distances = _cosine_to_euclidean(points @ self.centroids.T)
        return distances / distances.min(axis=1, keepdims=True)

    def _cosines(self, points: np.ndarray, visiting: np.ndarray) -> np.ndarray:
        """Return the concatenated dot products of the centroid-point pairs in ``visiting``."""
        dot_products = [
            points.compress(visiting[centroid], axis=0) @ self.centroids[centroid]
            for centroid in np.flatnonzero(visiting.any(axis=1))
        ]
        return np.concatenate(dot_products)


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length without overflow; zero vectors are unchanged."""
    tiny = np.finfo(float).tiny
    vectors = vectors / np.maximum(np.abs(vectors).max(axis=-1, keepdims=True), tiny)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), tiny)


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 1e-12))


def _neighbour_radius(distances: np.ndarray, ratio: float, fewest: int) -> np.ndarray:
    """Return the search radius for each row, reordering ``distances`` in place.

    The radius covers the ``fewest`` nearest and all within ``ratio`` times the nearest distance.
    """
    kth = min(fewest, distances.shape[1]) - 1
    distances.partition(kth, axis=1)
    nearest = distances[:, : kth + 1]
    return np.maximum(nearest[:, -1:], ratio * nearest.min(axis=1, keepdims=True))


def _parts(points: np.ndarray, n_centroids: int) -> list[np.ndarray]:
    batch_size = max(_MAX_CELLS_PER_BATCH // n_centroids, 1024)
    return [
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    ]


def _balanced_centroids(
    points: np.ndarray, n: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield the centroids of ``n`` equal-sized clusters using balanced bisecting k-means."""
    if n == 1:
        yield l2_normalise(points.mean(axis=0))
        return
    direction = rng.normal(size=points.shape[1])
    split_index = len(points) * (n // 2) // n
    for _ in range(5):
        low, high = np.split(points[np.argsort(points @ direction)], [split_index])
        direction = high.mean(axis=0) - low.mean(axis=0)
    yield from _balanced_centroids(low, n // 2, rng)
    yield from _balanced_centroids(high, n - n // 2, rng)


def _refine_centroids(sample: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Refine centroids with k-means iterations, reassigning points across the initial splits."""
    for _ in range(2):
        sums = centroids.copy()
        for batch in _parts(sample, len(centroids)):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        centroids = l2_normalise(sums)
    return centroids
