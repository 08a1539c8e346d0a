"""In-memory part of the vector index: balanced centroids and a proximity graph to search them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_DISTANCE_BATCH_SIZE = 1 << 20
_REFINEMENT_ITERATIONS = 3
_GRAPH_DEGREE = 24


@dataclass(frozen=True)
class CentroidGraph:
    """A nearest-neighbor graph over centroids, with a few long-range edges per node."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, num_clusters: int, seed: int) -> CentroidGraph:
        """Fit centroids to roughly equal-sized clusters. Nearby centroids get nearby ids."""
        clusters = _balanced_clusters(points, num_clusters, np.random.default_rng(seed))
        centroids = np.stack([cluster.mean(axis=0) for cluster in clusters])
        for _ in range(_REFINEMENT_ITERATIONS):
            assignments = np.concatenate(
                [ids[:, 0] for ids, _ in _nearest_centroids(points, centroids, 1)]
            )
            sums = centroids.copy()
            np.add.at(sums, assignments, points)
            centroids = (
                sums / (1 + np.bincount(assignments, minlength=num_clusters))[:, None]
            )

        neighbor_ids = np.concatenate(
            [
                ids
                for ids, _ in _nearest_centroids(
                    centroids, centroids, _GRAPH_DEGREE + 1
                )
            ]
        )
        # Edges at strides of 1, 4, 16, ... keep the graph connected and its paths short.
        strides = 4 ** np.arange((num_clusters.bit_length() + 1) // 2)
        return cls(
            centroids,
            np.hstack(
                [
                    neighbor_ids,
                    (np.arange(num_clusters)[:, None] + strides) % num_clusters,
                ]
            ),
        )

    def search(
        self, point: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the ``beam_width`` approximate nearest centroids using beam search.

        Returns their ids and distance ratios. Each ratio is the centroid's squared distance
        divided by that of the nearest result.
        """
        ids, distances = np.empty(0, int), np.empty(0)
        visited = np.zeros(len(self.centroids), bool)
        frontier = np.array([0])
        while len(frontier):
            visited[frontier] = True
            diffs = self.centroids[frontier] - point
            ids = np.concatenate([ids, frontier])
            distances = np.concatenate(
                [distances, np.einsum("ij,ij->i", diffs, diffs) + 1e-12]
            )
            top_indices = np.argsort(distances, kind="stable")[:beam_width]
            neighbor_ids = self.links[
                ids[top_indices[top_indices >= len(ids) - len(frontier)]]
            ]
            ids = ids[top_indices]
            distances = distances[top_indices]
            frontier = np.unique(neighbor_ids[~visited[neighbor_ids]])
        return ids, distances / distances[0]

    def assign(
        self, points: np.ndarray, replicas: int, max_ratio: float
    ) -> Iterator[np.ndarray]:
        """Yield each point's nearest centroid id, or up to ``replicas`` ids for a boundary point.

        An additional centroid qualifies if its squared distance is at most ``max_ratio`` times the
        minimum. It is pruned if it is much closer to an already selected centroid than to the
        point, because the same queries would probe both.
        """
        for ids, distances in _nearest_centroids(points, self.centroids, 2 * replicas):
            candidates = self.centroids[ids]
            dot_products = candidates @ candidates.transpose(0, 2, 1)
            sq_norms = np.diagonal(dot_products, axis1=1, axis2=2)
            pairwise_distances = (
                sq_norms[:, :, None] + sq_norms[:, None, :] - 2 * dot_products
            )
            selected = distances <= max_ratio * distances[:, :1]
            for rank in range(1, ids.shape[1]):
                is_redundant = selected[:, :rank] & (
                    8 * pairwise_distances[:, rank, :rank] <= distances[:, [rank]]
                )
                selected[:, rank] &= ~is_redundant.any(axis=1) & (
                    selected[:, :rank].sum(axis=1) < replicas
                )
            yield from (
                candidate_ids[mask] for candidate_ids, mask in zip(ids, selected)
            )


def _balanced_clusters(
    points: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Split ``points`` into equal-sized clusters using bisecting k-means with median splits."""
    if num_clusters == 1:
        yield points
        return
    left_size = len(points) * (num_clusters // 2) // num_clusters
    direction = rng.normal(size=points.shape[1])
    for _ in range(4):
        left_mask = np.zeros(len(points), bool)
        left_mask[np.argsort(points @ direction, kind="stable")[:left_size]] = True
        direction = (
            np.where(left_mask, -1 / left_size, 1 / (len(points) - left_size)) @ points
        )
    yield from _balanced_clusters(points[left_mask], num_clusters // 2, rng)
    yield from _balanced_clusters(
        points[~left_mask], num_clusters - num_clusters // 2, rng
    )


def _nearest_centroids(
    points: np.ndarray, centroids: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of each point's ``k`` nearest centroid ids and squared distances, in order."""
    k = min(k, len(centroids))
    centroid_sq_norms = np.einsum("ij,ij->i", centroids, centroids)
    scaled_centroids = -2 * centroids.T
    batch_size = max(
        _DISTANCE_BATCH_SIZE // max(len(centroids), k * points.shape[1]), 1
    )
    for batch in (
        points[start : start + batch_size]
        for start in range(0, len(points), batch_size)
    ):
        partial_distances = batch @ scaled_centroids + centroid_sq_norms
        ids = np.argpartition(partial_distances, k - 1, axis=1)[:, :k]
        ids = np.take_along_axis(
            ids, np.argsort(np.take_along_axis(partial_distances, ids, 1), 1), 1
        )
        point_sq_norms = np.einsum("ij,ij->i", batch, batch)[:, None]
        yield ids, np.maximum(
            np.take_along_axis(partial_distances, ids, 1) + point_sq_norms, 0
        )
