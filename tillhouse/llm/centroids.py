"""The in-memory part of a vector index: balanced cluster centroids and a proximity graph for searching them."""

import math
from dataclasses import dataclass

import numpy as np

_BISECTION_STEPS = 8
_GRAPH_NEIGHBOURS = 20
# Limit on the (point, centroid) matrix cells that a search holds in memory at once.
_CELLS_PER_BATCH = 1 << 22
_POINTS_PER_BATCH = 512


def compute_balanced_centroids(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Compute the centroids of equal-sized clusters using bisecting k-means with fixed split sizes."""
    if num_clusters <= 1:
        return points.mean(axis=0, keepdims=True)
    split_index = len(points) * (num_clusters // 2) // num_clusters
    direction = points[0] - points.mean(axis=0)
    for _ in range(_BISECTION_STEPS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return np.vstack(
        (
            compute_balanced_centroids(left, num_clusters // 2),
            compute_balanced_centroids(right, num_clusters - num_clusters // 2),
        )
    )


def l2_normalize(points: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm and return float32. All-zero rows are unchanged."""
    tiny = np.finfo(points.dtype).tiny
    scaled = points / np.maximum(
        np.abs(points).max(axis=1, keepdims=True, initial=0), tiny
    )
    return (
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), tiny)
    ).astype(np.float32)


@dataclass(frozen=True)
class CentroidGraph:
    """A proximity graph of unit-norm centroids with nearest-neighbour and long-range links."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, num_clusters: int) -> "CentroidGraph":
        """Build the graph over balanced clusters of `points`. Requires at least `num_clusters` unit-norm points."""
        centroids = l2_normalize(compute_balanced_centroids(points, num_clusters))
        centroid_ids = np.arange(num_clusters)
        # Bisection gives similar clusters nearby IDs, so power-of-two strides add long-range links and connect the graph.
        strides = 1 << np.arange((num_clusters - 1).bit_length())
        links = []
        for batch_ids in np.array_split(
            centroid_ids, -(-num_clusters * num_clusters // _CELLS_PER_BATCH)
        ):
            similarities = centroids[batch_ids] @ centroids.T
            np.put_along_axis(
                similarities,
                (batch_ids[:, None] + strides) % num_clusters,
                np.inf,
                axis=1,
            )
            links.append(
                np.argsort(-similarities, axis=1)[
                    :, : len(strides) + _GRAPH_NEIGHBOURS
                ].astype(np.int32)
            )
        return cls(centroids, np.vstack(links))

    def search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's `beam_width` nearest centroids found by beam search, and their squared distances."""
        batch_size = min(
            max(_CELLS_PER_BATCH // len(self.centroids), 1), _POINTS_PER_BATCH
        )
        beam_width = min(beam_width, len(self.centroids))
        results = [
            self._search(batch, beam_width)
            for batch in np.split(points, range(batch_size, len(points), batch_size))
        ]
        return np.vstack([ids for ids, _ in results]), np.vstack(
            [distances for _, distances in results]
        )

    def closure(
        self, points: np.ndarray, max_replicas: int, distance_ratio: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's nearest centroids and a mask of the posting lists it is assigned to.

        A point is replicated to lists within `distance_ratio` times its distance to the nearest centroid. A list is
        pruned if it is much closer to an already selected list than to the point, since a query would probe both anyway.
        """
        candidates, distances = self.search(points, 4 * max_replicas)
        selected = distances <= distance_ratio**2 * distances[:, :1]
        for rank in range(1, candidates.shape[1]):
            centroid_distances = 2 - 2 * np.einsum(
                "pd,pcd->pc",
                self.centroids[candidates[:, rank]],
                self.centroids[candidates[:, :rank]],
            )
            is_redundant = (
                selected[:, :rank] & (4 * centroid_distances < distances[:, rank, None])
            ).any(axis=1)
            selected[:, rank] &= ~is_redundant & (
                selected[:, :rank].sum(axis=1) < max_replicas
            )
        return candidates, selected

    def _search(
        self, points: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a vectorised beam search, expanding the nearest unexpanded centroid in each point's beam per iteration."""
        num_centroids = len(self.centroids)
        entry_ids = np.linspace(
            0,
            num_centroids,
            min(max(beam_width, 2 * math.isqrt(num_centroids)), num_centroids),
            endpoint=False,
        ).astype(int)
        entry_distances = np.maximum(2 - 2 * points @ self.centroids[entry_ids].T, 0)
        nearest = np.argpartition(entry_distances, beam_width - 1, axis=1)[
            :, :beam_width
        ]
        beam = entry_ids[nearest]
        distances = np.take_along_axis(entry_distances, nearest, axis=1)
        unexpanded = np.full(beam.shape, len(entry_ids) < num_centroids)
        visited = np.zeros((len(points), num_centroids), bool)
        visited[:, entry_ids] = True
        while len(active := np.flatnonzero(unexpanded.any(axis=1))):
            best = np.where(unexpanded[active], distances[active], np.inf).argmin(
                axis=1
            )
            unexpanded[active, best] = False
            neighbours = self.links[beam[active, best]]
            unvisited = ~visited[active[:, None], neighbours]
            visited[active[:, None], neighbours] = True
            neighbour_distances = np.maximum(
                2 - 2 * (self.centroids[neighbours] @ points[active, :, None])[:, :, 0],
                0,
            )
            neighbour_distances[~unvisited] = np.inf
            nearest = np.argpartition(
                np.hstack((distances[active], neighbour_distances)),
                beam_width - 1,
                axis=1,
            )[:, :beam_width]
            for state, new_values in (
                (distances, neighbour_distances),
                (beam, neighbours),
                (unexpanded, unvisited),
            ):
                state[active] = np.take_along_axis(
                    np.hstack((state[active], new_values)), nearest, axis=1
                )
        order = np.argsort(distances, axis=1, kind="stable")
        return np.take_along_axis(beam, order, axis=1), np.take_along_axis(
            distances, order, axis=1
        )
