"""Balanced k-means clustering and a proximity graph for approximate nearest-centroid search."""

import numpy as np

_FAN_OUT = 8
_LLOYD_STEPS = 12
_DEGREE = 24
_ENTRY_POINTS = 16
_VECTOR_BATCH_SIZE = 512


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return pairwise squared distances between rows. Fast, but loses precision at large norms."""
    norms = np.einsum("ij,ij->i", left, left)[:, None] + np.einsum(
        "ij,ij->i", right, right
    )
    return np.maximum(norms - 2 * left @ right.T, 0)


def fit_balanced_centroids(
    points: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Fit about ``k`` centroids with similar cluster sizes, using hierarchical k-means.

    Oversized clusters accumulate a distance penalty, which shifts points to other clusters.
    """
    n_branches = min(k, _FAN_OUT, len(points))
    if n_branches <= 1:
        return points.mean(axis=0, keepdims=True)
    centroids = rng.choice(points, n_branches, replace=False)
    penalties = np.zeros(n_branches)
    for _ in range(_LLOYD_STEPS):
        distances = squared_distances(points, centroids)
        labels = (distances + penalties).argmin(axis=1)
        sizes = np.bincount(labels, minlength=n_branches)
        penalties += (sizes / sizes.mean() - 1) * distances.std(axis=1).mean() / 4
        for branch in np.flatnonzero(sizes):
            centroids[branch] = points[labels == branch].mean(axis=0)
    if sizes.max() == len(points):
        labels = np.arange(len(points)) % n_branches
    clusters = [points[labels == branch] for branch in np.unique(labels)]
    quotas = [min(round(k * len(cluster) / len(points)), k - 1) for cluster in clusters]
    return np.vstack(
        [
            fit_balanced_centroids(cluster, n, rng)
            for cluster, n in zip(clusters, quotas)
        ]
    )


class CentroidGraph:
    """A relative neighbourhood graph, with a ring through all centroids to keep it connected."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        n_centroids = len(centroids)
        batches = np.array_split(
            np.arange(n_centroids), n_centroids // _VECTOR_BATCH_SIZE + 1
        )
        self._links = np.vstack([self._choose_links(node_ids) for node_ids in batches])
        self._entries = np.unique(
            np.linspace(0, n_centroids - 1, _ENTRY_POINTS).astype(np.int64)
        )

    def nearest(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's ``beam`` approximate nearest centroids and distances, in order."""
        beam = min(beam, len(self.centroids))
        starts = range(0, max(len(vectors), 1), _VECTOR_BATCH_SIZE)
        results = [
            self._walk(vectors[start : start + _VECTOR_BATCH_SIZE], beam)
            for start in starts
        ]
        centroid_ids, distances = map(np.vstack, zip(*results))
        return centroid_ids, distances

    def _choose_links(self, node_ids: np.ndarray) -> np.ndarray:
        """Select each node's nearest neighbours, penalising any closer to one already selected."""
        rows = np.arange(len(node_ids))
        n_centroids = len(self.centroids)
        distances = squared_distances(self.centroids[node_ids], self.centroids)
        penalty = 2 * distances.max()
        is_occluded = np.zeros(distances.shape, dtype=bool)
        links = [(node_ids + 1) % n_centroids]
        distances[rows, node_ids] = np.inf
        for _ in range(min(_DEGREE, n_centroids - 1) - 1):
            distances[rows, links[-1]] = np.inf
            is_occluded |= (
                squared_distances(self.centroids[links[-1]], self.centroids) < distances
            )
            links.append((distances + penalty * is_occluded).argmin(axis=1))
        return np.column_stack(links)

    def _walk(self, vectors: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Run a batched best-first search, expanding each vector's nearest unexpanded centroid."""
        beam_ids = np.zeros((len(vectors), beam), dtype=np.int64)
        distances = np.full(beam_ids.shape, np.inf)
        visited, expanded = np.zeros((2, len(vectors), len(self.centroids)), dtype=bool)
        active = np.arange(len(vectors))
        candidates = np.tile(self._entries, (len(vectors), 1))
        while len(active):
            rows = active[:, None]
            candidate_distances = np.linalg.norm(
                self.centroids[candidates] - vectors[rows], axis=2
            )
            candidate_distances[visited[rows, candidates]] = np.inf
            visited[rows, candidates] = True
            merged_distances = np.hstack((distances[active], candidate_distances))
            top_k = merged_distances.argsort(axis=1, kind="stable")[:, :beam]
            beam_ids[active] = np.take_along_axis(
                np.hstack((beam_ids[active], candidates)), top_k, axis=1
            )
            distances[active] = np.take_along_axis(merged_distances, top_k, axis=1)
            in_frontier = ~expanded[rows, beam_ids[active]] & (
                distances[active] < np.inf
            )
            has_frontier = in_frontier.any(axis=1)
            active = active[has_frontier]
            next_ids = beam_ids[active, in_frontier[has_frontier].argmax(axis=1)]
            expanded[active, next_ids] = True
            candidates = self._links[next_ids]
        return beam_ids, distances
