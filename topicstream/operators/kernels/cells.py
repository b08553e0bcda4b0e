"""Partition unit vectors into spherical k-means cells for nearest-neighbour search."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicstream.operators.kernels.arrays import lengths_to_offsets

_LLOYD_STEPS = 5
_ROWS_PER_SLICE = 512
_COLUMNS_PER_SLICE = 2048


def normalise_vectors(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    """Return the ``vector`` column as an L2-normalised matrix. Vectors must be non-zero."""
    vectors = (
        pc.list_flatten(batch["vector"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(batch), -1)
    )
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def fit_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Fit spherical k-means, initialised with the first ``k`` vectors of a random ``sample``."""
    centroids = sample[:k]
    for _ in range(_LLOYD_STEPS):
        sums = centroids / 100
        np.add.at(sums, top_k_by_cosine(sample, centroids, 1)[0][:, 0], sample)
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centroids


def cells_for_recall(
    sample: np.ndarray, centroids: np.ndarray, num_neighbours: int, recall: float
) -> int:
    """Estimate how many nearest cells each vector must be assigned to in order to reach ``recall``.

    Neighbours are farther apart in the sample than in the full data, so this tends to overestimate.
    """
    queries = sample[:_ROWS_PER_SLICE]
    query_cell_ranks = (-queries @ centroids.T).argsort(axis=1).argsort(axis=1)
    shared_cell_ranks = [
        np.maximum(
            query_cell_ranks,
            (-sample[neighbours] @ centroids.T).argsort(axis=1).argsort(axis=1),
        )
        for neighbours in top_k_by_cosine(queries, sample, num_neighbours + 1)[0].T
    ]
    # Adjust for each query's match with itself, which is always found.
    quantile = (recall * num_neighbours + 1) / (num_neighbours + 1)
    return (
        int(np.quantile(np.min(shared_cell_ranks, axis=2), quantile, method="higher"))
        + 1
    )


def top_k_by_cosine(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and cosine similarities of the top ``k`` candidates for each query."""
    k, results = min(k, len(candidates)), []
    for start in range(0, len(queries), _ROWS_PER_SLICE):
        results.append(
            _top_k_for_slice(queries[start : start + _ROWS_PER_SLICE], candidates, k)
        )
    indices, similarities = map(np.vstack, zip(*results))
    return indices, similarities


def _top_k_for_slice(
    queries: np.ndarray, candidates: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scan ``candidates`` in slices, ranking only similarities that improve the running top k."""
    width = max(_COLUMNS_PER_SLICE, k)
    similarities = queries @ candidates[:width].T
    top_indices = np.argpartition(similarities, -k, axis=1)[:, -k:].copy()
    top_scores = np.take_along_axis(similarities, top_indices, axis=1)
    top_rows = np.repeat(np.arange(len(queries)), k)
    for start in range(width, len(candidates), width):
        similarities = queries @ candidates[start : start + width].T
        above_threshold = np.flatnonzero(
            similarities > top_scores.min(axis=1, keepdims=True)
        )
        rows, columns = np.divmod(above_threshold, similarities.shape[1])
        merged_scores = np.append(top_scores, similarities[rows, columns])
        order = np.lexsort((-merged_scores, np.append(top_rows, rows)))
        row_offsets = lengths_to_offsets(np.bincount(rows, minlength=len(queries)) + k)[
            :-1
        ]
        selected = order[row_offsets[:, None] + np.arange(k)]
        top_indices = np.append(top_indices, start + columns)[selected]
        top_scores = merged_scores[selected]
    return top_indices, top_scores


def nearest_in_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return at least the ``k`` nearest ``candidates`` per query ``id``, excluding self-matches."""
    rows = columns = np.empty(0, np.int64)
    similarities = np.empty(0)
    if len(queries) and len(candidates):
        columns, similarities = top_k_by_cosine(
            normalise_vectors(queries), normalise_vectors(candidates), k + 1
        )
        rows = np.repeat(np.arange(len(queries)), columns.shape[1])
    pairs = {
        "id": queries["id"].take(rows),
        "neighbour": candidates["id"].take(columns.ravel()),
        "similarity": np.minimum(similarities.ravel(), 1).astype(np.float64),
    }
    return pa.table(pairs).filter(pc.field("id") != pc.field("neighbour"))
