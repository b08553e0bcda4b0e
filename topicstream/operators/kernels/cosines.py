"""Nearest-neighbour search over sparse vectors within a block of bounded size."""

import numpy as np
import pyarrow as pa

from topicstream.operators.kernels.arrays import encode

_FEATURES_PER_SLICE = 2048


def nearest_in_block(block: pa.Table, k: int) -> pa.Table:
    """Return up to ``k`` nearest neighbours per ``id``, keeping only positive cosine similarities."""
    ids, id_indices = encode(block["id"])
    block = block.take(np.unique(id_indices, return_index=True)[1])
    similarities = _cosine_similarities(
        block["features"].combine_chunks(), block["values"].combine_chunks()
    )
    np.fill_diagonal(similarities, 0.0)
    k = min(k, len(ids))
    rows = np.repeat(np.arange(len(ids)), k)
    columns = np.argpartition(-similarities, k - 1, axis=1)[:, :k].ravel()
    is_positive = similarities[rows, columns] > 0
    rows = rows[is_positive]
    columns = columns[is_positive]
    return pa.table(
        {
            "id": ids.take(rows),
            "neighbour": ids.take(columns),
            "similarity": similarities[rows, columns],
        }
    )


def _cosine_similarities(features: pa.ListArray, values: pa.ListArray) -> np.ndarray:
    unique_features, columns = encode(features.flatten())
    rows = np.repeat(np.arange(len(features)), features.value_lengths().to_numpy())
    weights = values.flatten().to_numpy().astype(np.float64)
    weights /= np.sqrt(np.bincount(rows, weights**2))[rows]
    similarities = np.zeros((len(features), len(features)))
    for start in range(0, len(unique_features), _FEATURES_PER_SLICE):
        width = min(_FEATURES_PER_SLICE, len(unique_features) - start)
        in_slice = (columns >= start) & (columns < start + width)
        vectors = np.zeros((len(features), width))
        vectors[rows[in_slice], columns[in_slice] - start] = weights[in_slice]
        similarities += vectors @ vectors.T
    return np.minimum(similarities, 1.0)
