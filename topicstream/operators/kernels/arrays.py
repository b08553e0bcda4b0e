"""Index arithmetic for variable-length lists stored contiguously in a flat array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def encode(values: pa.Array | pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``values``, returning the sorted dictionary and each value's index."""
    dictionary = pc.unique(values).sort()
    return dictionary, pc.index_in(values, dictionary).to_numpy().astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Yield consecutive slices that each cost at most ``budget`` or contain a single item."""
    offsets = lengths_to_offsets(costs)
    start = 0
    while start < len(costs):
        budget_stop = (
            np.searchsorted(offsets, offsets[start] + budget, side="right") - 1
        )
        stop = max(int(budget_stop), start + 1)
        yield slice(start, stop)
        start = stop
