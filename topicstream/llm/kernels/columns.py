"""Convert between flat NumPy arrays and Arrow columns without a Python object per value."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicstream.operators.kernels.arrays import lengths_to_offsets

ArrowColumn = pa.Array | pa.ChunkedArray
Batches = Iterator[pa.RecordBatch]


def flatten_bytes(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary column's concatenated bytes and offsets. Nulls count as empty."""
    filled = pc.fill_null(column.cast(pa.large_binary()), b"")
    if isinstance(filled, pa.ChunkedArray):
        filled = filled.combine_chunks()
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the slices of ``values`` between consecutive ``offsets``."""
    byte_offsets = (np.asarray(offsets) * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def list_column(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    """Build a list column by splitting ``values`` into lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def list_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened value, given the list ``lengths``."""
    return np.repeat(np.arange(len(lengths)), lengths)


def varint_column(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Like :func:`binary_column`, but encode non-negative integers as LEB128 varints."""
    values = values.astype(np.int64)
    widths = np.ones(len(values), dtype=np.int64)
    for shift in range(7, int(values.max(initial=0)).bit_length(), 7):
        widths += values >= 1 << shift
    byte_offsets = lengths_to_offsets(widths)
    data = np.empty(byte_offsets[-1], dtype=np.uint8)
    positions = byte_offsets[:-1]
    while len(values):
        has_more = values > 127
        data[positions] = (values & 127) | (has_more << 7)
        values = values[has_more] >> 7
        positions = positions[has_more] + 1
    return binary_column(data, byte_offsets[offsets])


def decode_varints(column: ArrowColumn) -> np.ndarray:
    """Decode a :func:`varint_column` into a flat integer array."""
    data, _ = flatten_bytes(column)
    starts = np.flatnonzero(np.concatenate(([True], data < 128))[:-1])
    values = (data[starts] & 127).astype(np.int64)
    pending = np.flatnonzero(data[starts] > 127)
    bytes_read = 1
    while len(pending):
        next_bytes = data[starts[pending] + bytes_read]
        values[pending] |= (next_bytes & 127).astype(np.int64) << (7 * bytes_read)
        pending = pending[next_bytes > 127]
        bytes_read = bytes_read + 1
    return values
