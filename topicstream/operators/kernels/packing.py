"""Lossless compression for rows with repeated values, such as the word and topic of each weight."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq

_CHUNK_BYTES = 4 << 20


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a dictionary-encoded, compressed Parquet ``piece`` for every few megabytes of rows."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _CHUNK_BYTES:
            yield _serialise_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield _serialise_batches(buffered)


def unpack(chunks: pa.ChunkedArray, schema: pa.Schema) -> pa.Table:
    """Deserialise the ``chunks`` produced by :func:`pack` into a table, preserving row order."""
    tables = (pq.ParquetFile(chunk.as_buffer()).read().cast(schema) for chunk in chunks)
    return pa.concat_tables([schema.empty_table(), *tables])


def _serialise_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    sink = pa.BufferOutputStream()
    pq.write_table(pa.Table.from_batches(batches), sink, compression="zstd")
    return pa.record_batch({"piece": [sink.getvalue().to_pybytes()]})
