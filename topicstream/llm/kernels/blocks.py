"""Encode tokenised documents into blocks and aggregate their n-gram counts across shards."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicstream.llm.kernels.columns import (
    Batches,
    binary_column,
    flatten_bytes,
    list_column,
    varint_column,
    decode_varints,
)
from topicstream.llm.kernels.hashes import distinct
from topicstream.llm.kernels.words import split_words, iter_text_chunks

BLOCK_SCHEMA = (
    "doc_ids array<bigint>, counted array<boolean>, word_counts array<bigint>, "
    "vocabulary binary, codes binary"
)
REQUEST_SCHEMA = "block bigint, shard bigint, keys binary, counts binary"
REPLY_SCHEMA = "block bigint, shard bigint, totals binary, new_keys bigint"


class Block(NamedTuple):
    """A group of complete documents, stored as their concatenated word hashes."""

    doc_ids: pa.Array
    counted: np.ndarray
    word_counts: np.ndarray
    hashes: np.ndarray


# Returns the key of every n-gram in a block and the weight it adds to that key's count.
KeyCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]


def encode_blocks(batches: Batches, max_bytes: int) -> Batches:
    """Dictionary-encode documents into one row per block, giving frequent words shorter codes."""
    for chunk in iter_text_chunks(batches, max_bytes):
        words = split_words(chunk["text"])
        encoded = pa.array(words.hashes).dictionary_encode()
        indices = encoded.indices.to_numpy()
        by_freq = np.argsort(-np.bincount(indices), kind="stable")
        codes = np.empty_like(by_freq)
        codes[by_freq] = np.arange(len(by_freq))
        yield pa.record_batch(
            {
                "doc_ids": list_column(chunk["doc_id"], [len(chunk)]),
                "counted": list_column(chunk["counted"], [len(chunk)]),
                "word_counts": list_column(words.counts, [len(chunk)]),
                "vocabulary": binary_column(
                    encoded.dictionary.to_numpy()[by_freq], [0, len(codes)]
                ),
                "codes": varint_column(codes[indices], [0, len(indices)]),
            }
        )


def decode_block(row: pa.RecordBatch | pa.Table) -> Block:
    """Decode one row produced by :func:`encode_blocks`."""
    vocabulary = flatten_bytes(row["vocabulary"])[0].view(np.uint64)
    return Block(
        row["doc_ids"][0].values,
        row["counted"][0].values.to_numpy(zero_copy_only=False),
        row["word_counts"][0].values.to_numpy(),
        vocabulary[decode_varints(row["codes"])],
    )


def make_requests(batches: Batches, tally: KeyCounter, shards: int) -> Batches:
    """Yield each block's sorted distinct keys and counts, partitioned into shards by hash range."""
    for batch in batches:
        for row_idx in range(len(batch)):
            keys, weights = tally(decode_block(batch.slice(row_idx, 1)))
            yield _partition_requests(batch["block"][row_idx], keys, weights, shards)


def relay_requests(requests: pa.Table, shards: int) -> pa.Table:
    """Pre-aggregate the requests of one ``relay`` and forward them with its id as the block id."""
    keys = flatten_bytes(requests["keys"])[0].view(np.uint64)
    return pa.table(
        _partition_requests(
            requests["relay"][0], keys, decode_varints(requests["counts"]), shards
        )
    )


def answer_requests(requests: pa.Table, relayed: pa.Table | None = None) -> pa.Table:
    """Reply to each request with the summed counts per key, or the ``relayed`` totals at a relay.

    Replies preserve the key order of their requests, so they omit the keys. ``new_keys`` counts
    every key with a positive total in exactly one reply.
    """
    key_bytes, byte_offsets = flatten_bytes(requests["keys"])
    grouped = distinct(key_bytes.view(np.uint64))
    if relayed is None:
        totals = np.bincount(grouped.rank, decode_varints(requests["counts"]))
        new_keys = np.count_nonzero(totals)
    else:
        totals = decode_totals(relayed)
        new_keys = relayed["new_keys"].to_numpy().sum()
    block_ids = requests["block"].to_numpy()
    return pa.table(
        {
            "block": block_ids,
            "shard": requests["shard"],
            "totals": varint_column(totals[grouped.rank], byte_offsets // 8),
            "new_keys": np.where(block_ids == block_ids.min(), new_keys, 0),
        }
    )


def decode_totals(replies: pa.Table) -> np.ndarray:
    """Return the corpus-wide counts of one block's distinct keys, in ascending key order."""
    return decode_varints(replies.sort_by("shard")["totals"])


def _partition_requests(
    block_id: pa.Scalar, keys: np.ndarray, weights: np.ndarray, shards: int
) -> pa.RecordBatch:
    grouped = distinct(keys)
    shard_ids = ((grouped.values >> 32) * shards >> 32).astype(np.int64)
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=shards))
    return pa.record_batch(
        {
            "block": pa.repeat(block_id, len(offsets) - 1),
            "shard": shard_ids[offsets[:-1]],
            "keys": binary_column(grouped.values, offsets),
            "counts": varint_column(np.bincount(grouped.rank, weights), offsets),
        }
    )
