"""Kernels for a word-level sparse suffix array: select suffixes, match them and remove duplicates.

Suffixes are sampled at anchors and start with the anchor's k-gram (``core``). The windows that
selected an anchor extend at most ``reach`` words to either side of that k-gram.
In a window bitmask, bit ``b`` represents the window starting ``b`` words before ``position``.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicstream.llm.kernels.columns import (
    Batches,
    binary_column,
    flatten_bytes,
    list_column,
    list_parent_indices,
)
from topicstream.llm.kernels.hashes import (
    GOLDEN_RATIO_64,
    distinct,
    mix,
    run_start_mask,
)
from topicstream.llm.kernels.words import (
    Anchors,
    TokenizedTexts,
    select_anchors,
    split_words,
    iter_text_chunks,
)
from topicstream.operators.kernels.arrays import lengths_to_offsets, concat_ranges

_LOCATION_SCHEMA = "owner bigint, version int, position bigint"
_SPANS = "array<struct<start: bigint, end: bigint>>"
ANCHOR_SCHEMA = f"{_LOCATION_SCHEMA}, core bigint"
SUFFIX_SCHEMA = f"{ANCHOR_SCHEMA}, parts bigint, part bigint, windows bigint, left binary, right binary"
MATCH_SCHEMA = f"{_LOCATION_SCHEMA}, repeated bigint, later bigint, passage bigint"
RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, repeated_words bigint, removed_words bigint, "
    f"repeated_spans {_SPANS}, removed_spans {_SPANS}, text string"
)


def list_anchors(batches: Batches, window: int, core: int) -> Batches:
    """Yield the location and k-gram hash of each text's anchors."""
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        yield pa.record_batch(
            _build_anchor_columns(chunk, words, select_anchors(words, window, core))
        )


def cut_suffixes(batches: Batches, window: int, core: int) -> Batches:
    """Extract the left and right context covered by the windows of each ``wanted`` anchor."""
    context_offsets = np.arange(window - core)
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        anchors = select_anchors(words, window, core)
        positions, requested = _flatten_with_global_positions(chunk["wanted"], words)
        anchor_indices = np.searchsorted(anchors.position, positions)
        anchors = Anchors(*(values[anchor_indices] for values in anchors))
        max_offsets = anchors.position - anchors.first_window
        min_offsets = max_offsets - anchors.window_count + 1
        columns = _build_anchor_columns(chunk, words, anchors)
        num_partitions = requested.field("parts").to_numpy()
        owners = columns["owner"].to_numpy().view(np.uint64)
        location_keys = mix(owners) + columns["position"].view(np.uint64)
        yield pa.record_batch(
            columns
            | {
                "parts": num_partitions,
                "part": mix(location_keys).view(np.int64) % num_partitions,
                "windows": ((1 << anchors.window_count) - 1) << min_offsets,
                "left": _encode_context(
                    words, positions[:, None] - 1 - context_offsets, max_offsets
                ),
                "right": _encode_context(
                    words,
                    positions[:, None] + core + context_offsets,
                    len(context_offsets) - min_offsets,
                ),
            }
        )


def match_suffixes(batches: Batches, reach: int) -> Batches:
    """Find matching suffixes. Input must be sorted by ``core``, ``part`` and ``right``."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_bucket_start = np.flatnonzero(_bucket_start_mask(batch))[-1]
        yield from _match_buckets(batch[:last_bucket_start], reach)
        pending = batch[last_bucket_start:]
    if pending is not None:
        yield from _match_buckets(pending, reach)


def remove_repeats(batches: Batches, window: int) -> Batches:
    """Merge each text's ``matches`` into spans and remove those that occur in an earlier text."""
    for chunk in iter_text_chunks(batches):
        words = split_words(chunk["text"])
        positions, matches = _flatten_with_global_positions(chunk["matches"], words)
        repeated_spans, removed_spans = (
            _find_covered_spans(
                words, positions, matches.field(mask_field).to_numpy(), window
            )
            for mask_field in ("repeated", "later")
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_words": words.counts,
                "repeated_words": _count_span_words(words, *repeated_spans),
                "removed_words": _count_span_words(words, *removed_spans),
                "repeated_spans": _span_column(words, *repeated_spans),
                "removed_spans": _span_column(words, *removed_spans),
                "text": _remove_spans(chunk["text"], words, *removed_spans),
            }
        )


def _match_buckets(suffixes: pa.RecordBatch, reach: int) -> Batches:
    """Flag windows that occur in any other text (``repeated``) or an earlier text (``later``).

    Adjacent suffixes whose right contexts share a long enough prefix form a run. Within a run,
    each iteration matches one more word on the left and requires one fewer on the right. If a
    k-gram is salted across partitions, the first occurrences of each window in this partition are
    emitted with their hash for comparison across partitions.
    """
    num_rows = len(suffixes)
    locations = suffixes.select(["owner", "version", "position"])
    owners = suffixes["owner"].to_numpy()
    window_masks = suffixes["windows"].to_numpy()
    left, right = (
        flatten_bytes(suffixes[side])[0].view(np.uint32).reshape(num_rows, reach)
        for side in ("left", "right")
    )
    match_lengths = np.logical_and.accumulate(
        right == np.roll(right, 1, axis=0), axis=1
    ).sum(axis=1)
    common_prefix = np.where(_bucket_start_mask(suffixes), -1, match_lengths)
    right_hashes = [suffixes["core"].to_numpy().view(np.uint64)]
    for right_offset in range(reach):
        right_hashes.append(mix(right_hashes[-1] + right[:, right_offset]))
    is_salted = suffixes["parts"].to_numpy() > 1
    repeated_masks, later_masks = np.zeros((2, num_rows), dtype=np.int64)
    left_hashes = np.full(num_rows, GOLDEN_RATIO_64)
    for left_offset in range(reach + 1):
        if left_offset:
            left_hashes = mix(left_hashes + left[:, left_offset - 1])
        run_ids = np.cumsum(common_prefix < reach - left_offset, dtype=np.uint64)
        rows = np.flatnonzero(window_masks >> left_offset & 1)
        _, unique_indices, group_ids = distinct(
            mix(left_hashes[rows] + run_ids[rows] * GOLDEN_RATIO_64)
        )
        min_owners = owners[rows[unique_indices]]
        max_owners = owners[rows[unique_indices]]
        np.minimum.at(min_owners, group_ids, owners[rows])
        np.maximum.at(max_owners, group_ids, owners[rows])
        is_later = min_owners[group_ids] < owners[rows]
        repeated_masks[rows[(min_owners < max_owners)[group_ids]]] |= 1 << left_offset
        later_masks[rows[is_later]] |= 1 << left_offset
        unresolved_rows = rows[~is_later & is_salted[rows]]
        if len(unresolved_rows):
            hashes = mix(
                left_hashes[unresolved_rows]
                + right_hashes[reach - left_offset][unresolved_rows] * GOLDEN_RATIO_64
            )
            bits = np.full(len(unresolved_rows), 1 << left_offset)
            yield _build_match_batch(
                locations.take(unresolved_rows), bits, bits, hashes.view(np.int64)
            )
    yield _build_match_batch(
        locations, repeated_masks, later_masks, pa.nulls(num_rows, pa.int64())
    ).filter(repeated_masks != 0)


def _build_match_batch(
    locations: pa.RecordBatch, repeated_masks, later_masks, window_hashes
) -> pa.RecordBatch:
    names = [*locations.schema.names, "repeated", "later", "passage"]
    return pa.record_batch(
        [*locations.columns, repeated_masks, later_masks, window_hashes], names=names
    )


def _bucket_start_mask(suffixes: pa.RecordBatch) -> np.ndarray:
    return run_start_mask(suffixes["core"].to_numpy()) | run_start_mask(
        suffixes["part"].to_numpy()
    )


def _build_anchor_columns(
    chunk: pa.RecordBatch, words: TokenizedTexts, anchors: Anchors
) -> dict:
    return {
        "owner": chunk["owner"].take(anchors.text),
        "version": chunk["version"].take(anchors.text),
        "position": anchors.position - words.offsets[anchors.text],
        "core": anchors.fingerprint.view(np.int64),
    }


def _flatten_with_global_positions(
    lists: pa.ListArray, words: TokenizedTexts
) -> tuple[np.ndarray, pa.StructArray]:
    """Flatten per-text struct lists and return their chunk-wide word positions and entries."""
    entries = lists.flatten()
    text_indices = list_parent_indices(
        pc.fill_null(lists.value_lengths(), 0).to_numpy()
    )
    return words.offsets[text_indices] + entries.field("position").to_numpy(), entries


def _encode_context(
    words: TokenizedTexts, positions: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Encode each row of ``positions`` as 4-byte word hashes, zero-padded beyond ``lengths``."""
    num_rows, reach = positions.shape
    codes = words.hashes.astype(np.uint32).take(positions, mode="clip")
    codes[np.arange(reach) >= lengths[:, None]] = 0
    return binary_column(codes, reach * np.arange(num_rows + 1))


def _find_covered_spans(
    words: TokenizedTexts, positions: np.ndarray, masks: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge flagged windows into maximal spans and return their text indices, starts and ends."""
    rows, left_offsets = np.nonzero(masks[:, None] >> np.arange(63) & 1)
    starts = np.unique(positions[rows] - left_offsets)
    text_indices = np.searchsorted(words.offsets, starts, side="right") - 1
    is_span_start = run_start_mask(text_indices) | (np.diff(starts, prepend=0) > window)
    return (
        text_indices[is_span_start],
        starts[is_span_start],
        starts[np.roll(is_span_start, -1)] + window,
    )


def _count_span_words(words: TokenizedTexts, text_indices, starts, ends) -> np.ndarray:
    return np.bincount(text_indices, ends - starts, len(words.counts)).astype(np.int64)


def _span_column(words: TokenizedTexts, text_indices, starts, ends) -> pa.Array:
    bounds = [starts - words.offsets[text_indices], ends - words.offsets[text_indices]]
    spans = pa.StructArray.from_arrays(bounds, names=["start", "end"])
    return list_column(spans, np.bincount(text_indices, minlength=len(words.counts)))


def _remove_spans(
    column: pa.Array, words: TokenizedTexts, text_indices, starts, ends
) -> pa.Array:
    """Remove the words in each span, including their trailing whitespace."""
    data, byte_offsets = flatten_bytes(column)
    byte_starts = words.starts[starts]
    lengths = (
        np.minimum(
            np.append(words.starts, len(data))[ends], byte_offsets[text_indices + 1]
        )
        - byte_starts
    )
    removed_lengths = np.bincount(text_indices, lengths, len(words.counts)).astype(
        np.int64
    )
    remaining_data = np.delete(data, concat_ranges(byte_starts, lengths))
    return binary_column(
        remaining_data, byte_offsets - lengths_to_offsets(removed_lengths)
    ).view(pa.string())
