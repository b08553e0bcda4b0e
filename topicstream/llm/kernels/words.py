"""Vectorized word tokenization that represents each word as a 64-bit hash."""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from topicstream.llm.kernels.columns import (
    ArrowColumn,
    Batches,
    flatten_bytes,
    list_parent_indices,
)
from topicstream.llm.kernels.hashes import (
    GOLDEN_RATIO_64,
    mix,
    rolling_hashes,
    run_start_mask,
    sliding_window_argmin,
)
from topicstream.operators.kernels.arrays import (
    lengths_to_offsets,
    concat_ranges,
    slices_by_cost,
)

# Word separators: ASCII whitespace, or all non-alphanumeric ASCII bytes.
ASCII_WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], dtype=np.uint64
)
_BYTES_PER_ROW = 16


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, stored in flat arrays."""

    hashes: np.ndarray
    # Index of each text's first word, followed by the total word count.
    offsets: np.ndarray
    # Start and end offsets of each word in the texts' concatenated UTF-8 bytes.
    starts: np.ndarray
    ends: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.offsets)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and text index of each ``length``-word window within a text."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), list_parent_indices(counts)


class Anchors(NamedTuple):
    """Minimizers: k-grams with the smallest hash in a window. Word positions are batch-wide."""

    text: np.ndarray
    position: np.ndarray
    fingerprint: np.ndarray
    # Windows that select the same anchor are consecutive.
    first_window: np.ndarray
    window_count: np.ndarray


def iter_text_chunks(batches: Batches, max_bytes: int = 1 << 20) -> Batches:
    """Yield chunks with at most ``max_bytes`` of ``text``. An oversized row gets its own chunk."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        for rows in slices_by_cost(sizes + _BYTES_PER_ROW, max_bytes):
            yield batch[rows]


def split_words(
    texts: ArrowColumn, separators: bytes = ASCII_WHITESPACE
) -> TokenizedTexts:
    """Tokenize texts on ASCII ``separators``, lowercasing ASCII letters only."""
    data, byte_offsets = flatten_bytes(texts)
    lowercased = data.tobytes().lower()
    in_word = np.frombuffer(
        lowercased.translate(bytes(c not in separators for c in range(256))), bool
    )
    continues_word = np.zeros(len(data) + 1, dtype=bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    hashes = _hash_slices(lowercased, starts, ends - starts)
    return TokenizedTexts(hashes, np.searchsorted(starts, byte_offsets), starts, ends)


def select_anchors(
    words: TokenizedTexts, window_words: int, gram_words: int
) -> Anchors:
    """Select the k-gram with the smallest hash (the minimizer) in each window of a text.

    Selection depends only on the window's words, so identical windows have the same anchor.
    """
    gram_hashes = rolling_hashes(words.hashes, gram_words)
    window_starts, text_indices = words.windows(window_words)
    minimizer_positions = sliding_window_argmin(
        gram_hashes, window_words - gram_words + 1
    )[window_starts]
    run_starts = np.flatnonzero(run_start_mask(minimizer_positions))
    positions = minimizer_positions[run_starts]
    window_counts = np.diff(run_starts, append=len(window_starts))
    return Anchors(
        text_indices[run_starts],
        positions,
        gram_hashes[positions],
        window_starts[run_starts],
        window_counts,
    )


def _hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash each slice of ``data``, eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    hashes += lengths.astype(np.uint64) * GOLDEN_RATIO_64
    long_slices = np.flatnonzero(lengths > 8)
    extra_block_counts = (lengths[long_slices] - 1) // 8
    slice_indices = np.repeat(long_slices, extra_block_counts)
    block_offsets = 8 * concat_ranges(
        np.ones_like(extra_block_counts), extra_block_counts
    )
    byte_masks = _LOW_BYTE_MASKS[np.minimum(lengths[slice_indices] - block_offsets, 8)]
    block_hashes = mix(
        mix(uint64_view[starts[slice_indices] + block_offsets] & byte_masks)
        + block_offsets.astype(np.uint64)
    )
    hashes[long_slices] += np.add.reduceat(
        block_hashes, lengths_to_offsets(extra_block_counts)[:-1]
    )
    return hashes
