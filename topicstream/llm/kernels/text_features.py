"""Language-independent text features based on character, word and repetition statistics."""

import string

import numpy as np
import pyarrow as pa

from topicstream.llm.kernels.columns import flatten_bytes, list_parent_indices
from topicstream.llm.kernels.hashes import (
    GOLDEN_RATIO_64,
    distinct,
    mix,
    rolling_hashes,
)
from topicstream.llm.kernels.words import split_words, iter_text_chunks

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
}
FEATURES = (
    *_CHARACTER_CLASSES,
    "length",
    "short_words",
    "long_words",
    "bare_symbols",
    "trailing_symbols",
    "stutter",
    "repeated_words",
    "repeated_triples",
    "commonest_word",
)
_IS_SYMBOL_BYTE = np.isin(
    np.arange(256), list((_CHARACTER_CLASSES["symbols"] + "!").encode())
)


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Values are in [0, 1], and 0 for an empty text."""
    chunks = iter_text_chunks(iter([pa.record_batch({"text": texts})]))
    return np.vstack(
        [np.empty((0, len(FEATURES))), *(_measure(c["text"]) for c in chunks)]
    )


def _measure(texts: pa.Array) -> np.ndarray:
    data, byte_offsets = flatten_bytes(texts)
    words = split_words(texts)
    word_text_indices = list_parent_indices(words.counts)
    word_lengths = words.ends - words.starts

    def compute_word_ratio(
        counts: np.ndarray, text_indices: np.ndarray = word_text_indices
    ) -> np.ndarray:
        return np.bincount(text_indices, counts, len(texts)) / np.maximum(
            words.counts, 1
        )

    def count_ngram_repeats(length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the repeat count and text index of each distinct n-gram in each text."""
        starts, text_indices = words.windows(length)
        keys = (
            rolling_hashes(words.hashes, length)[starts]
            + text_indices.astype(np.uint64) * GOLDEN_RATIO_64
        )
        grouped = distinct(mix(keys))
        return np.bincount(grouped.rank) - 1, text_indices[grouped.first]

    raw_bytes = data.tobytes()
    non_whitespace_counts = np.maximum(
        np.bincount(word_text_indices, word_lengths, len(texts)), 1
    )
    features = {}
    for name, chars in _CHARACTER_CLASSES.items():
        class_mask = raw_bytes.translate(
            bytes(chr(code) in chars for code in range(256))
        )
        positions = np.flatnonzero(np.frombuffer(class_mask, bool))
        features[name] = (
            np.diff(np.searchsorted(positions, byte_offsets)) / non_whitespace_counts
        )
    starts_with_symbol = _IS_SYMBOL_BYTE[data[words.starts]]
    ends_with_symbol = _IS_SYMBOL_BYTE[data[words.ends - 1]]
    bigram_starts, bigram_text_indices = words.windows(2)
    repeat_counts, repeat_text_indices = count_ngram_repeats(1)
    max_repeats = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(max_repeats, repeat_text_indices, repeat_counts)
    features |= {
        "length": words.counts / (words.counts + 50),
        "short_words": compute_word_ratio((word_lengths <= 3) & ~ends_with_symbol),
        "long_words": compute_word_ratio(word_lengths > 20),
        "bare_symbols": compute_word_ratio(starts_with_symbol & ends_with_symbol),
        "trailing_symbols": compute_word_ratio(ends_with_symbol),
        "stutter": compute_word_ratio(
            words.hashes[bigram_starts] == words.hashes[bigram_starts + 1],
            bigram_text_indices,
        ),
        "repeated_words": compute_word_ratio(repeat_counts, repeat_text_indices),
        "repeated_triples": compute_word_ratio(*count_ngram_repeats(3)),
        "commonest_word": max_repeats / np.maximum(words.counts, 1),
    }
    return np.column_stack([features[name] for name in FEATURES])
