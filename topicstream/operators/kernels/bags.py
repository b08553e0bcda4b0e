"""Hashed bag-of-words kernels that aggregate word values per text and map them back to words.

A model has one column per hash slot. Each step returns one column per word of each text.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from topicstream.operators.kernels.arrays import (
    encode,
    lengths_to_offsets,
    slices_by_cost,
)

_WORDS_PER_SLICE = 1 << 17
_MIXING_STEPS = 8
# Pseudocount added to every theme in a text, so that no theme gets stuck at zero probability.
_THEME_PRIOR = 0.05


class Bags(NamedTuple):
    """The hashed words of a batch of texts, stored as a flat array with per-text lengths."""

    lengths: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(cls, slots: pa.ListArray) -> "Bags":
        """Build from an Arrow array with one list of hash slots per text."""
        return cls(
            slots.value_lengths().fill_null(0).to_numpy(), slots.flatten().to_numpy()
        )

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word columns into one column per text."""
        sums = np.zeros((len(values), len(self.lengths)), values.dtype)
        non_empty = self.lengths > 0
        sums[:, non_empty] = np.add.reduceat(
            values, lengths_to_offsets(self.lengths)[:-1][non_empty], axis=1
        )
        return sums

    def for_each_word(self, values: np.ndarray) -> np.ndarray:
        """Repeat each text's column once per word in that text."""
        return np.repeat(values, self.lengths, axis=1)


BagStepFn = Callable[[Bags, np.ndarray], np.ndarray]


def theme_shares(bags: Bags, likelihoods: np.ndarray) -> np.ndarray:
    """Return per-word theme probabilities after iteratively fitting each text's theme mixture."""
    word_likelihoods = likelihoods[:, bags.slots]
    shares = word_likelihoods / word_likelihoods.sum(axis=0)
    for _ in range(_MIXING_STEPS):
        shares = word_likelihoods * bags.for_each_word(
            bags.sum_by_text(shares) + _THEME_PRIOR
        )
        shares /= shares.sum(axis=0)
    return shares


def text_vectors(bags: Bags, model: np.ndarray) -> np.ndarray:
    """Return, for each word, a 1 followed by the weighted mean of the word vectors in its text.

    The first row of ``model`` holds the weights, and the remaining rows hold the word vectors.
    """
    sums = bags.sum_by_text(model[:, bags.slots] * model[0, bags.slots])
    return bags.for_each_word(sums / np.where(sums[0] > 0, sums[0], 1))


def sum_by_key(
    batch: pa.RecordBatch, key_column: str, step_fn: BagStepFn, model: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Apply ``step_fn`` and sum its output into a ``vector`` per key in the list ``key_column``."""
    for rows in slices_by_cost(Bags.of(batch["slots"]).lengths, _WORDS_PER_SLICE):
        keys, key_indices = encode(batch[key_column][rows].flatten())
        values = step_fn(Bags.of(batch["slots"][rows]), model)
        sums = np.array(
            [np.bincount(key_indices, row, len(keys)) for row in values], np.float64
        )
        yield pa.record_batch({"key": keys, "vector": matrix_to_list_array(sums)})


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per column."""
    offsets = len(matrix) * np.arange(matrix.shape[1] + 1, dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.T.ravel())
