"""Builds and traverses the part of a weighted backoff automaton reachable from a block of texts."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicstream.llm.kernels.blocks import Block, decode_block, decode_totals
from topicstream.llm.kernels.columns import list_parent_indices
from topicstream.llm.kernels.hashes import (
    GOLDEN_RATIO_64,
    HashIndex,
    distinct,
    mix,
    rolling_hashes,
)
from topicstream.operators.kernels.arrays import lengths_to_offsets, concat_ranges

SCORE_SCHEMA = (
    "doc_id bigint, trains boolean, n_tokens bigint, n_known bigint, base_score double, "
    "score double"
)
_START, _END = mix(np.array([1, 2], dtype=np.uint64))
_ROOT_STATE = 0
_LANE_TOKENS = 128


class Smoothing(NamedTuple):
    """Controls how much probability mass is reserved for n-grams unseen in training.

    Unigrams get ``(count + added) / (tokens + added * (distinct tokens + 1))``. For a context seen
    ``c`` times, the lower-order distribution has a weight of ``strength * c ** growth``
    observations. This is Witten-Bell smoothing, with the number of distinct continuations estimated
    by Heaps' law.
    """

    added: float = 0.1
    strength: float = 4.0
    growth: float = 0.75


class Model(NamedTuple):
    """Global model parameters shared by all blocks."""

    order: int
    smoothing: Smoothing
    tokens: int
    distinct_tokens: int

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        """Return smoothed unigram probabilities for tokens with the given training ``counts``."""
        pseudocount = self.smoothing.added
        return (counts + pseudocount) / (
            self.tokens + pseudocount * (self.distinct_tokens + 1)
        )

    def backoff(self, counts: np.ndarray) -> np.ndarray:
        """Return backoff weights for contexts with the given training ``counts``."""
        prior = self.smoothing.strength * np.maximum(counts, 1) ** self.smoothing.growth
        return prior / (counts + prior)


class Tape(NamedTuple):
    """A block's concatenated texts, each with ``order - 1`` start markers and one end marker."""

    symbols: np.ndarray
    # Positions of the words and end markers, and the index of the text each belongs to.
    tokens: np.ndarray
    texts: np.ndarray
    # Whether the n-grams ending at each position are training data. Includes those ending at a
    # training text's last start marker, because they are the context of its first token.
    trains: np.ndarray

    @classmethod
    def of(cls, block: Block, order: int) -> "Tape":
        """Pad and concatenate the texts of ``block``."""
        offsets = lengths_to_offsets(block.word_counts + order)
        starts = offsets[:-1] + order - 1
        symbols = np.full(offsets[-1], _START)
        symbols[concat_ranges(starts, block.word_counts)] = block.hashes
        symbols[offsets[1:] - 1] = _END
        is_train = np.zeros(len(symbols), dtype=bool)
        is_train[
            concat_ranges(
                starts[block.counted] - 1, block.word_counts[block.counted] + 2
            )
        ] = True
        lengths = block.word_counts + 1
        return cls(
            symbols,
            concat_ranges(starts, lengths),
            list_parent_indices(lengths),
            is_train,
        )

    def ngrams(self, length: int) -> np.ndarray:
        """Return the hash of the n-gram ending at each position."""
        return rolling_hashes(
            np.concatenate((np.full(length - 1, _END), self.symbols)), length
        )


class Automaton:
    """A backoff automaton with a state per context and an arc per n-gram seen in training.

    A state's failure arc drops the oldest token from the context and carries the backoff weight. It
    is taken when no arc matches the next token. The root (empty context) has an arc for every token.
    """

    def __init__(self, tape: Tape, counts: Sequence[np.ndarray], model: Model) -> None:
        """``counts[n - 1]`` holds the counts of the tape's distinct n-grams of length ``n``."""
        arc_keys, weights, targets = [], [], []
        failures = [np.array([_ROOT_STATE], dtype=np.int32)]
        backoffs = [np.ones(1)]
        # For the previous order: the id of the n-gram ending at each position, and each id's state.
        prev_ids = np.zeros(len(tape.symbols), dtype=np.int32)
        next_states = failures[0]
        for length, count in enumerate(counts, start=1):
            _, ends, ngram_ids = distinct(tape.ngrams(length))
            context = prev_ids[ends - 1]
            suffix = prev_ids[ends]
            if length == 1:
                self.unigram_counts = count[ngram_ids]
                prob = model.unigram(count)
                is_arc = np.ones(len(count), dtype=bool)
            else:
                context_count = counts[length - 2][context]
                backoff = backoffs[-1][context]
                prob = (1 - backoff) * count / np.maximum(
                    context_count, 1
                ) + backoff * prob[suffix]
                is_arc = (count > 0) & (context_count > 0)
            arc_keys.append(
                _hash_arcs(next_states[context[is_arc]], tape.symbols[ends[is_arc]])
            )
            weights.append(np.log10(prob[is_arc]))
            prev_ids = ngram_ids
            next_states = next_states[suffix]
            if length < model.order:
                states = sum(map(len, failures)) + np.arange(len(count), dtype=np.int32)
                failures.append(next_states)
                backoffs.append(model.backoff(count))
                next_states = np.where(count > 0, states, next_states)
            targets.append(next_states[is_arc])
        self._arcs = HashIndex(np.concatenate(arc_keys))
        self._weights = np.concatenate(weights)
        self._targets = np.concatenate(targets)
        self._failures = np.concatenate(failures)
        self._failure_weights = np.log10(np.concatenate(backoffs))

    def step(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one symbol per state, and return the next states and log10 probabilities."""
        states, log_probs = states.copy(), np.zeros(len(states))
        arcs = self._arcs.find(_hash_arcs(states, symbols))
        unmatched = np.flatnonzero(arcs < 0)
        while len(unmatched):
            log_probs[unmatched] += self._failure_weights[states[unmatched]]
            states[unmatched] = self._failures[states[unmatched]]
            arcs[unmatched] = self._arcs.find(
                _hash_arcs(states[unmatched], symbols[unmatched])
            )
            unmatched = unmatched[arcs[unmatched] < 0]
        return self._targets[arcs], log_probs + self._weights[arcs]

    def traverse(self, symbols: np.ndarray, context_size: int) -> np.ndarray:
        """Consume ``symbols`` from left to right, and return the log10 probability of each.

        A state depends only on the last ``context_size`` symbols, so the traversal is vectorised
        over fixed-size lanes. Each lane starts that many symbols early to recover its initial state.
        """
        lane_starts = np.arange(0, len(symbols), _LANE_TOKENS)
        states = np.full(len(lane_starts), _ROOT_STATE, dtype=np.int32)
        log_probs = np.empty((context_size + _LANE_TOKENS, len(lane_starts)))
        for offset in range(len(log_probs)):
            lane_symbols = symbols.take(
                lane_starts + offset - context_size, mode="wrap"
            )
            states, log_probs[offset] = self.step(states, lane_symbols)
        return log_probs[context_size:].T.ravel()[: len(symbols)]


def tally_ngrams(
    block: Block, order: int, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-gram hashes and a training mask. Non-training n-grams are looked up, not counted."""
    tape = Tape.of(block, order)
    return tape.ngrams(length), tape.trains


def score_block(row: pa.Table, replies: pa.Table, model: Model) -> pa.Table:
    """Build one block's automaton from the n-gram counts in ``replies``, and score its texts."""
    block = decode_block(row)
    tape = Tape.of(block, model.order)
    lengths = range(1, model.order + 1)
    counts = [
        decode_totals(replies.filter(pc.equal(replies["length"], n))) for n in lengths
    ]
    automaton = Automaton(tape, counts, model)
    log_probs = automaton.traverse(tape.symbols, model.order - 1)[tape.tokens]
    unigram_counts = automaton.unigram_counts[tape.tokens]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "trains": block.counted,
            "n_tokens": block.word_counts + 1,
            "n_known": np.bincount(tape.texts, unigram_counts > 0).astype(np.int64),
            "base_score": np.bincount(
                tape.texts, np.log10(model.unigram(unigram_counts))
            ),
            "score": np.bincount(tape.texts, log_probs),
        }
    )


def _hash_arcs(states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return mix(mix(symbols) + states.astype(np.uint64) * GOLDEN_RATIO_64)
