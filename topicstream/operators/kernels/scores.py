"""Sum word weights per text and topic, and select the top-k topics for each text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from topicstream.operators.kernels.arrays import (
    encode,
    lengths_to_offsets,
    concat_ranges,
    slices_by_cost,
)

# Texts are scored in slices of about this many weights so that each slice fits in the CPU cache.
_SLICE_WEIGHTS = 1 << 16
# Up to this many (text, topic) cells per weight, a dense bincount is faster than sorting.
_CELLS_PER_WEIGHT = 8
_SLICE_WORDS = 1 << 16


class WeightMatrix(NamedTuple):
    """Word-by-topic weights in compressed sparse row (CSR) format. Topics are sorted by name."""

    words: pa.Array
    topics: pa.Array
    topic_sizes: np.ndarray
    row_starts: np.ndarray
    columns: np.ndarray
    weights: np.ndarray


def build_matrix(entries: pa.Table) -> WeightMatrix:
    """Build a CSR matrix from ``word``, ``subreddit``, ``weight`` and per-topic ``word_count``."""
    words = entries["word"].combine_chunks().dictionary_encode()
    rows = words.indices.to_numpy()
    topics, columns = encode(entries["subreddit"])
    topic_sizes = np.zeros(len(topics), np.int64)
    topic_sizes[columns] = entries["word_count"].to_numpy()
    row_order = np.argsort(rows, kind="stable")
    return WeightMatrix(
        words.dictionary,
        topics,
        topic_sizes,
        lengths_to_offsets(np.bincount(rows)),
        columns[row_order].astype(np.int32),
        entries["weight"].to_numpy()[row_order],
    )


def combine_matrices(
    common: WeightMatrix,
    rare: WeightMatrix,
    texts: pa.ListArray,
    topic_mask: np.ndarray | None = None,
) -> WeightMatrix:
    """Combine all of ``rare`` with the rows of ``common`` whose words occur in ``texts``.

    If given, ``topic_mask`` selects which topics of ``common`` to keep weights for.
    """
    rows = np.flatnonzero(
        pc.is_in(common.words, texts.flatten()).to_numpy(zero_copy_only=False)
    )
    lengths = np.diff(common.row_starts)[rows]
    entry_indices = concat_ranges(common.row_starts[rows], lengths)
    row_starts = lengths_to_offsets(lengths)
    if topic_mask is not None:
        entry_mask = topic_mask[common.columns[entry_indices]]
        entry_indices = entry_indices[entry_mask]
        row_starts = lengths_to_offsets(entry_mask)[row_starts]
    topic_names, topic_ids = encode(pa.concat_arrays([common.topics, rare.topics]))
    topic_sizes = np.zeros(len(topic_names), np.int64)
    topic_sizes[topic_ids] = np.concatenate((common.topic_sizes, rare.topic_sizes))
    return WeightMatrix(
        pa.concat_arrays([common.words.take(rows), rare.words]),
        topic_names,
        topic_sizes,
        np.concatenate((row_starts[:-1], rare.row_starts + len(entry_indices))),
        topic_ids[
            np.concatenate(
                (common.columns[entry_indices], rare.columns + len(common.topics))
            )
        ],
        np.concatenate((common.weights[entry_indices], rare.weights)),
    )


def rank_topics(
    matrix: WeightMatrix,
    texts: pa.ListArray,
    count: int,
    decimals: int,
    with_total: bool,
) -> pa.StructArray:
    """Return each text's ``best`` topics and, optionally, ``log_total`` (log-sum-exp of all scores).

    Runtime scales with the number of matching weights, regardless of the number of topics.
    """
    num_topics = max(len(matrix.topics), 1)
    text_ids, word_ids, term_counts = _count_known_words(matrix, texts)
    starts = matrix.row_starts[word_ids]
    lengths = matrix.row_starts[word_ids + 1] - starts
    text_offsets = lengths_to_offsets(np.bincount(text_ids, minlength=len(texts)))
    costs = np.diff(lengths_to_offsets(lengths)[text_offsets]) + 1

    best_topics = np.full((len(texts), min(count, num_topics)), -1)
    best_scores = np.zeros(best_topics.shape)
    log_totals = np.full(len(texts), -np.inf)
    for text_slice in slices_by_cost(costs, _SLICE_WEIGHTS):
        word_slice = slice(
            text_offsets[text_slice.start], text_offsets[text_slice.stop]
        )
        entry_indices = concat_ranges(starts[word_slice], lengths[word_slice])
        cells = np.repeat(
            (text_ids[word_slice] - text_slice.start) * num_topics, lengths[word_slice]
        )
        cells += matrix.columns[entry_indices]
        weights = matrix.weights[entry_indices] * np.repeat(
            term_counts[word_slice], lengths[word_slice]
        )
        cells, scores = _sum_cells(cells, weights)
        bounds = np.searchsorted(
            cells, np.arange(text_slice.stop - text_slice.start + 1) * num_topics
        )
        scored_texts = np.flatnonzero(np.diff(bounds))
        segment_starts = bounds[scored_texts]
        rows = text_slice.start + scored_texts
        top_indices = _top_k_per_segment(
            np.round(scores, decimals), segment_starts, best_topics.shape[1]
        )
        best_topics[rows] = np.where(
            top_indices < 0, -1, cells[top_indices] % num_topics
        )
        best_scores[rows] = scores[top_indices]
        if with_total:
            log_totals[rows] = _log_sum_exp(scores, segment_starts)

    is_valid = best_topics >= 0
    candidates = pa.StructArray.from_arrays(
        [
            matrix.topics.take(best_topics[is_valid]),
            best_scores[is_valid],
            matrix.topic_sizes[best_topics[is_valid]],
        ],
        ["subreddit", "score", "word_count"],
    )
    topic_lists = pa.ListArray.from_arrays(
        lengths_to_offsets(is_valid.sum(axis=1)).astype(np.int32), candidates
    )
    totals = log_totals if with_total else pa.nulls(len(texts), pa.float64())
    return pa.StructArray.from_arrays([topic_lists, totals], ["best", "log_total"])


def rank_block(
    common: WeightMatrix,
    rare: WeightMatrix,
    topic_mask: np.ndarray,
    texts: pa.ChunkedArray,
    count: int,
    decimals: int,
    with_total: bool,
) -> pa.ChunkedArray:
    """Rank topics for a non-empty block of ``texts``, slice by slice to bound working memory."""
    costs = pc.list_value_length(texts).fill_null(0).to_numpy() + 1
    rankings = []
    for text_slice in slices_by_cost(costs, _SLICE_WORDS):
        words = texts[text_slice].combine_chunks()
        matrix = combine_matrices(common, rare, words, topic_mask)
        rankings.append(rank_topics(matrix, words, count, decimals, with_total))
    return pa.chunked_array(rankings)


def _count_known_words(
    matrix: WeightMatrix, texts: pa.ListArray
) -> tuple[np.ndarray, ...]:
    """Return the text index, matrix row and count of each distinct in-vocabulary word per text."""
    batch_words = texts.flatten().dictionary_encode()
    # Hashing the batch's words and probing with the vocabulary is cheaper than the reverse.
    positions = (
        pc.index_in(matrix.words, batch_words.dictionary).fill_null(-1).to_numpy()
    )
    row_lookup = np.full(len(batch_words.dictionary), -1)
    row_lookup[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
    rows = row_lookup[batch_words.indices.to_numpy()]
    text_ids = np.repeat(
        np.arange(len(texts)), texts.value_lengths().fill_null(0).to_numpy()
    )
    vocab_size = max(len(matrix.words), 1)
    pairs, term_counts = np.unique(
        (text_ids * vocab_size + rows)[rows >= 0], return_counts=True
    )
    return pairs // vocab_size, pairs % vocab_size, term_counts.astype(np.float64)


def _sum_cells(cells: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct cells and their summed weights, including zero-weight cells."""
    if cells.max(initial=0) < _CELLS_PER_WEIGHT * len(cells):
        unique_cells = np.flatnonzero(np.bincount(cells) > 0)
        return unique_cells, np.bincount(cells, weights)[unique_cells]
    unique_cells, inverse = np.unique(cells, return_inverse=True)
    return unique_cells, np.bincount(inverse, weights).astype(np.float64)


def _top_k_per_segment(
    scores: np.ndarray, segment_starts: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the top ``k`` scores in each segment, padded with -1.

    Ties are broken by lowest index. Modifies ``scores`` in place.
    """
    lengths = np.diff(segment_starts, append=len(scores))
    top_indices = np.empty((len(segment_starts), k), np.int64)
    for rank in range(k):
        max_scores = np.maximum.reduceat(scores, segment_starts)
        ties = np.flatnonzero(~(scores < np.repeat(max_scores, lengths)))
        argmax = ties[np.searchsorted(ties, segment_starts)]
        top_indices[:, rank] = np.where(np.isneginf(max_scores), -1, argmax)
        scores[argmax] = -np.inf
    return top_indices


def _log_sum_exp(scores: np.ndarray, segment_starts: np.ndarray) -> np.ndarray:
    max_scores = np.maximum.reduceat(scores, segment_starts)
    scaled = np.exp(
        scores - np.repeat(max_scores, np.diff(segment_starts, append=len(scores)))
    )
    return max_scores + np.log(np.add.reduceat(scaled, segment_starts))
