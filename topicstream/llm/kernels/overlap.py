"""Shingle sets and T-occurrence search using DivideSkip (Li, Lu and Lu, 2008)."""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from topicstream.llm.kernels.blocks import Block, decode_block, decode_totals
from topicstream.llm.kernels.columns import (
    binary_column,
    list_column,
    list_parent_indices,
)
from topicstream.llm.kernels.hashes import (
    mix,
    rolling_hashes,
    run_start_mask,
    argsort_hashes,
)
from topicstream.operators.kernels.arrays import lengths_to_offsets, concat_ranges

SET_SCHEMA = (
    "doc_id bigint, n_shingles bigint, digest binary, typicality double, prefix_length bigint, "
    "head_length bigint, shingles array<bigint>"
)
LINK_SCHEMA = "cell bigint, node bigint, root bigint, n_links bigint"
# The cost of a binary search probe relative to a heap operation, as measured in the paper.
_PROBE_COST = 0.0085


def extract_shingles(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's distinct shingles and their document indices, sorted by hash."""
    starts = lengths_to_offsets(block.word_counts)[:-1]
    counts = np.maximum(block.word_counts - words + 1, 0)
    keys = [rolling_hashes(block.hashes, words)[concat_ranges(starts, counts)]]
    doc_idx = [list_parent_indices(counts)]
    for length in range(1, words):
        short_docs = np.flatnonzero(block.word_counts == length)
        word_hashes = block.hashes[
            concat_ranges(starts[short_docs], block.word_counts[short_docs])
        ]
        keys.append(rolling_hashes(word_hashes, length)[::length])
        doc_idx.append(short_docs)
    keys = np.concatenate(keys)
    doc_idx = np.concatenate(doc_idx)
    order = argsort_hashes(keys)
    keys, doc_idx = keys[order], doc_idx[order]
    is_first = run_start_mask(keys) | run_start_mask(doc_idx)
    return keys[is_first], doc_idx[is_first]


def tally_shingles(block: Block, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle keys with a weight of 1 per document, for counting document frequency."""
    keys, _ = extract_shingles(block, words)
    return keys, np.ones(len(keys))


def order_sets(
    row: pa.Table, replies: pa.Table, words: int, threshold: Fraction
) -> pa.Table:
    """List the shingles each document shares with others, rarest first, for prefix filtering.

    Two similar sets share a shingle within their first ``prefix_length`` entries, and within the
    first ``head_length`` entries of the smaller set. The list is empty if a document has too many
    unshared shingles to reach the similarity threshold.
    """
    block = decode_block(row)
    keys, doc_idx = extract_shingles(block, words)
    doc_freq = decode_totals(replies)[np.cumsum(run_start_mask(keys)) - 1]
    n_docs = len(block.word_counts)
    sizes = np.bincount(doc_idx, minlength=n_docs)
    n_shared = np.bincount(doc_idx[doc_freq > 1], minlength=n_docs)
    prefix_lengths = np.clip(n_shared - _min_overlap(sizes, threshold) + 1, 0, n_shared)
    digests = np.zeros((2, n_docs), dtype=np.uint64)
    np.add.at(digests[0], doc_idx, keys)
    np.add.at(digests[1], doc_idx, mix(keys))
    selected = np.flatnonzero((doc_freq > 1) & (prefix_lengths > 0)[doc_idx])
    selected = selected[np.lexsort((doc_freq[selected], doc_idx[selected]))]
    return pa.table(
        {
            "doc_id": block.doc_ids,
            "n_shingles": sizes,
            "digest": binary_column(digests.T, 2 * np.arange(n_docs + 1)),
            "typicality": np.bincount(doc_idx, np.log(doc_freq), n_docs)
            / np.maximum(sizes, 1),
            "prefix_length": prefix_lengths,
            "head_length": n_shared
            - _min_overlap(sizes, 2 * threshold / (1 + threshold))
            + 1,
            "shingles": list_column(
                keys[selected].view(np.int64), n_shared * (prefix_lengths > 0)
            ),
        }
    )


def merge_skip(lists: list[list[int]], min_count: int) -> Iterator[tuple[int, int]]:
    """Yield ``(value, count)`` for values in at least ``min_count`` of the ascending ``lists``."""
    heap = [(values[0], list_idx, 0) for list_idx, values in enumerate(lists)]
    heapq.heapify(heap)
    while len(heap) >= min_count:
        min_value, popped = heap[0][0], []
        while heap and heap[0][0] == min_value:
            popped.append(heapq.heappop(heap))
        if len(popped) >= min_count:
            yield min_value, len(popped)
            target = min_value + 1
        else:
            # No value below the head of the next list can occur in enough lists.
            popped.extend(
                heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))
            )
            target = heap[0][0]
        for _, list_idx, position in popped:
            position = bisect_left(lists[list_idx], target, position)
            if position < len(lists[list_idx]):
                heapq.heappush(heap, (lists[list_idx][position], list_idx, position))


class InvertedIndex:
    """Maps each shingle to a sorted posting list of the ids of the sets that contain it."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self._sets = len(sets)
        self._shingles, list_ids = np.unique(np.concatenate(sets), return_inverse=True)
        self._entries = np.sort(
            list_ids * self._sets
            + list_parent_indices(np.array([len(s) for s in sets]))
        )

    def search(
        self, query: np.ndarray, min_overlap: int, id_limit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return ids and overlaps of sets with at least ``min_overlap`` shingles of ``query``.

        Only set ids below ``id_limit`` are searched. The short posting lists are merged to find
        candidates that can still reach the overlap, and only those are probed in the long lists.
        """
        list_ids = self._lists_of(query)
        starts = np.searchsorted(self._entries, list_ids * self._sets)
        lengths = (
            np.searchsorted(self._entries, list_ids * self._sets + id_limit) - starts
        )
        by_length = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
        if len(by_length) < min_overlap:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        n_long = min(
            int(min_overlap / (_PROBE_COST * math.log2(lengths.max()) + 1)),
            min_overlap - 1,
        )
        long = by_length[:n_long]
        short = by_length[n_long:]
        postings = (
            self._entries[concat_ranges(starts[short], lengths[short])] % self._sets
        ).tolist()
        offsets = lengths_to_offsets(lengths[short]).tolist()
        merged = merge_skip(
            [postings[a:b] for a, b in zip(offsets, offsets[1:])], min_overlap - n_long
        )
        candidates, overlaps = np.array(list(merged), dtype=np.int64).reshape(-1, 2).T
        overlaps = overlaps + self._probe(np.sort(list_ids[long]), candidates).sum(
            axis=0
        )
        return candidates[overlaps >= min_overlap], overlaps[overlaps >= min_overlap]

    def first_shared(self, query: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Return the first shingle of ``query`` that each of the given sets contains."""
        return query[self._probe(self._lists_of(query), set_ids).argmax(axis=0)]

    def _lists_of(self, shingles: np.ndarray) -> np.ndarray:
        positions = np.searchsorted(self._shingles, shingles)
        return np.where(
            self._shingles.take(positions, mode="clip") == shingles, positions, -1
        )

    def _probe(self, list_ids: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        keys = list_ids[:, None] * self._sets + set_ids
        return (
            self._entries.take(np.searchsorted(self._entries, keys), mode="clip")
            == keys
        )


def link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Similarity-join a tile's ``listed`` sets to its other sets, or self-join a diagonal tile.

    Instead of pairs, return one row per matched set with the ``root`` of its connected component
    within the tile. A pair can occur in several cells, but counts towards ``n_links`` only in the
    cell that its rarest common shingle routed it to, as recorded in ``led``.
    """
    tile = tile.sort_by([("listed", "descending"), ("n_shingles", "ascending")])
    nodes, sizes, copies = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "copies")
    )
    sets = [shingles.values.to_numpy() for shingles in tile["shingles"]]
    n_indexed = int(tile["listed"].to_numpy().sum())
    is_diagonal = tile["low"][0] == tile["high"][0]
    roots = nodes.copy()
    link_counts = np.zeros(len(sets), dtype=np.int64)
    is_linked = np.zeros(len(sets), dtype=bool)
    if n_indexed:
        index = InvertedIndex(sets[:n_indexed])
        for query in range(1 if is_diagonal else n_indexed, len(sets)):
            min_overlap = int(_min_overlap(sizes[query], threshold))
            matches, overlaps = index.search(
                sets[query], min_overlap, min(query, n_indexed)
            )
            union_sizes = sizes[query] + sizes[matches] - overlaps
            matches = matches[overlaps >= _min_overlap(union_sizes, threshold)]
            if len(matches):
                prefix = sets[query][: len(sets[query]) - min_overlap + 1]
                routing_shingles = tile["led"][query].values.to_numpy()
                counted = matches[
                    np.isin(index.first_shared(prefix, matches), routing_shingles)
                ]
                link_counts[query] += copies[counted].sum()
                link_counts[counted] += copies[query]
                connected = np.append(matches, query)
                is_linked[connected] = True
                roots[np.isin(roots, roots[connected])] = roots[connected].min()
    result = {
        "cell": tile["cell"],
        "node": nodes,
        "root": roots,
        "n_links": link_counts,
    }
    return pa.table(result).filter(is_linked)


def _min_overlap(union_size: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-union_size * threshold.numerator // threshold.denominator)
