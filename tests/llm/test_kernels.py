"""Property-based tests of the array kernels against pure-Python reference implementations."""

from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpora import words_of
from topicstream.llm.kernels.columns import varint_column, decode_varints
from topicstream.llm.kernels.hashes import (
    HashIndex,
    argsort_hashes,
    sliding_window_argmin,
)
from topicstream.llm.kernels.overlap import InvertedIndex, merge_skip
from topicstream.llm.kernels.words import split_words

property_settings = settings(deadline=None, database=None, derandomize=True)
HASHES = st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 5), max_size=40)
SETS = st.lists(st.sets(st.integers(0, 15), min_size=1), min_size=1, max_size=8)


@property_settings
@given(st.lists(st.none() | st.text("aAbéÉ𝔘\x00 \t\n\u00a0", max_size=60), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    tokenized = split_words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in words_of(text)]
    assert tokenized.counts.tolist() == [len(words_of(text)) for text in texts]
    assert (
        len(set(zip(expected, tokenized.hashes)))
        == len(set(expected))
        == len(set(tokenized.hashes))
    )


@property_settings
@given(st.lists(st.integers(0, 2**62)))
def test_varints_round_trip(values):
    column = varint_column(
        np.array(values, dtype=np.int64), [0, len(values) // 2, len(values)]
    )
    assert decode_varints(column).tolist() == values


@property_settings
@given(HASHES)
def test_argsort_hashes_is_stable(values):
    hashes = np.array(values, dtype=np.uint64)
    assert argsort_hashes(hashes).tolist() == sorted(
        range(len(values)), key=values.__getitem__
    )


@property_settings
@given(HASHES, HASHES)
def test_hash_index_matches_linear_search(keys, queries):
    keys = list(set(keys))
    positions = HashIndex(np.array(keys, dtype=np.uint64)).find(
        np.array(queries, dtype=np.uint64)
    )
    assert positions.tolist() == [
        keys.index(value) if value in keys else -1 for value in queries
    ]


@property_settings
@given(st.lists(st.integers(0, 6), max_size=40), st.integers(1, 12))
def test_sliding_window_argmin_returns_first_minimum(values, width):
    starts = range(len(values) - width + 1)
    expected = [
        min(range(start, start + width), key=values.__getitem__) for start in starts
    ]
    assert (
        sliding_window_argmin(np.array(values, dtype=np.uint64) << 32, width).tolist()
        == expected
    )


@property_settings
@given(SETS, st.integers(1, 6))
def test_merge_skip_returns_all_values_meeting_min_count(sets, min_count):
    counts = Counter(value for values in sets for value in values)
    expected = sorted(
        (value, count) for value, count in counts.items() if count >= min_count
    )
    assert list(merge_skip([sorted(values) for values in sets], min_count)) == expected


@property_settings
@given(
    SETS, st.sets(st.integers(0, 17), min_size=1), st.integers(1, 9), st.integers(0, 8)
)
def test_inverted_index_finds_all_sets_meeting_min_overlap(
    sets, query, min_overlap, id_limit
):
    index = InvertedIndex([np.array(list(values)) for values in sets])
    matches = index.search(np.array(list(query)), min_overlap, min(id_limit, len(sets)))
    overlaps = enumerate(len(values & query) for values in sets[:id_limit])
    assert list(zip(*matches)) == [
        (set_id, size) for set_id, size in overlaps if size >= min_overlap
    ]
