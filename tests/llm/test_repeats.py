"""Tests for sparse suffix array passage deduplication against a sliding-window reference."""

import math
import random
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    prose,
    positions_to_spans,
    sliding_windows,
    words_of,
)
from topicstream.llm.repeats import remove_repeated_passages


def make_repeated_passage_corpus(length):
    """Build documents with overlapping excerpts of shared passages, some just under ``length``."""
    rng = random.Random(length)
    passages = [prose(rng, 3 * length) for _ in range(3)] + [["la"] * 3 * length]
    docs = []
    for doc_id in range(120):
        words = prose(rng, rng.randrange(length))
        for _ in range(rng.randrange(3)):
            start = rng.randrange(2 * length)
            words += rng.choice(passages)[start : start + length + rng.randrange(-2, 9)]
            words += prose(rng, rng.randrange(8))
        docs.append((doc_id, rng.choice([" ", "\n", " \t"]).join(words)))
    footer = " ".join(prose(rng, length))
    docs += [(200 + i, f"{' '.join(prose(rng, 3, 5))} {footer}") for i in range(60)]
    return [*docs, *make_edge_case_docs(1000), (None, footer)]


def reference_repeats(docs, length):
    doc_ids_by_window = defaultdict(set)
    for doc_id, text in docs:
        for window in sliding_windows(words_of(text), length):
            doc_ids_by_window[window].add(math.inf if doc_id is None else doc_id)
    for doc_id, text in docs:
        words, repeated, removed = words_of(text), set(), set()
        for start, window in enumerate(sliding_windows(words, length)):
            if len(doc_ids_by_window[window]) > 1:
                repeated.update(range(start, start + length))
                if min(doc_ids_by_window[window]) != doc_id:
                    removed.update(range(start, start + length))
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        counts = (doc_id, len(words), len(repeated), len(removed))
        yield *counts, positions_to_spans(repeated), positions_to_spans(
            removed
        ), remaining_words


@pytest.mark.parametrize(
    "length, anchor, bucket_size", [(50, 20, 256), (50, 20, 3), (9, 2, 40)]
)
def test_spans_match_sliding_window_reference(spark, length, anchor, bucket_size):
    docs = make_repeated_passage_corpus(length)
    rows = remove_repeated_passages(
        create_docs_df(spark, docs), length, anchor, bucket_size
    ).collect()
    actual = [
        (*row[:4], *(list(map(tuple, spans)) for spans in row[4:6]), words_of(row.text))
        for row in rows
    ]
    assert sort_rows(actual) == sort_rows(reference_repeats(docs, length))


def test_keeps_passage_in_first_document_and_preserves_other_text(spark):
    docs = [
        (1, "a b c d e"),
        (2, "Éé\tA b  c d\nEnd."),
        (3, "x y z w x y z w"),
        (4, None),
    ]
    rows = remove_repeated_passages(
        create_docs_df(spark, docs), min_words=4, anchor_words=2
    ).collect()
    assert {row.doc_id: row.text for row in rows} == {
        **dict(docs),
        2: "Éé\tEnd.",
        4: "",
    }


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_docs_df(spark, [])).count() == 0
