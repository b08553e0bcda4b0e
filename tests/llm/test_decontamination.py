"""Test winnowing-based decontamination against a brute-force lookup of every window."""

import random
from collections import defaultdict

import pytest

from tests.llm.corpora import (
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    prose,
    positions_to_spans,
    collect_tuples,
    sliding_windows,
    words_of,
)
from topicstream.llm.decontamination import Decontaminator

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEM_SCHEMA = "item_id bigint, text string"


def make_contaminated_corpus():
    rng = random.Random(10)
    texts = [
        prose(rng, num_words, 100_000)
        for num_words in (1, 3, 7, 9, 10, 11, 40, 40, 400)
    ]
    texts += [texts[6][5:30] + prose(rng, 9), ["ha"] * 14]
    items = [(i, ", ".join(words)) for i, words in enumerate(texts)]
    items += [
        items[6],
        (7, "Émile émile"),
        (None, "negative id"),
        (20, None),
        (21, "?!"),
    ]
    docs = []
    for doc_id in range(150):
        item_words = rng.choice(texts)
        start = rng.choice([0, rng.randrange(len(item_words))])
        excerpt = item_words[start : start + rng.randrange(8, 25)]
        words = (
            prose(rng, rng.randrange(30))
            + excerpt * rng.randrange(3)
            + prose(rng, doc_id % 5)
        )
        docs.append((doc_id, rng.choice([" ", "-", "_\n"]).join(words).capitalize()))
    return [*docs, docs[3], *make_edge_case_docs(1000)], items


def reference_overlap(docs, items):
    item_ids_by_window = defaultdict(set)
    for item_id, text in items:
        words = words_of(text, WORD_PATTERN)
        for window in sliding_windows(words, min(len(words) or 1, 10)):
            item_ids_by_window[window].add(item_id)
    for doc_id, text in docs:
        words = words_of(text, WORD_PATTERN)
        hit_positions = set()
        item_ids = set()
        for length in range(1, 11):
            for start, window in enumerate(sliding_windows(words, length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_window[window]
        yield doc_id, len(words), len(hit_positions), positions_to_spans(
            hit_positions
        ), sorted(item_ids - {None})


@pytest.mark.parametrize(
    "finder", [Decontaminator(), Decontaminator(gram_words=1, sieve_bytes=8)]
)
def test_overlap_matches_brute_force(spark, finder):
    docs, items = make_contaminated_corpus()
    rows = finder.overlap(
        create_docs_df(spark, docs), create_docs_df(spark, items, ITEM_SCHEMA)
    ).collect()
    actual = [(*row[:3], list(map(tuple, row.spans)), row.item_ids) for row in rows]
    assert 40 < sum(row.n_hit > 0 for row in rows) < 120
    assert sort_rows(actual) == sort_rows(reference_overlap(docs, items))


def test_clean_drops_only_contaminated_rows(spark):
    clean_rows = [(1, "what is six"), (2, None), (None, "fine")]
    docs_df = create_docs_df(
        spark, [*clean_rows, (1, "So: WHAT is seven?"), (None, "what is seven")]
    )
    items_df = spark.createDataFrame(
        [("q1", "What is seven?")], "item_id string, text string"
    )
    clean_df = Decontaminator().clean(docs_df, items_df)
    assert clean_df.columns == docs_df.columns
    assert collect_tuples(clean_df, "doc_id", "text") == sort_rows(clean_rows)


@pytest.mark.parametrize("docs, items", [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_no_overlap_when_either_table_is_empty(spark, docs, items):
    overlap_df = Decontaminator().overlap(
        create_docs_df(spark, docs), create_docs_df(spark, items, ITEM_SCHEMA)
    )
    assert collect_tuples(overlap_df, "n_hit", "spans", "item_ids") == [
        (0, [], [])
    ] * len(docs)


def test_repeated_window_shared_by_many_items_avoids_row_explosion(spark):
    prompt = "which one of the following answers to this is right"
    repeats = 30_000
    docs_df = create_docs_df(spark, [(1, " ".join([prompt] * repeats))])
    items_df = create_docs_df(
        spark, [(i, f"{prompt} q{i}") for i in range(repeats)], ITEM_SCHEMA
    )
    (row,) = Decontaminator().overlap(docs_df, items_df).collect()
    assert list(map(tuple, row.spans)) == [(0, 10 * repeats)]
    assert row.item_ids == list(range(repeats))
