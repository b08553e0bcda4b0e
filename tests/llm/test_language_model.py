"""Test the n-gram automaton against a direct implementation of the smoothing formula."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpora import (
    create_docs_df,
    make_edge_case_docs,
    prose,
    sliding_windows,
    words_of,
)
from topicstream.llm.language_model import score_texts
from topicstream.llm.ngram_counts import CountingLimits

START, END = " start", " end"


def reference_scores(docs, is_training, order):
    """Compute expected scores from in-memory n-gram and history counts, interpolating per token."""

    def extract_ngrams(text):
        return sliding_windows([START] * (order - 1) + words_of(text) + [END], order)

    ngram_counts = Counter()
    history_counts = Counter()
    for doc_id, text in docs:
        for ngram in extract_ngrams(text) if is_training(doc_id) else []:
            ngram_counts.update(ngram[offset:] for offset in range(order))
            history_counts.update(ngram[offset:-1] for offset in range(order))
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def probability(ngram):
        history_count = history_counts[ngram[:-1]]
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.1) / (
                history_count + 0.1 * (vocab_size + 1)
            )
        prior_weight = 4 * max(history_count, 1) ** 0.75
        return (ngram_counts[ngram] + prior_weight * probability(ngram[1:])) / (
            history_count + prior_weight
        )

    return [
        (
            doc_id,
            len(extract_ngrams(text)),
            sum(ngram_counts[ngram[-1:]] > 0 for ngram in extract_ngrams(text)),
            history_counts[()],
            sum(math.log10(probability(ngram[-1:])) for ngram in extract_ngrams(text)),
            sum(math.log10(probability(ngram)) for ngram in extract_ngrams(text)),
        )
        for doc_id, text in docs
    ]


@pytest.mark.parametrize(
    "order, limits",
    [
        (2, CountingLimits()),
        (3, CountingLimits(block_bytes=2000)),
        (3, CountingLimits(block_bytes=2000, keys_per_shard=1000, packets_per_block=7)),
        (5, CountingLimits(block_bytes=9000)),
    ],
)
def test_scores_match_reference_model(spark, order, limits):
    rng = random.Random(order)
    docs = [
        (i, " ".join(prose(rng, rng.randrange(400), 40)).title()) for i in range(60)
    ]
    docs += make_edge_case_docs(100)
    columns = ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    is_training = col("doc_id") % 3 != 0
    scores_df = score_texts(
        create_docs_df(spark, docs), is_training, order, limits=limits
    )
    expected = reference_scores(
        docs, lambda doc_id: doc_id is not None and doc_id % 3, order
    )
    actual, expected = (
        sorted(rows, key=lambda row: repr(row[:2]))
        for rows in (scores_df.select(columns).collect(), expected)
    )
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4:] for row in actual] == [
        pytest.approx(row[4:], rel=1e-10) for row in expected
    ]


def test_held_out_text_scores_higher_in_training_word_order(spark):
    sentence = "the cat sat on the warm mat"
    docs = [
        (0, sentence),
        (1, " ".join(reversed(sentence.split()))),
        *[(2, sentence)] * 20,
    ]
    scores_df = score_texts(create_docs_df(spark, docs), col("doc_id") == 2).filter(
        "not trains"
    )
    original_row, reversed_row = scores_df.orderBy("doc_id").collect()
    assert original_row.base_score == pytest.approx(reversed_row.base_score)
    assert original_row.score > original_row.base_score > reversed_row.score
    assert original_row.perplexity < reversed_row.perplexity


@pytest.mark.parametrize("docs", [[], [(1, "never learned"), (2, None)]])
def test_scores_are_zero_without_training_data(spark, docs):
    rows = score_texts(create_docs_df(spark, docs), lit(False)).collect()
    assert [(row.n_known, row.train_tokens, row.score) for row in rows] == [
        (0, 0, 0.0)
    ] * len(docs)
