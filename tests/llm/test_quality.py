"""Test quality ranking on held-out documents and filtering at a requested quantile."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    prose,
    collect_tuples,
)
from topicstream.llm.kernels.text_features import FEATURES, extract_text_features
from topicstream.llm.quality import drop_low_quality, rank_quality

LABEL_SCHEMA = "doc_id bigint, quality int"
# Synthetic corruptions used to generate low-quality text.
CORRUPTIONS = (
    lambda words: [f"{word}$$" for word in words],
    lambda words: [word.upper() for word in words],
    lambda words: [word for word in words[:9] for _ in range(12)],
    lambda words: [str(len(word) * 7919) for word in words],
)


def make_mixed_quality_docs():
    """Build a corpus in which every fifth document is corrupted."""
    rng = random.Random(6)
    texts = [prose(rng, rng.randrange(20, 300)) for _ in range(400)]
    return [
        (i, " ".join(rng.choice(CORRUPTIONS)(w) if i % 5 == 0 else w))
        for i, w in enumerate(texts)
    ]


def test_text_features_match_expected_values():
    null_features, text_features = extract_text_features(
        pa.array([None, "Go go go go | 42!"])
    )
    assert not null_features.any()
    char_ratios = {
        "capitals": 1 / 12,
        "digits": 2 / 12,
        "exclamations": 1 / 12,
        "symbols": 1 / 12,
    }
    word_counts = {
        "short_words": 4,
        "bare_symbols": 1,
        "trailing_symbols": 2,
        "stutter": 3,
    }
    word_counts |= {"repeated_words": 3, "repeated_triples": 1, "commonest_word": 3}
    expected = (
        char_ratios
        | {name: count / 6 for name, count in word_counts.items()}
        | {"length": 6 / 56}
    )
    assert text_features == pytest.approx([expected.get(name, 0) for name in FEATURES])


def test_classifies_held_out_documents_despite_label_noise(spark):
    docs_df = create_docs_df(
        spark, make_mixed_quality_docs() + make_edge_case_docs(1000)
    )
    labels = [(i, int((i % 5 > 0) != (i % 37 == 1))) for i in range(200)]
    labels += [labels[3], (4, 0), (6, None), (None, 1), (9999, 0)]
    model, scores_df = rank_quality(
        docs_df, create_docs_df(spark, labels, LABEL_SCHEMA), labelled_per_class=100
    )
    rows = collect_tuples(scores_df, "doc_id", "score")
    assert len(rows) == docs_df.count() and all(0 <= score <= 1 for _, score in rows)
    is_correct = [
        (score >= 0.5) == (i % 5 > 0) for i, score in rows if i in range(200, 400)
    ]
    assert np.mean(is_correct) >= 0.98
    accepted_df = model.accepted(docs_df)
    assert accepted_df.columns == docs_df.columns
    assert collect_tuples(accepted_df, "doc_id") == sort_rows(
        (i,) for i, score in rows if score >= 0.5
    )


def test_filters_rows_by_text_despite_null_or_duplicate_ids(spark):
    docs = make_mixed_quality_docs()
    corrupted_text = docs[0][1]
    clean_text = docs[1][1]
    duplicate_id_rows = [
        (doc_id, text)
        for doc_id in (None, 500)
        for text in (corrupted_text, clean_text, clean_text)
    ]
    docs_df = create_docs_df(
        spark, docs + duplicate_id_rows + make_edge_case_docs(1000)
    )
    labels_df = create_docs_df(
        spark, [(i, int(i % 5 > 0)) for i in range(200)], LABEL_SCHEMA
    )
    accepted_df = drop_low_quality(docs_df, labels_df)
    assert accepted_df.columns == docs_df.columns
    rows = collect_tuples(accepted_df, "doc_id", "text")
    assert [rows.count(row) for row in duplicate_id_rows] == [0, 2, 2, 0, 2, 2]
    assert rows == collect_tuples(
        rank_quality(docs_df, labels_df)[0].accepted(docs_df), "doc_id", "text"
    )


def test_rejects_requested_fraction_of_corpus(spark):
    labels_df = create_docs_df(
        spark, [(i, int(i % 5 > 0)) for i in range(50)], LABEL_SCHEMA
    )
    model, scores_df = rank_quality(
        create_docs_df(spark, make_mixed_quality_docs()), labels_df, reject_share=0.5
    )
    assert scores_df.filter("score < 0.5").count() / 400 == model.rejected_share
    assert model.rejected_share == pytest.approx(0.5, abs=0.02)


@pytest.mark.parametrize("docs", [[], [(1, "same"), (2, "same"), (3, None)]])
@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_accepts_all_documents_when_no_negative_labels_exist(spark, docs, labels):
    model, _ = rank_quality(
        create_docs_df(spark, docs), create_docs_df(spark, labels, LABEL_SCHEMA)
    )
    assert model.accepted(create_docs_df(spark, docs)).count() == len(docs)
