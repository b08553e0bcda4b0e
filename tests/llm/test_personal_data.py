"""Test base PII spans against reference regexes, and the extra spans added by the classifier.

All names, numbers, addresses and keys here are synthetic test data.
"""

import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import create_docs_df, make_edge_case_docs
from topicstream.llm.personal_data.model import (
    SpanClassifier,
    estimate_labeler_accuracy,
    redact,
)

EXTRA_PII_CASES = {
    "Write to jo at example dot org today": ("email", "jo at example dot org"),
    "Please call (212) 555-0147 now": ("phone", "(212) 555-0147"),
    "SSN 123-45-6789 on file": ("ssn", "123-45-6789"),
    'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': (
        "secret",
        "0a1b2c3d4e5f60718293a4b5c6d7e8f9",
    ),
    "They live at 12 Sample Street, upstairs": ("address", "12 Sample Street"),
    "Ask Dr. Maria Exampleton about it": ("person", "Maria Exampleton"),
}
NON_PII_TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "See commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9 and order 4111111111111112.",
    "The Great Barrier Reef is 2300 km long. Build 999.1.2.3 is out.",
    "Anna Anna Anna",
]


def passes_luhn(digits):
    digit_sums = (
        sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))
    )
    return sum(digit_sums) % 10 == 0


def plain_base_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and passes_luhn(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, classifier, texts):
    spans_df = create_docs_df(spark, list(enumerate(texts))).select(
        classifier.spans(col("text"))
    )
    return [spans for (spans,) in spans_df.collect()]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        *EXTRA_PII_CASES,
        *NON_PII_TEXTS,
        *["mail a@example.org or call +1 212 555 0147"] * 30,
    ]
    texts += ["Home Page. " * 500] * 20
    return SpanClassifier.train(
        create_docs_df(spark, [*enumerate(texts), *make_edge_case_docs(1000)])
    )


def test_base_spans_match_reference_regexes(spark, classifier):
    rng = random.Random(7)
    fragments = [
        *"0123456789" * 2,
        *" ..--+()@@_%aZé𝔘\n",
        "25",
        "256",
        "4111 1111 1111 1111",
    ]
    fragments += ["a@b.c", "10.0.", ".1.2", "+49 30 ", "000000000000", "٣"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(1500)]
    expected = list(map(plain_base_spans, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    actual = detect_spans(spark, classifier, texts)
    assert [[span[:3] for span in spans if span.base] for spans in actual] == expected


def test_classifier_detects_extra_pii_without_false_positives(spark, classifier):
    texts = [*EXTRA_PII_CASES, *NON_PII_TEXTS, "", None]
    actual = [
        [(span.kind, text[span.start : span.end]) for span in spans]
        for text, spans in zip(texts, detect_spans(spark, classifier, texts))
    ]
    assert actual == [
        [EXTRA_PII_CASES[text]] if text in EXTRA_PII_CASES else [] for text in texts
    ]


def test_long_repetitive_inputs_avoid_stack_overflow_and_quadratic_time(
    spark, classifier
):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + " @",
        "a@b" + ".c" * 100_000,
        "9.9.9.9, " * 20_000,
    ]
    assert list(map(len, detect_spans(spark, classifier, texts))) == [0, 0, 1, 20_000]


def test_redaction_replaces_overlapping_spans_once(spark, classifier):
    texts = ["é a@example.org, 1.2.3.4@example.org!", "nothing", None]
    redacted = redact(col("text"), classifier.spans(col("text")))
    rows = create_docs_df(spark, list(enumerate(texts))).select(redacted).collect()
    assert [text for (text,) in rows] == ["é [email], [email]!", "nothing", None]


def test_labeler_accuracy_is_estimated_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.7, 0.95, 0.85, 0.6])
    true_labels = rng.choice([-1, 1], (20_000, 1))
    votes = np.where(rng.random((20_000, 4)) < accuracy, true_labels, -true_labels)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    estimated, _ = estimate_labeler_accuracy(
        patterns, np.zeros(len(counts), dtype=bool), counts
    )
    assert estimated == pytest.approx(accuracy, abs=0.03)


def test_classifier_returns_only_base_spans_without_training_data(spark):
    untrained = SpanClassifier.train(create_docs_df(spark, []))
    [spans] = detect_spans(spark, untrained, ["Dr. Maria Exampleton, m@example.org"])
    assert [span.kind for span in spans] == ["email"]
