"""Trains a PII classifier for candidate spans, supervised only by the labelers' votes."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    col,
    concat,
    format_string,
    get,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)

from topicstream.llm.logistic import fit_logistic, sigmoid
from topicstream.llm.personal_data.candidates import FEATURE_COUNT, LABELERS, candidates
from topicstream.llm.personal_data.expressions import let, prefix_scan
from topicstream.llm.personal_data.rules import PII_KINDS

# Prior accuracy of each labeler, and the weight of that prior as a pseudo-count of votes.
_PRIOR_ACCURACY = np.array([0.9, 0.7, 0.8, 0.7])
_PRIOR_VOTES = 20
_EM_STEPS = 100
_RIDGE = 0.01


@dataclass(frozen=True)
class SpanClassifier:
    """A logistic regression over span features, with the estimated accuracy of each labeler."""

    weights: tuple[float, ...]
    accuracy: dict[str, float]

    @classmethod
    def train(cls, docs: DataFrame) -> "SpanClassifier":
        """Train on the candidate spans in the ``text`` column of ``docs``. No labels are needed.

        Only the count per feature combination is collected, and the rules limit the combinations to
        roughly ten thousand. If there are no candidates, the classifier returns only base spans.
        """
        candidate_spans = docs.select(inline(candidates(col("text").cast("string"))))
        patterns = sorted(
            candidate_spans.groupBy("features", "votes", "base").count().collect()
        )
        counts = np.array([pattern["count"] for pattern in patterns])
        accuracy, posteriors = estimate_labeler_accuracy(
            np.array([pattern.votes for pattern in patterns]).reshape(
                -1, len(LABELERS)
            ),
            np.array([pattern.base for pattern in patterns], dtype=bool),
            counts,
        )
        design_matrix = np.zeros((len(patterns), FEATURE_COUNT))
        for row, pattern in zip(design_matrix, patterns):
            row[pattern.features] = 1
        # Log-scale the counts so that very frequent boilerplate does not outweigh rare PII kinds.
        weights = fit_logistic(design_matrix, posteriors, np.log1p(counts), _RIDGE)
        return cls(tuple(weights.tolist()), dict(zip(LABELERS, accuracy.tolist())))

    def spans(self, text: Column) -> Column:
        """Return the PII in ``text`` as an array of ``kind``, ``start``, ``end`` and ``base``.

        Base spans (well-formed emails, IP addresses, card numbers and international phone numbers)
        are always included, and the classifier adds others. Offsets are zero-based code points with
        an exclusive end. Spans are sorted by start, then in ``PII_KINDS`` order, and may overlap.
        Null texts have no spans, long texts are not truncated, and equal texts have equal spans.
        """
        weights = lit(list(self.weights))

        def is_pii(span: Column) -> Column:
            logit = aggregate(
                span["features"], lit(0.0), lambda acc, i: acc + get(weights, i)
            )
            return span["base"] | (logit > 0)

        def to_output_span(span: Column) -> Column:
            kind = get(lit(list(PII_KINDS)), span["kind"]).alias("kind")
            return struct(
                kind, *(span[name].alias(name) for name in ("start", "end", "base"))
            )

        pii_spans = F.filter(candidates(text.cast("string")), is_pii)
        return transform(sort_array(pii_spans), to_output_span)


def estimate_labeler_accuracy(
    votes: np.ndarray, is_known_pii: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate labeler accuracies and each pattern's PII probability by expectation-maximisation.

    ``counts`` gives the frequency of each row of ``votes``. Labeler errors are assumed independent.
    The probability is 1 where ``is_known_pii`` is set, and otherwise 0 if no vote is positive.
    """
    accuracy = _PRIOR_ACCURACY
    has_positive_vote = (votes > 0).any(axis=1)
    for _ in range(_EM_STEPS):
        log_odds = votes @ np.log(accuracy / (1 - accuracy))
        posteriors = np.where(is_known_pii, 1.0, has_positive_vote * sigmoid(log_odds))
        correct_votes = (counts * posteriors) @ (votes > 0) + (
            counts * (1 - posteriors)
        ) @ (votes < 0)
        accuracy = (correct_votes + _PRIOR_VOTES * _PRIOR_ACCURACY) / (
            counts @ (votes != 0) + _PRIOR_VOTES
        )
        # A labeler estimated to be worse than chance is ignored, not inverted.
        accuracy = np.maximum(accuracy, 0.5)
    return accuracy, posteriors


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in ``text`` with a tag such as ``[email]``. Overlaps share one tag."""

    def replace_spans(pii_spans: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            prefix = substr(text, prev_end + 1, span["start"] - prev_end)
            return when(
                span["start"] >= prev_end, format_string("%s[%s]", prefix, span["kind"])
            )

        suffix = substr(text, zeroifnull(array_max(max_ends)) + 1)
        return concat(array_join(transform(pii_spans, build_segment), ""), suffix)

    return let(
        spans,
        lambda pii_spans: let(
            prefix_scan(pii_spans["end"], greatest),
            lambda ends: replace_spans(pii_spans, ends),
        ),
    )
