"""Ranks documents by quality with a Bradley-Terry model, and rejects the lowest quantile.

A document's strength is a linear function of its text features. The probability that one document
is preferred to another is the logistic function of their difference in strength. The model is
trained on pairs of one document labelled good and one labelled bad.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, count_if, exp, floor

from topicstream.llm.frames import (
    Workspace,
    document_key,
    document_columns,
    exclude_documents,
)
from topicstream.llm.kernels.columns import list_column
from topicstream.llm.kernels.text_features import FEATURES, extract_text_features
from topicstream.llm.logistic import fit_logistic
from topicstream.operators.joins import join_lookup
from topicstream.operators.sampling import sample_by_hash
from topicstream.sources.scratch import materialize, materialize_with_metrics

LABELLED_PER_CLASS = 10_000
_TRAINING_PAIRS = 100_000
_RIDGE = 1e-4
# Features lie in [0, 1] and the L2 penalty bounds the weights, giving at most a few thousand bins.
_BINS_PER_LOGIT = 64


@dataclass(frozen=True)
class QualityModel:
    """``FEATURES`` weights, and the threshold that rejected ``rejected_share`` of the corpus."""

    weights: tuple[float, ...]
    threshold: float
    rejected_share: float

    def score(self, text: Column) -> Column:
        """Return the probability that ``text`` is preferred to a document at the threshold."""
        return _preference_probability(_strength(text, self.weights), self.threshold)

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs`` whose text scores at least 0.5, preserving all columns."""
        return docs.filter(self.score(col("text")) >= 0.5)


def rank_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    labelled_per_class: int = LABELLED_PER_CLASS,
) -> tuple[QualityModel, DataFrame]:
    """Fit a model on the ``doc_id`` and ``quality`` (1 or 0) of ``labels``, and score ``docs``.

    The weights are fitted on a hash-based sample of at most ``labelled_per_class`` documents per
    class. The threshold is the ``reject_share`` quantile of all document strengths, and defaults to
    the quantile with the fewest misclassifications across all labels.

    Returns the model and a DataFrame with ``doc_id`` and ``score`` for every row. Scores depend only
    on the full text, so identical texts are accepted or rejected together. Null text is treated as
    empty. Null labels, conflicting labels and labels with no matching document are ignored. If there
    are no labels, every document is accepted. Other columns are ignored.
    """
    model, scores = _fit_and_score(docs, labels, reject_share, labelled_per_class)
    return model, scores.drop("key")


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    labelled_per_class: int = LABELLED_PER_CLASS,
) -> DataFrame:
    """Return the rows accepted by the :func:`rank_quality` model, preserving all columns.

    The scores that set the threshold are reused for filtering, so the corpus is scored only once.
    """
    _, scores = _fit_and_score(docs, labels, reject_share, labelled_per_class)
    return exclude_documents(docs, scores.filter(col("score") < 0.5))


def _fit_and_score(
    docs: DataFrame, labels: DataFrame, reject_share: float | None, max_per_class: int
) -> tuple[QualityModel, DataFrame]:
    texts = docs.select(*document_columns())
    valid_labels = (
        labels.groupBy("doc_id")
        .agg(F.min("quality").alias("quality"), F.max("quality").alias("highest"))
        .filter(col("quality") == col("highest"))
        .select("doc_id", (col("quality") > 0).alias("good"))
    )
    workspace = Workspace(docs.sparkSession)
    with workspace.working():
        weights = _fit_pairwise_weights(
            *_sample_labelled_features(texts, valid_labels, max_per_class)
        )
        strength = _strength(col("text"), weights).alias("strength")
        strengths = materialize(
            texts.select(document_key().alias("key"), "doc_id", strength)
        )
    threshold, actual_share = _find_rejection_threshold(
        join_lookup(strengths, valid_labels, "doc_id", "left"), reject_share
    )
    score = _preference_probability(col("strength"), threshold).alias("score")
    scores = workspace.finish(strengths.select("key", "doc_id", score))
    return QualityModel(weights, threshold, actual_share), scores


def _sample_labelled_features(
    texts: DataFrame, labels: DataFrame, max_per_class: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature matrices for good and bad documents, at most ``max_per_class`` rows each."""

    @arrow_udf("array<double>")
    def features(batch: pa.Array) -> pa.Array:
        return list_column(
            extract_text_features(batch).ravel(), np.full(len(batch), len(FEATURES))
        )

    class_filters = {"good": col("good"), "bad": ~col("good")}
    matched_labels, counts = materialize_with_metrics(
        labels.join(texts.select("doc_id").distinct(), "doc_id"),
        **{name: count_if(condition) for name, condition in class_filters.items()},
    )
    good_sample, bad_sample = (
        sample_by_hash(
            matched_labels.filter(condition), counts[name], max_per_class, "doc_id"
        )
        for name, condition in class_filters.items()
    )
    sample = (
        texts.join(broadcast(good_sample.unionByName(bad_sample)), "doc_id")
        .select("doc_id", "good", features("text").alias("features"))
        .groupBy("doc_id", "good")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    matrix = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    is_good = sample["good"].to_numpy()
    return matrix[is_good], matrix[~is_good]


def _fit_pairwise_weights(
    good_features: np.ndarray, bad_features: np.ndarray
) -> tuple[float, ...]:
    """Minimise the logistic loss on the feature differences of random (good, bad) pairs."""
    if not len(good_features) or not len(bad_features):
        return (0.0,) * len(FEATURES)
    rng = np.random.default_rng(0)
    differences = rng.choice(good_features, _TRAINING_PAIRS) - rng.choice(
        bad_features, _TRAINING_PAIRS
    )
    targets = np.ones(_TRAINING_PAIRS)
    return tuple(
        fit_logistic(differences, targets, targets / _TRAINING_PAIRS, _RIDGE).tolist()
    )


def _find_rejection_threshold(
    strengths: DataFrame, target_share: float | None
) -> tuple[float, float]:
    """Return the threshold closest to rejecting ``target_share`` of rows, and the actual share."""
    histogram = (
        strengths.groupBy(floor(col("strength") * _BINS_PER_LOGIT).alias("bin"))
        .agg(F.count("*"), count_if("good"), count_if(~col("good")))
        .collect()
    )
    if not histogram:
        return 0.0, 0.0
    bins, *counts = np.array(sorted(histogram)).T
    rows_below, good_below, bad_below = (
        np.append(0, np.cumsum(count)) for count in counts
    )
    # Candidate cutoffs lie midway between non-empty bins, or one logit beyond the outermost bins.
    margin = 2 * _BINS_PER_LOGIT
    centres = np.concatenate(([bins[0] - margin], bins, [bins[-1] + margin])) + 0.5
    cutoffs = (centres[:-1] + centres[1:]) / (2 * _BINS_PER_LOGIT)
    shares = rows_below / rows_below[-1]
    if target_share is None:
        errors = good_below + bad_below[-1] - bad_below
        best = np.flatnonzero(errors == errors.min())
        target_share = shares[
            best[np.abs(cutoffs[best] - cutoffs[best[[0, -1]]].mean()).argmin()]
        ]
    cutoff_index = np.abs(shares - target_share).argmin()
    return float(cutoffs[cutoff_index]), float(shares[cutoff_index])


def _strength(text: Column, weights: tuple[float, ...]) -> Column:
    @arrow_udf("double")
    def strength(batch: pa.Array) -> pa.Array:
        return pa.array((extract_text_features(batch) * weights).sum(axis=1))

    return strength(text.cast("string"))


def _preference_probability(strength: Column, threshold: float) -> Column:
    return 1 / (1 + exp(threshold - strength))
