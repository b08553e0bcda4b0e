"""Classify each message by the topic that scores highest for its words."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, get, size, when

from topicstream.functions.text import word_set
from topicstream.model.terms import TopicTotals, with_weights
from topicstream.operators.joins import join_lookup
from topicstream.operators.scoring import ScoringLimits, TopicScorer
from topicstream.sources.archives import ENGLISH

# Fallback labels for unmatched messages. Consumers depend on these exact strings, typos included.
NO_WORDS_LABEL = "No matched reddit"
NO_KNOWN_WORD_LABEL = "No matched"
TOPICS_TOO_SMALL_LABEL = "No match the threshould constraints"

# Scores are compared at this precision so that summation order cannot affect the ranking.
SCORE_DECIMALS = 10


@dataclass(frozen=True)
class LabelRule:
    """Selects the first of a message's top ``candidates`` topics that exceeds a size threshold.

    The threshold is ``min_words`` words or, if ``size_ratio`` is set, the total word count of all
    topics divided by ``size_ratio``, which scales with the corpus.
    """

    candidates: int = 3
    min_words: int = 15_000
    size_ratio: int | None = None

    def __post_init__(self) -> None:
        if self.candidates < 1:
            raise ValueError("candidates must be at least 1")
        if self.min_words < 0:
            raise ValueError("min_words must not be negative")
        if self.size_ratio is not None and self.size_ratio < 1:
            raise ValueError("size_ratio must be at least 1")

    def word_threshold(self, totals: TopicTotals) -> int:
        """Return the word count that a topic must exceed."""
        return (
            self.min_words
            if self.size_ratio is None
            else totals.words // self.size_ratio
        )


# For newly built indexes, whose size is not known in advance.
RELATIVE_SIZE_RULE = LabelRule(size_ratio=500)


class Classifier:
    """Labels rows that have an array of distinct ``words``.

    ``entries`` has ``word``, ``subreddit``, ``frequency`` and ``topic_count``. A topic's score is
    the sum of frequency times inverse topic frequency over the matching words. A topic missing from
    ``totals`` is ranked but never exceeds the size threshold.
    """

    def __init__(
        self,
        entries: DataFrame,
        totals: TopicTotals,
        rule: LabelRule = LabelRule(),
        limits: ScoringLimits = ScoringLimits(),
    ) -> None:
        self.totals = totals
        self.rule = rule
        self.min_words = rule.word_threshold(totals)
        topic_sizes = totals.rows.select("subreddit", "word_count")
        weighted_entries = join_lookup(
            with_weights(entries, totals.topics), topic_sizes, "subreddit", "left"
        )
        self._scorer = TopicScorer(
            weighted_entries.fillna({"weight": 0.0, "word_count": 0}), limits
        )
        self.weights = self._scorer.weights

    def with_candidates(self, df: DataFrame, k: int | None = None) -> DataFrame:
        """Add ``candidates``: the top topics as structs of ``subreddit``, ``score``, ``word_count``."""
        ranked = self._scorer.rank(df, k or self.rule.candidates, SCORE_DECIMALS)
        return ranked.withColumn("candidates", col("ranking.best")).drop("ranking")

    def winner(self, candidates: Column) -> Column:
        """Return the first of ``candidates`` that exceeds the size threshold, or null."""
        return get(
            F.filter(candidates, lambda topic: topic["word_count"] > self.min_words), 0
        )

    def label(self, df: DataFrame) -> DataFrame:
        """Add ``label``, ``matched`` (whether the label is a topic) and that topic's ``score``."""
        candidates = col("candidates")
        selected_topic = col("winner")
        return (
            self.with_candidates(df)
            .withColumn("winner", self.winner(candidates))
            .withColumns(
                {
                    "label": coalesce(
                        selected_topic["subreddit"], fallback_label(candidates)
                    ),
                    "matched": selected_topic.isNotNull(),
                    "score": selected_topic["score"],
                }
            )
            .drop("candidates", "winner")
        )

    def release(self) -> None:
        """Release the loaded index. DataFrames from this classifier can no longer be evaluated."""
        self._scorer.release()


def is_english_text() -> Column:
    """Return a predicate for classifiable messages: English, with non-null text."""
    return (col("lang") == ENGLISH) & col("text").isNotNull()


def english_word_sets(messages: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Filter to English messages with non-null text and add their distinct ``words``."""
    return messages.filter(is_english_text()).withColumn(
        "words", word_set("text", stop_words)
    )


def filter_matched(labelled_df: DataFrame) -> DataFrame:
    """Keep the rows that matched a topic and rename ``label`` to ``subreddit``."""
    return (
        labelled_df.filter("matched")
        .withColumnRenamed("label", "subreddit")
        .drop("matched")
    )


def fallback_label(candidates: Column) -> Column:
    """Return the label explaining why a row is unmatched, given its ``words`` and ``candidates``."""
    return (
        when(size("words") == 0, NO_WORDS_LABEL)
        .when(size(candidates) == 0, NO_KNOWN_WORD_LABEL)
        .otherwise(TOPICS_TOO_SMALL_LABEL)
    )
