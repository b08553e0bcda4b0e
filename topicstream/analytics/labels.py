"""Reports that summarize and explain classifier predictions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    count_distinct,
    explode,
    get,
    lit,
    posexplode,
    transform,
    when,
)

from topicstream.functions.numbers import desc_rounded, safe_ratio
from topicstream.model.classifier import (
    NO_KNOWN_WORD_LABEL,
    NO_WORDS_LABEL,
    SCORE_DECIMALS,
    TOPICS_TOO_SMALL_LABEL,
    Classifier,
    fallback_label,
)
from topicstream.model.leaderboard import (
    leaderboard_order,
    count_by_topic,
    fill_missing_topics,
)
from topicstream.operators.joins import prepare_lookup, join_lookup
from topicstream.operators.lists import explode_words
from topicstream.operators.ranking import number_rows, top_overall, top_per_group
from topicstream.sources.scratch import materialize_with_metrics

_TOPICS_PER_TASK = 100_000


def score_campaign_topics(
    word_sets: DataFrame, weights: DataFrame, topics: DataFrame
) -> DataFrame:
    """Score each record against the campaign ``topics`` that match at least one of its words."""
    campaign_weights = join_lookup(
        weights, topics.select("subreddit"), "subreddit", "semi"
    )
    lookup = prepare_lookup(campaign_weights.select("word", "subreddit", "weight"))
    weighted_words = join_lookup(explode_words(word_sets, "record_id"), lookup, "word")
    return weighted_words.groupBy("record_id", "subreddit").agg(
        F.sum("weight").alias("score")
    )


def get_top_candidates(word_sets: DataFrame, classifier: Classifier) -> DataFrame:
    """Return each record's candidate topics, flagging those above the word count threshold."""
    candidates = classifier.with_candidates(word_sets).select(
        "record_id", posexplode("candidates")
    )
    return candidates.select(
        "record_id",
        (col("pos") + 1).alias("place"),
        "col.subreddit",
        "col.score",
        (col("col.word_count") > classifier.min_words).alias("qualifies"),
    )


def rank_topics(matched: DataFrame, topics: DataFrame) -> DataFrame:
    """Return every known topic's rank, message count and share of matched messages."""
    counts, metrics = materialize_with_metrics(
        fill_missing_topics(count_by_topic(matched), topics),
        topics=F.count("*"),
        total=F.sum("message_count"),
    )
    if metrics["topics"] <= _TOPICS_PER_TASK:
        ranked = top_overall(counts, leaderboard_order(), _TOPICS_PER_TASK)
    else:
        ranked = number_rows(counts, leaderboard_order(), "place")
    return ranked.select(
        "subreddit",
        col("place").cast("int"),
        "message_count",
        safe_ratio("message_count", metrics["total"] or 0).alias("message_share"),
    )


def explain_labels(matched: DataFrame, weights: DataFrame, count: int = 3) -> DataFrame:
    """Return the words that contribute most to the score of each record's assigned topic."""
    words = explode_words(matched, "record_id", "subreddit")
    contributions = weights.select(
        "word", "subreddit", col("weight").alias("contribution")
    )
    order = [desc_rounded("contribution", SCORE_DECIMALS), "word"]
    weighted_words = join_lookup(
        words, prepare_lookup(contributions), ["word", "subreddit"]
    )
    top_words = top_per_group(weighted_words, "record_id", order, count)
    return top_words.select("record_id", "place", "subreddit", "word", "contribution")


def sweep_rule_parameters(
    word_sets: DataFrame,
    classifier: Classifier,
    candidate_counts: Sequence[int] = (1, 3, 10),
    word_thresholds: Sequence[int] = (0, 1_000, 15_000, 100_000),
) -> DataFrame:
    """Count classification outcomes for every parameter combination, scoring each record once."""
    thresholds = explode(lit(list(word_thresholds)).cast("array<bigint>")).alias(
        "min_words"
    )
    scored = classifier.with_candidates(word_sets, max(candidate_counts))
    # Add a placeholder row per threshold so every combination appears even when the input is empty.
    outcomes = _count_outcomes(
        scored.select("words", "candidates", thresholds)
    ).unionByName(
        word_sets.sparkSession.range(1).select(thresholds), allowMissingColumns=True
    )
    is_matched = col("place").between(1, col("candidates"))

    def count_records(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    fallback_labels = {
        "too_small": TOPICS_TOO_SMALL_LABEL,
        "no_known_word": NO_KNOWN_WORD_LABEL,
        "no_words": NO_WORDS_LABEL,
    }
    return (
        outcomes.withColumn("candidates", explode(lit(list(candidate_counts))))
        .groupBy("candidates", "min_words")
        .agg(
            count_records(is_matched).alias("matched_records"),
            *(
                count_records(~is_matched & (col("reason") == label)).alias(name)
                for name, label in fallback_labels.items()
            ),
            count_distinct(when(is_matched, col("topic"))).alias("topics_used"),
        )
    )


def _count_outcomes(scored: DataFrame) -> DataFrame:
    """Count rows by ``min_words`` and the first ``topic`` above it; ``place`` is 0 if none qualifies."""
    candidates = col("candidates")
    exceeds_threshold = transform(
        candidates["word_count"], lambda word_count: word_count > col("min_words")
    )
    ranked = scored.withColumn(
        "place", array_position(exceeds_threshold, True).cast("int")
    )
    topic = get(candidates, col("place") - 1)["subreddit"].alias("topic")
    reason = fallback_label(candidates).alias("reason")
    return ranked.groupBy("min_words", "place", topic, reason).count()
