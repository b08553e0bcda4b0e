"""Test how many bytes are collected to the driver to broadcast an index."""

import re

import pytest
from pyspark.sql.functions import array, expr

from tests.support.compare import collect_tuples
from tests.support.frames import capture_plans
from topicstream.analytics.index_health import count_label_transitions
from topicstream.model.classifier import Classifier
from topicstream.model.index import prune_entries
from topicstream.model.terms import TopicTotals
from topicstream.operators.scoring import ScoringLimits

WORDS, TOPICS = 2_000, 30


@pytest.fixture
def collected(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of each Arrow table collected during the test."""
    df_class, sizes = type(spark.range(0)), []
    original_to_arrow = df_class.toArrow

    def spy_to_arrow(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(df_class, "toArrow", spy_to_arrow)
    return sizes


@pytest.fixture(scope="module")
def entries(spark):
    """Return an entry for every word-topic pair, giving the last topic the highest frequency."""
    return spark.range(WORDS * TOPICS).selectExpr(
        f"'word' || (id div {TOPICS}) AS word",
        f"'topic' || (id % {TOPICS}) AS subreddit",
        f"(id % {TOPICS}) / 1000 AS frequency",
        f"{TOPICS} AS topic_count",
    )


@pytest.fixture(scope="module")
def totals(spark):
    topics_df = spark.range(2 * TOPICS)
    return TopicTotals.of(
        topics_df.selectExpr("'topic' || id AS subreddit", "20000L AS word_count")
    )


@pytest.fixture(scope="module")
def texts(spark):
    return spark.range(WORDS).select(array(expr("'word' || id")).alias("words"))


def test_full_index_is_collected_without_duplicate_strings(
    entries, totals, texts, collected
):
    labelled_df = Classifier(entries, totals).label(texts)
    assert 0 < sum(collected) < 10 * WORDS * TOPICS
    assert collect_tuples(labelled_df.groupBy("label").count()) == [("topic29", WORDS)]


@pytest.mark.parametrize(
    "limits", [ScoringLimits(broadcast_bytes=2_600_000), ScoringLimits(preload=False)]
)
def test_common_words_and_batch_lookups_are_collected_in_compact_form(
    entries, totals, texts, collected, limits
):
    labelled_df = Classifier(entries, totals, limits=limits).label(texts)
    assert 0 < sum(collected) < 10 * WORDS * TOPICS
    assert collect_tuples(labelled_df.groupBy("label").count()) == [("topic29", WORDS)]


def test_full_and_pruned_index_comparison_limits_collected_bytes(
    entries, totals, texts, collected
):
    full = Classifier(entries, totals)
    pruned = Classifier(prune_entries(entries, 20), totals)
    transitions_df = count_label_transitions(texts, full, pruned)
    assert 0 < sum(collected) < 10 * WORDS * (TOPICS + 20)
    assert collect_tuples(transitions_df) == [("topic29", "topic29", WORDS)]


def test_large_index_comparison_does_not_collect_or_broadcast_rare_words(
    entries, totals, texts, collected
):
    limits = ScoringLimits(broadcast_words=500, common_words=20, words_per_block=200)
    full = Classifier(entries, totals, limits=limits)
    pruned = Classifier(prune_entries(entries, 20), totals, limits=limits)
    results = []

    def compare_indexes():
        results.append(count_label_transitions(texts, full, pruned))
        return results[0]

    joins = re.findall(r"(\w+Join) \[word#.*Inner", capture_plans(compare_indexes))
    assert set(joins) == {"SortMergeJoin"}
    assert 0 < sum(collected) < WORDS * TOPICS / 2
    assert collect_tuples(results[0]) == [("topic29", "topic29", WORDS)]
