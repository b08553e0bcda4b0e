"""Tests that sketches, samples and approximate neighbours stay within their stated error bounds."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.support.compare import collect_dicts, select, collect_tuples
from topicstream.plans import audience, estimates


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir: str, statement: str) -> list[tuple]:
    return [tuple(row.values()) for row in select(data_dir, statement)]


def assert_approx_equal(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match, allowing the last column to be off by the larger of 5% or 2."""
    assert {row[:-1]: row[-1] for row in actual} == {
        row[:-1]: pytest.approx(row[-1], rel=0.05, abs=2) for row in expected
    }


def test_vocabulary_sizes(spark, data_dir):
    expected = query_exact_rows(
        data_dir, "SELECT subreddit, word_count, distinct_words FROM topic_word_counts"
    )
    assert_approx_equal(
        collect_tuples(estimates.approx_topic_vocabulary(spark, data_dir)), expected
    )


def test_audience_counts_distinct_authors_over_seven_day_window(spark, data_dir):
    expected = query_exact_rows(
        data_dir,
        """
        SELECT subreddit, event_day, count(*) FILTER (written::DATE = event_day),
            count(DISTINCT user_id)
        FROM matched_records JOIN (
            SELECT DISTINCT subreddit, written::DATE AS event_day
            FROM matched_records WHERE user_id IS NOT NULL
        ) USING (subreddit)
        WHERE user_id IS NOT NULL AND written::DATE BETWEEN event_day - 6 AND event_day
        GROUP BY ALL
        """,
    )
    assert_approx_equal(
        collect_tuples(estimates.approx_topic_audience(spark, data_dir)), expected
    )


def test_frequent_words_include_all_heavy_hitters(spark, data_dir):
    exact_counts = Counter(
        dict(query_exact_rows(data_dir, "SELECT word, occurrences FROM term_weights"))
    )
    actual = collect_tuples(estimates.approx_frequent_words(spark, data_dir))
    total = exact_counts.total()
    assert {row[0] for row in actual} >= {
        word for word in exact_counts if exact_counts[word] >= total / 1_000
    }
    for word, estimate, total_words in actual:
        assert total_words == total
        assert exact_counts[word] >= total / 2_000
        assert abs(estimate - exact_counts[word]) <= total / 2_000


def test_quantiles_are_within_rank_error_bound(spark, data_dir):
    statement = (
        "SELECT subreddit, list(score ORDER BY score) FROM matched_records GROUP BY ALL"
    )
    scores = dict(query_exact_rows(data_dir, statement))
    actual = collect_tuples(estimates.approx_score_quantiles(spark, data_dir))
    assert {row[0]: row[1] for row in actual} == {
        topic: len(scores[topic]) for topic in scores
    }
    for topic, size, *quantiles in actual:
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            rank_mask = (
                np.abs(np.arange(1, size + 1) - probability * size) <= 0.01 * size + 1
            )
            assert np.isclose(
                np.array(scores[topic])[rank_mask], value, rtol=1e-9, atol=0
            ).any()


def test_sampled_counts_are_deterministic_and_approximate_totals(spark, data_dir):
    exact_counts = dict(
        query_exact_rows(data_dir, "SELECT subreddit, message_count FROM topic_counts")
    )
    sampled_counts_df = estimates.sampled_topic_counts(spark, data_dir)
    actual = collect_tuples(sampled_counts_df)
    assert actual == collect_tuples(sampled_counts_df)
    assert [row[0] for row in actual] == sorted(exact_counts)
    for topic, sampled_count, estimate in actual:
        assert sampled_count <= exact_counts[topic] and estimate == 10 * sampled_count
        assert (
            abs(estimate - exact_counts[topic]) <= 30 + 15 * exact_counts[topic] ** 0.5
        )


def test_lookalikes_approximate_exact_top_five(spark, data_dir):
    interests = query_exact_rows(
        data_dir, "SELECT user_id, subreddit, records FROM author_interests"
    )
    authors, topics = (sorted({row[column] for row in interests}) for column in (0, 1))
    vectors = np.zeros((len(authors), len(topics)))
    for author, topic, record_count in interests:
        vectors[authors.index(author), topics.index(topic)] = record_count
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, 0)

    lookalikes_by_user = defaultdict(dict)
    for row in collect_dicts(audience.approx_lookalike_authors(spark, data_dir)):
        cosine = cosines[
            authors.index(row["user_id"]), authors.index(row["lookalike_id"])
        ]
        assert row["similarity"] == pytest.approx(cosine) and cosine > 0
        assert row["lookalike_id"] not in lookalikes_by_user[row["user_id"]]
        lookalikes_by_user[row["user_id"]][row["lookalike_id"]] = cosine
    assert max(map(len, lookalikes_by_user.values())) <= 5
    total_similarity = sum(
        sum(lookalikes.values()) for lookalikes in lookalikes_by_user.values()
    )
    assert total_similarity >= 0.95 * np.sort(cosines)[:, -5:].sum()
