"""Test ML models against pure Python references, holdout sets and synthetic ground truth."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from tests.support.awkward import TOPIC_WORDS
from tests.support.compare import collect_dicts, select, collect_tuples
from tests.support.frames import timestamp_at, create_df
from topicstream.learning.corpus import Corpus
from topicstream.learning.embeddings import (
    EmbeddingSettings,
    infer_topics_from_neighbours,
    train_word_vectors,
)
from topicstream.learning.forecast import forecast_posts
from topicstream.learning.responses import get_original_messages, predict_responses
from topicstream.learning.segments import centroid_table, segment_authors
from topicstream.learning.suggestions import evaluate_suggestions
from topicstream.learning.themes import (
    ThemeSettings,
    compute_forum_themes,
    compute_unmatched_themes,
)
from topicstream.model.terms import post_word_sets
from topicstream.operators.dense_neighbours import nearest_by_cosine
from topicstream.plans import models
from topicstream.sources.dataset import SCHEMAS, Dataset
from topicstream.sources.scratch import materialize

DAY = 86_400


def make_synthetic_texts(size: int) -> list[tuple[str, list[str]]]:
    """Generate texts from three disjoint vocabularies, plus an empty and a single-word text."""
    rng = random.Random(1)
    texts = [
        (group, [f"{group}{n}" for n in rng.sample(range(12), 5)])
        for group in rng.choices("abc", k=size)
    ]
    return [*texts, ("a", []), ("b", ["once"])]


def test_naive_bayes_matches_reference(spark, awkward_dir):
    topics = select(awkward_dir, "SELECT * FROM topic_word_counts")
    term_counts = defaultdict(Counter)
    for row in select(awkward_dir, "SELECT * FROM term_frequencies"):
        term_counts[row["word"]][row["subreddit"]] = row["occurrences"]
    total_posts = sum(topic["post_count"] for topic in topics)

    def score(topic: dict, words: list[str]) -> float:
        smoothed_total = topic["word_count"] + 0.1 * len(term_counts)
        likelihoods = [
            (term_counts[w][topic["subreddit"]] + 0.1) / smoothed_total
            for w in words
            if w in term_counts
        ]
        return sum(map(math.log, [topic["post_count"] / total_posts, *likelihoods]))

    expected = []
    for record in select(awkward_dir, "SELECT * FROM message_word_sets"):
        scores = {topic["subreddit"]: score(topic, record["words"]) for topic in topics}
        best_topic = min(scores, key=lambda name: (-round(scores[name], 8), name))
        probability = math.exp(scores[best_topic]) / sum(map(math.exp, scores.values()))
        expected.append(
            (record["record_id"], best_topic, pytest.approx(probability, rel=1e-9))
        )
    assert collect_tuples(models.naive_bayes_topics(spark, awkward_dir)) == sorted(
        expected
    )


@pytest.mark.parametrize("dataset", ["awkward_dir", "sample_dir"])
def test_learned_classifier_meets_index_baseline_on_holdout(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    baseline = select(data_dir, "SELECT * FROM holdout_evaluation")
    predictions = collect_dicts(models.learned_topic_classifier(spark, data_dir))
    assert len(predictions) == sum(topic["actual_count"] for topic in baseline)
    assert all(row["predicted"] is not None for row in predictions)
    correct_count = sum(row["predicted"] == row["subreddit"] for row in predictions)
    assert correct_count >= sum(topic["correct_count"] for topic in baseline)


def test_responses_are_predicted_from_follower_count(spark):
    rng = random.Random(1)
    records = [
        {
            "record_id": -1,
            "message_id": -1,
            "kind": "original",
            "created_at": timestamp_at(2 * DAY),
        }
    ]
    for i in range(2_000):
        followers = rng.choice([None, 10, 10_000])
        user_info = {"followers_count": followers}
        record = {"message_id": i, "kind": "original", "user_info": user_info}
        records.append(
            {**record, "record_id": i, "created_at": timestamp_at(i % 3 * DAY)}
        )
        if rng.random() < (0.8 if followers == 10_000 else 0.1):
            records.append({"message_id": 10_000 + i, "kind": "reply", "parent_id": i})
    originals_df = get_original_messages(create_df(spark, SCHEMAS["messages"], records))
    predictions = collect_dicts(
        predict_responses(originals_df, cutoff=timestamp_at(2 * DAY))
    )
    assert {row["message_id"] for row in predictions} == {-1, *range(2, 2_000, 3)}
    outcomes = np.array([row["responded"] for row in predictions])
    errors = outcomes - np.array([row["probability"] for row in predictions])
    assert np.mean(errors**2) < 0.65 * outcomes.var()


def test_response_auc_meets_follower_baseline_within_tolerance(spark, sample_dir):
    def compute_auc(scores: list[float]) -> float:
        differences = np.subtract.outer(
            np.array(scores)[responded], np.array(scores)[~responded]
        )
        return np.mean(differences > 0) + np.mean(differences == 0) / 2

    predictions = collect_dicts(models.response_prediction(spark, sample_dir))
    responded = np.array([row["responded"] for row in predictions])
    query = """
        SELECT message_id,
            coalesce(first(user_info.followers_count ORDER BY received_at, record_id), 0)
        FROM messages GROUP BY message_id
    """
    followers = dict(row.values() for row in select(sample_dir, query))
    baseline_auc = compute_auc([followers[row["message_id"]] for row in predictions])
    assert (
        compute_auc([row["probability"] for row in predictions]) >= baseline_auc - 0.03
    )


def test_response_probabilities_are_valid_for_edge_case_messages(spark, awkward_dir):
    predictions = collect_dicts(models.response_prediction(spark, awkward_dir))
    assert predictions and all(0 <= row["probability"] <= 1 for row in predictions)


def test_forecast_captures_trend_and_weekly_seasonality_without_leakage(spark):
    def get_post_count(day: int) -> int:
        return (100 + 10 * (day // 7)) * (3 if day % 7 == 5 else 1)

    daily_counts = [
        ("cats", timestamp_at(day * DAY), get_post_count(day)) for day in range(70)
    ]
    edge_cases = [
        (None, timestamp_at(0), 1),
        ("cats", None, 1),
        ("gone", timestamp_at(0), 1),
        ("new", timestamp_at(60 * DAY), 1),
    ]
    counts_df = create_df(
        spark,
        "subreddit string, created_at timestamp, posts int",
        daily_counts + edge_cases,
    )
    posts_df = counts_df.withColumn("copy", explode(sequence(lit(1), "posts")))
    start_date = timestamp_at(56 * DAY).date()
    forecast = collect_tuples(forecast_posts(posts_df, start_date))
    assert Counter(row[0] for row in forecast) == {"cats": 14, "gone": 14}
    assert forecast[:14] == [
        (
            "cats",
            start_date + timedelta(n),
            get_post_count(56 + n),
            pytest.approx(get_post_count(56 + n), 0.03),
        )
        for n in range(14)
    ]
    train_only_forecast = collect_tuples(
        forecast_posts(
            posts_df.filter(col("created_at") < timestamp_at(56 * DAY)), start_date
        )
    )
    assert [row[3] for row in train_only_forecast] == pytest.approx(
        [row[3] for row in forecast]
    )


def test_first_week_posts_still_affect_forecast(spark):
    daily_posts = [("cats", timestamp_at(day * DAY)) for day in range(140)]
    schema = "subreddit string, created_at timestamp"
    start_date = timestamp_at(140 * DAY).date()
    baseline, perturbed = (
        collect_tuples(
            forecast_posts(
                create_df(spark, schema, daily_posts + early_posts),
                start_date,
                horizon_days=1,
            )
        )
        for early_posts in ([], [("cats", timestamp_at(0)), ("gone", timestamp_at(0))])
    )
    assert perturbed[0][3] != baseline[0][3] == pytest.approx(1)
    assert perturbed[1][0] == "gone" and perturbed[1][3] > 0


def test_forecast_outperforms_seasonal_naive_baseline(spark, sample_dir):
    query = "SELECT subreddit, (created_at AT TIME ZONE 'UTC')::DATE AS day FROM posts"
    daily_counts = Counter(tuple(row.values()) for row in select(sample_dir, query))
    model_error = naive_error = 0.0
    for topic, day, actual, forecast in collect_tuples(
        models.topic_volume_forecast(spark, sample_dir)
    ):
        assert actual == daily_counts[topic, day] and forecast >= 0
        baseline_day = date(2024, 1, 8) + timedelta(day.weekday())
        model_error += (forecast - actual) ** 2
        naive_error += (daily_counts[topic, baseline_day] - actual) ** 2
    assert model_error < naive_error


def test_segments_converge_and_centroids_equal_cluster_means(spark, folder, sample_dir):
    interests = select(
        sample_dir, "SELECT *, records AS message_count FROM author_interests"
    )
    df = create_df(
        spark, "user_id bigint, subreddit string, message_count bigint", interests
    )
    table = centroid_table(folder)
    authors, totals, segments = map(
        list, zip(*collect_tuples(segment_authors(df, table)))
    )
    topics = sorted({row["subreddit"] for row in interests})
    topic_shares = np.zeros((len(authors), len(topics)))
    for row in interests:
        idx = authors.index(row["user_id"])
        topic_shares[idx, topics.index(row["subreddit"])] = (
            row["message_count"] / totals[idx]
        )
    centroids = np.zeros((12, len(topics)))
    for segment, size, topic, share in collect_tuples(table.read()):
        assert size == segments.count(segment)
        centroids[segment, topics.index(topic)] = share
    segment_ids = sorted(set(segments))
    assert np.allclose(
        centroids[segment_ids],
        [topic_shares[np.equal(segments, n)].mean(axis=0) for n in segment_ids],
    )
    assigned_sq_dist = ((topic_shares - centroids[segments]) ** 2).sum(axis=1)
    min_sq_dist = (
        ((topic_shares[:, None] - centroids[segment_ids]) ** 2).sum(axis=2).min(axis=1)
    )
    assert np.mean(assigned_sq_dist <= min_sq_dist + 1e-9) >= 0.99
    assert (
        assigned_sq_dist.sum()
        <= 0.8 * ((topic_shares - topic_shares.mean(axis=0)) ** 2).sum()
    )


def test_every_author_with_a_topic_is_assigned_a_segment(spark, awkward_dir):
    expected = select(
        awkward_dir, "SELECT user_id, message_count FROM author_topic_profiles"
    )
    actual = collect_tuples(models.author_segments(spark, awkward_dir))
    assert [row[:2] for row in actual] == sorted(
        tuple(row.values()) for row in expected
    )
    assert all(0 <= row[2] < 12 for row in actual)


def test_synthetic_themes_are_recovered(spark):
    texts_df = create_df(
        spark, "subreddit string, words array<string>", make_synthetic_texts(600)
    )
    themes = collect_dicts(
        compute_forum_themes(texts_df, ThemeSettings(themes=3, words_per_theme=6))
    )
    for group in "abc":
        group_themes = [row for row in themes if row["subreddit"] == group]
        top_theme = max(group_themes, key=lambda row: row["share"])
        assert sum(row["share"] for row in group_themes) == pytest.approx(1)
        assert top_theme["share"] > 0.8
        assert all(word.startswith(group) for word in top_theme["theme_words"].split())


def test_rare_word_theme_is_recovered_from_large_vocabulary(spark):
    rng = random.Random(1)
    texts = [
        ("big", [f"big{n}" for n in rng.sample(range(11_000), 60)])
        for _ in range(4_000)
    ]
    texts += [
        ("rare", [f"rare{n}" for n in rng.sample(range(3_000), 300)]) for _ in range(60)
    ]
    df = create_df(
        spark, "subreddit string, words array<string>", [*texts, ("tiny", ["once"])]
    )
    themes = collect_dicts(compute_forum_themes(df, ThemeSettings(themes=2)))
    top_theme = max(
        (row for row in themes if row["subreddit"] == "rare"), key=lambda r: r["share"]
    )
    assert top_theme["share"] > 0.8
    assert all(word.startswith("rare") for word in top_theme["theme_words"].split())
    assert sum(
        row["share"] for row in themes if row["subreddit"] == "tiny"
    ) == pytest.approx(1)


def test_unmatched_themes_exclude_matched_messages(spark):
    texts = [(group == "c", words) for group, words in make_synthetic_texts(600)]
    labelled_df = create_df(spark, "matched boolean, words array<string>", texts)
    themes = collect_tuples(
        compute_unmatched_themes(
            labelled_df, ThemeSettings(themes=2, words_per_theme=6)
        )
    )
    group_sizes = Counter(words[0][0] for matched, words in texts[:-2] if not matched)
    assert themes[0] == (None, 1, None)
    size_diffs = Counter({words[0]: size for _, size, words in themes[1:]})
    size_diffs.subtract(group_sizes)
    assert sorted(size_diffs.values()) == [0, 1]


def test_topic_is_inferred_from_neighbours_for_word_absent_from_posts(spark):
    texts = make_synthetic_texts(600)
    posts_df = create_df(spark, "subreddit string, words array<string>", texts)
    novel_texts = [
        ([*words[:3], "novel"],) for group, words in texts[:60] if group == "b"
    ]
    messages_df = create_df(spark, "words array<string>", novel_texts)
    actual = collect_dicts(
        infer_topics_from_neighbours(
            posts_df, messages_df, EmbeddingSettings(dimensions=4)
        )
    )
    inferred = [
        (r["word_topic"], r["neighbour_topic"]) for r in actual if r["word"] == "novel"
    ]
    assert inferred == [(None, "b")] * 5
    known_pairs = [
        row for row in actual if "novel" not in (row["word"], row["neighbour"])
    ]
    assert all(row["word_topic"] == row["neighbour_topic"] for row in known_pairs)


def test_approximate_neighbours_cover_all_words_with_high_recall(spark, sample_dir):
    dataset = Dataset(spark, sample_dir)
    texts_df = post_word_sets(dataset.texts("posts"), dataset.stop_words)
    vectors_df = materialize(
        train_word_vectors(Corpus.of(texts_df, EmbeddingSettings().slots))
    )
    words, _, embeddings = zip(*collect_tuples(vectors_df))
    assert len(words) == texts_df.select(explode("words")).distinct().count() > 3_000
    actual = collect_dicts(
        nearest_by_cosine(vectors_df.withColumnRenamed("word", "id"), 5, tile_rows=500)
    )
    assert Counter(row["id"] for row in actual) == dict.fromkeys(words, 5)

    unit_vectors = np.array(embeddings) / np.linalg.norm(
        embeddings, axis=1, keepdims=True
    )
    top5_cutoffs = {
        word: np.sort(unit_vectors @ vec)[-6] for word, vec in zip(words, unit_vectors)
    }
    assert (
        np.mean([row["similarity"] > top5_cutoffs[row["id"]] - 1e-6 for row in actual])
        >= 0.93
    )


def test_suggestions_use_cooccurring_topics_with_popularity_fallback(spark):
    user_topics = {
        1: "ab",
        2: "ab",
        3: "a",
        4: "x",
        5: "x",
        6: "x",
        7: "x",
        8: "y",
        9: "z",
    }
    rows = [
        (user, topic, timestamp_at(0))
        for user, topics in user_topics.items()
        for topic in topics
    ]
    rows += [
        (3, "b", timestamp_at(9)),
        (3, "new", timestamp_at(9)),
        (10, "a", timestamp_at(9)),
        (None, "q", timestamp_at(0)),
    ]
    matched_df = create_df(
        spark, "user_id bigint, subreddit string, created_at timestamp", rows
    )
    actual = collect_tuples(evaluate_suggestions(matched_df, cutoff=timestamp_at(9)))
    suggested = {
        user: "".join(row[2] for row in actual if row[0] == user)
        for user in (1, 3, 4, 10)
    }
    assert suggested == {1: "xyz", 3: "bxyz", 4: "abyz", 10: ""}
    assert [row for row in actual if row[3]] == [(3, 1, "b", True)]


def test_suggestions_outperform_popularity_baseline(spark, sample_dir):
    query = """
        SELECT DISTINCT user_id, subreddit, written >= '2024-03-14' AS is_later
        FROM matched_records WHERE user_id IS NOT NULL AND written IS NOT NULL
    """
    interactions = {tuple(row.values()) for row in select(sample_dir, query)}
    author_counts = Counter(
        topic for _, topic, is_holdout in interactions if not is_holdout
    )
    popular_topics = sorted(author_counts, key=lambda t: (-author_counts[t], t))
    baseline_hits = 0
    for user in {user for user, _, is_holdout in interactions if not is_holdout}:
        candidates = [
            topic
            for topic in popular_topics
            if (user, topic, False) not in interactions
        ]
        baseline_hits += sum(
            (user, topic, True) in interactions for topic in candidates[:5]
        )
    suggestions = collect_tuples(models.author_next_topics(spark, sample_dir))
    assert all(
        (user, topic, False) not in interactions for user, _, topic, _ in suggestions
    )
    assert sum(is_hit for *_, is_hit in suggestions) >= 1.2 * baseline_hits


@pytest.mark.parametrize(
    "query",
    [
        models.unmatched_message_themes,
        models.latent_forum_themes,
        models.word_embedding_neighbours,
    ],
)
def test_unsupervised_models_handle_edge_case_rows(spark, awkward_dir, query):
    actual = collect_dicts(query(spark, awkward_dir))
    assert actual
    assert {row.get("subreddit", "cats") for row in actual} <= set(TOPIC_WORDS)
