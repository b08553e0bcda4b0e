"""Test each report on small synthetic inputs against hand-computed values."""

import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import col
from pytest import approx

from tests.support.compare import collect_dicts, collect_tuples
from tests.support.frames import capture_plans, timestamp_at, create_df
from topicstream.analytics import (
    audience,
    index_health,
    judged,
    labels,
    network,
    trends,
    vocabulary,
)
from topicstream.model.classifier import Classifier, english_word_sets
from topicstream.model.index import unpack_index
from topicstream.model.leaderboard import snapshot_entries
from topicstream.model.terms import TopicTotals, count_terms
from topicstream.session import changed_settings
from topicstream.sources.dataset import SCHEMAS

MINUTE, HOUR, DAY = 60, 3_600, 86_400
INDEX = [
    ("purr", '{"cats": 0.5}'),
    ("nap", '{"cats": 0.25, "ants": 0.5}'),
    ("woof", '{"dogs": 1}'),
]
TOTALS = [("cats", 20_000), ("dogs", 20_000), ("ants", 10), ("elks", 0)]


@pytest.fixture
def messages(spark):
    """Return a factory for labelled message DataFrames. Omitted columns default to null,
    except `record_id` and `message_id`, which default to the row index.
    """

    def create_messages_df(columns: str, rows: list[tuple]):
        row_dicts = [dict(zip(columns.split(), row, strict=True)) for row in rows]
        rows_with_ids = [
            {"record_id": n, "message_id": n, **row} for n, row in enumerate(row_dicts)
        ]
        ddl = f"{SCHEMAS['messages']}, subreddit string, user_name string, words array<string>"
        return create_df(spark, ddl, rows_with_ids).coalesce(1)

    return create_messages_df


@pytest.fixture(scope="module")
def entries(spark):
    return unpack_index(create_df(spark, SCHEMAS["stored_index"], INDEX))


@pytest.fixture(scope="module")
def classifier(spark, entries):
    return Classifier(
        entries, TopicTotals.of(create_df(spark, SCHEMAS["stored_totals"], TOTALS))
    )


def make_hourly_rows(topic: str, counts: list[int]) -> list[tuple]:
    return [
        (topic, timestamp_at(hour * HOUR))
        for hour, count in enumerate(counts)
        for _ in range(count)
    ]


def followers(count: int | None) -> dict:
    return {"followers_count": count}


def test_bursts_merge_consecutive_hours_and_split_on_gaps(messages):
    rows = make_hourly_rows("long", [2] * 30 + [100] * 24 + [2] * 5) + make_hourly_rows(
        "early", [50] + [0] * 30
    )
    rows += make_hourly_rows("twice", [0] * 30 + [5, 7, 0, 11])
    assert collect_tuples(
        trends.detect_bursts(messages("subreddit created_at", rows))
    ) == [
        (
            "long",
            timestamp_at(30 * HOUR),
            timestamp_at(54 * HOUR),
            2_400,
            approx(101 / 3),
        ),
        ("twice", timestamp_at(30 * HOUR), timestamp_at(32 * HOUR), 12, 8.0),
        ("twice", timestamp_at(33 * HOUR), timestamp_at(34 * HOUR), 11, 12 / 1.5),
    ]


def test_detects_periodic_authors_and_ignores_high_volume_random_authors(messages):
    rng = random.Random(1)
    periods = (1, 2, 5, 7, 30, 60)
    rows = [
        (period, timestamp_at(n * period * MINUTE))
        for period in periods
        for n in range(90)
    ]
    rows += [(11, timestamp_at(n * 11 * MINUTE + rng.randrange(9))) for n in range(90)]
    rows += [
        (99, timestamp_at(rng.randrange(500) * 30 * MINUTE + 4)) for _ in range(90)
    ]
    rows += [
        (-span, timestamp_at(rng.randrange(span)))
        for span in (HOUR, DAY)
        for _ in range(3_000)
    ]
    periodic_authors = collect_dicts(
        audience.detect_periodic_authors(messages("user_id created_at", rows))
    )
    period_by_user = {row["user_id"]: row["period_seconds"] for row in periodic_authors}
    assert set(period_by_user) == {*periods, 11, 99}
    assert [period_by_user[period] for period in periods] == [
        period * MINUTE for period in periods
    ]


def test_daily_ranks_and_trending_topics_compare_with_prior_periods(messages):
    rows = make_hourly_rows("a", [3] + [0] * 23 + [1]) + make_hourly_rows(
        "b", [1] + [0] * 23 + [2]
    )
    matched_df = messages(
        "subreddit created_at", [*rows, ("c", timestamp_at(DAY)), ("c", None)]
    )
    second_day_df = trends.rank_daily_topics(matched_df).filter(
        col("event_day") == date(2024, 3, 5)
    )
    ranks_df = second_day_df.select("place", "subreddit", "previous_place")
    assert collect_tuples(ranks_df) == [(1, "b", 2), (2, "a", 1), (3, "c", None)]
    assert collect_tuples(trends.find_trending_topics(matched_df, count=1)) == [
        (timestamp_at(0), 1, "a", 3, 0.0, 4.0),
        (timestamp_at(DAY), 1, "b", 2, approx(1 / 24), approx(3 * 24 / 25)),
    ]


def test_hourly_lift_and_shares_are_relative_to_all_topics(spark, messages):
    matched_df = messages(
        "subreddit created_at",
        make_hourly_rows("a", [1, 1]) + make_hourly_rows("b", [2]),
    )
    active_hours_df = trends.compute_hourly_distribution(matched_df).filter(
        "message_count > 0"
    )
    expected_lifts = [
        ("a", 0, 1, 0.5, approx(2 / 3)),
        ("a", 1, 1, 0.5, 2),
        ("b", 0, 2, 1, approx(4 / 3)),
    ]
    assert collect_tuples(active_hours_df) == expected_lifts
    posts_df = create_df(spark, "subreddit string", [("a",), (None,)])
    expected_shares = [("a", 1, 2, 1.0, 0.5, 0.5), ("b", 0, 2, 0.0, 0.5, None)]
    assert (
        collect_tuples(trends.compare_shares(posts_df, matched_df)) == expected_shares
    )


def test_bid_priorities_use_messages_first_received_in_last_two_weeks(messages):
    rows = [
        ("a", 1, 20, 100),
        ("a", 1, 20, 90),
        ("a", 2, 10, 7),
        ("a", 3, 9, 7),
        ("b", 4, 14, 90),
    ]
    rows += [("b", 5, 6, 1_000), ("b", 5, 19, 1_000)]
    timestamped_rows = [
        (topic, message_id, timestamp_at(day * DAY), followers(n))
        for topic, message_id, day, n in rows
    ]
    records_df = messages(
        "subreddit message_id received_at user_info", timestamped_rows
    )
    recent_df = trends.filter_recent_messages(records_df, days=14)
    assert collect_tuples(
        trends.rank_topics_by_expected_impressions(recent_df, days=7)
    ) == [
        (1, "b", 1, 0, 90, approx(1.1), approx(99)),
        (2, "a", 1, 2, 100, approx(11 / 12), approx(1_100 / 12)),
    ]


def test_record_is_late_only_when_delay_exceeds_allowed_lateness(messages):
    rows = [
        (0, timestamp_at(0), timestamp_at(delay)) for delay in (-5, 10, 10.5, 99)
    ] + [(0, None, timestamp_at(0))]
    late_rates_df = trends.compute_late_arrival_rates(
        messages("receiver created_at received_at", rows), [10, 60]
    )
    assert collect_tuples(late_rates_df) == [(0, 10, 4, 2, 0.5), (0, 60, 4, 1, 0.25)]


def test_trending_words_and_top_hashtags(messages):
    rows = [
        (timestamp_at(0), ["old"]),
        (timestamp_at(DAY), ["old", "new"]),
        (timestamp_at(DAY), ["new"]),
    ]
    trending_df = trends.find_trending_words(
        messages("created_at words", rows), count=1, smoothing=1
    )
    assert [row[2:] for row in collect_tuples(trending_df)] == [
        ("old", 1, 0, 2.0),
        ("new", 2, 0, 3.0),
    ]
    hashtag_rows = [("a", ["X", "x", "y"]), ("a", ["x"]), ("b", ["x", ""])]
    hashtags_df = messages("subreddit hashtags", hashtag_rows)
    expected_hashtags = [
        ("a", 1, "x", 2, approx(2 / 3)),
        ("b", 1, "x", 1, approx(1 / 3)),
    ]
    assert (
        collect_tuples(trends.rank_hashtags(hashtags_df, count=1)) == expected_hashtags
    )


def test_audience_reach_profiles_and_overlap(messages):
    rows = [("a", 1, "Ann", 0, 9), ("a", 1, "Ann", 1, 5), ("b", 1, "Ann", 2, None)]
    rows += [("b", 1, None, 3, None), ("a", 2, "Bo", 4, None)]
    timestamped_rows = [
        (*row[:3], timestamp_at(row[3]), followers(row[4])) for row in rows
    ]
    matched_df = messages(
        "subreddit user_id user_name created_at user_info", timestamped_rows
    )
    assert collect_tuples(audience.compute_reach(matched_df, matched_df)) == [
        ("a", 2, 5, 5),
        ("b", 1, 5, 5),
    ]
    expected_names = [("a", 1, "Ann", 2), ("b", 1, "Ann", 1)]
    assert (
        collect_tuples(audience.rank_names_by_activity(matched_df, count=1))
        == expected_names
    )
    interests_df = audience.count_author_interests(matched_df)
    expected_profiles = [
        (1, 4, 2, "a", 0.5, approx(math.log(2))),
        (2, 1, 1, "a", 1.0, 0.0),
    ]
    assert (
        collect_tuples(audience.build_author_profiles(interests_df))
        == expected_profiles
    )
    assert collect_tuples(audience.compute_audience_overlap(interests_df)) == [
        ("a", "b", 2, 1, 1, 0.5)
    ]


def test_author_ranking_deduplicates_posts_by_max_votes(spark):
    ddl = "subreddit string, author_id bigint, post_id bigint, votes bigint"
    rows = [
        ("a", 1, 1, 2),
        ("a", 1, 1, 5),
        ("a", 1, 2, None),
        ("a", 2, 3, 6),
        ("a", None, 4, 9),
    ]
    top_authors = collect_tuples(
        audience.rank_authors_by_votes(create_df(spark, ddl, rows))
    )
    assert top_authors == [("a", 1, 2, 1, 6), ("a", 2, 1, 2, 5)]


def test_response_graph_influencers_transitions_cascades_and_components(messages):
    rows = [
        (1, "a", 10, None, None),
        (2, "a", 20, 1, 10),
        (2, "a", 20, 1, 10),
        (3, "b", 20, 1, 10),
    ]
    rows += [(4, "b", 10, 3, 20), (5, "b", 30, 2, 20), (6, "a", 10, 1, 10)]
    matched_df = messages("message_id subreddit user_id parent_id parent_user_id", rows)
    expected_influencers = [("a", 1, 10, 2, 2, 1), ("b", 1, 20, 1, 1, 1)]
    assert (
        collect_tuples(
            audience.rank_authors_by_responders(matched_df, matched_df, count=1)
        )
        == expected_influencers
    )
    expected_transitions = [("a", "a", 2, 0.5), ("a", "b", 2, 0.5), ("b", "b", 1, 1.0)]
    assert (
        collect_tuples(network.count_topic_transitions(matched_df))
        == expected_transitions
    )
    expected_cascades = [(1, depth, True, 6) for depth in (0, 1, 1, 2, 2, 1)]
    assert [
        row[1:] for row in collect_tuples(network.compute_cascades(matched_df))
    ] == expected_cascades
    assert collect_tuples(network.find_reciprocal_components(matched_df)) == [
        (10, 1, 10, 2),
        (20, 1, 10, 2),
    ]
    expected_distances = [(10, 1, 20), (20, 0, 20), (30, 1, 20)]
    assert (
        collect_tuples(network.compute_hub_distances(matched_df, hubs=1))
        == expected_distances
    )


def test_response_inherits_topic_from_nearest_labelled_ancestor(messages):
    rows = [(1, None, "a"), (2, 1, "b"), (3, 2, None), (4, 3, None), (5, 99, None)]
    rows += [(6, 7, None), (7, 6, None), (8, 9, None), (9, 8, "c")]
    actual = collect_tuples(
        network.propagate_thread_topics(
            messages("message_id parent_id subreddit", rows)
        )
    )
    assert actual[:4] == [
        (1, "a", 1, 0),
        (2, "b", 2, 0),
        (3, "b", 2, 1),
        (4, "b", 2, 2),
    ]
    assert actual[4:7] == [(message_id, None, None, None) for message_id in (5, 6, 7)]
    assert actual[7:] == [(8, "c", 9, 1), (9, "c", 9, 0)]


def test_keywords_phrases_and_similar_topics(spark):
    rows = [("a", "red hat red hat"), ("b", "red sun"), ("c", "ice"), ("d", "")]
    posts_df = create_df(spark, "subreddit string, body string", rows)
    terms = count_terms(posts_df, ())
    expected_keyword = ("a", 1, "hat", 2, approx(math.log(4) / 2))
    assert (
        collect_tuples(vocabulary.extract_keywords(terms, count=1))[0]
        == expected_keyword
    )
    expected_phrase = ("a", 1, "red hat", 2, approx(2 * math.log(4)))
    assert collect_tuples(vocabulary.extract_key_phrases(posts_df, ())) == [
        expected_phrase
    ]
    expected_neighbours = [("a", 1, "b", approx(0.2)), ("b", 1, "a", approx(0.2))]
    assert collect_tuples(vocabulary.find_similar_topics(terms)) == expected_neighbours
    expected_groups = [("a", "a", 2), ("b", "a", 2), ("c", "c", 1), ("d", "d", 1)]
    assert (
        collect_tuples(vocabulary.group_topics(terms, min_similarity=0.2))
        == expected_groups
    )


def test_word_associations_include_short_and_long_messages(messages):
    long_message = ["x", "y", *map(str, range(40))]
    word_sets_df = messages(
        "words", [(["x", "y"],), (long_message,), (long_message,), (["x"],), ([],)]
    )
    associations_df = vocabulary.find_associated_words(
        word_sets_df, count=50, min_together=2
    )
    pair_df = associations_df.filter("word = 'x' AND related_word = 'y'").select(
        "together", "strength"
    )
    assert collect_tuples(pair_df) == [(3, approx(math.log(3 * 5 / (4 * 3))))]


def test_word_associations_handle_nulls_duplicate_ids_and_empty_records(spark):
    duplicate_id_rows = [(1, ["x", "y"]), (1, ["x", "y"]), (2, ["p"]), (2, ["q"])]
    edge_case_rows = [(None, ["x", "z"]), (3, None), (4, []), (5, [None, "", "x"])]
    word_sets_df = create_df(
        spark,
        "record_id bigint, words array<string>",
        duplicate_id_rows + edge_case_rows,
    )
    # Texts sharing an ID are merged for pairing. Texts with a null ID are counted but not paired.
    assert collect_tuples(
        vocabulary.find_associated_words(word_sets_df, min_together=1)
    ) == [
        ("", 1, "x", 1, approx(math.log(2))),
        ("p", 1, "q", 1, approx(math.log(8))),
        ("q", 1, "p", 1, approx(math.log(8))),
        ("x", 1, "", 1, approx(math.log(2))),
        ("x", 2, "y", 2, approx(math.log(2))),
        ("y", 1, "x", 2, approx(math.log(2))),
    ]


def test_ties_break_by_code_point_with_partially_broadcast_vocabulary(
    spark, messages, monkeypatch
):
    monkeypatch.setattr(vocabulary, "_BROADCAST_WORDS", 3)
    words = ["10", "9", "Z", *"abcdefgh", "é", "\uff41", "\U00010428"]
    word_sets_df = messages("words", [(words[::-1],)] * 5)
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        associations = collect_tuples(
            vocabulary.find_associated_words(word_sets_df, count=len(words))
        )
        plan_lines = capture_plans(
            lambda: vocabulary.find_associated_words(word_sets_df)
        ).splitlines()
    assert associations == [
        (word, rank, related_word, 5, 0)
        for word in words
        for rank, related_word in enumerate(sorted(set(words) - {word}), 1)
    ]
    broadcast_indices = [
        n for n, line in enumerate(plan_lines) if "BroadcastExchange" in line
    ]
    assert broadcast_indices and all(
        "limit=3," in "".join(plan_lines[n : n + 3]) for n in broadcast_indices
    )


def test_more_candidates_match_more_records(messages, classifier):
    word_sets_df = messages("words", [(["nap"],), (["woof"],), (["moo"],), ([],)])
    expected = [(1, 10, 1, 1, 1, 1, 1), (2, 10, 2, 0, 1, 1, 2)]
    assert (
        collect_tuples(
            labels.sweep_rule_parameters(word_sets_df, classifier, [1, 2], [10])
        )
        == expected
    )


@pytest.mark.parametrize("topics_per_task", [1, 100])
def test_topic_ranking_is_independent_of_task_count(
    messages, classifier, monkeypatch, topics_per_task
):
    monkeypatch.setattr(labels, "_TOPICS_PER_TASK", topics_per_task)
    matched_df = messages("subreddit", [("dogs",)] * 3 + [("cats",)])
    expected = [
        ("ants", 3, 0, 0),
        ("cats", 2, 1, 0.25),
        ("dogs", 1, 3, 0.75),
        ("elks", 4, 0, 0),
    ]
    assert (
        collect_tuples(labels.rank_topics(matched_df, classifier.totals.rows))
        == expected
    )


def test_label_evaluation_uses_majority_vote_and_earliest_record(
    spark, messages, classifier
):
    rows = [
        (1, 0, "en", "purr"),
        (1, 1, "en", "woof"),
        (2, 0, "en", "nap"),
        (3, 0, "en", "woof"),
    ]
    rows += [
        (4, 0, "en", "moo"),
        (5, 0, "en", "purr"),
        (6, 0, "fr", "purr"),
        (6, 1, "en", "purr"),
    ]
    timestamped_rows = [
        (message_id, timestamp_at(second), *rest) for message_id, second, *rest in rows
    ]
    votes = [
        (1, "cats"),
        (1, "cats"),
        (1, None),
        (2, "ants"),
        (3, None),
        (4, "cats"),
        (5, "cats"),
    ]
    votes += [(5, "dogs"), (6, "cats"), (7, "cats")]
    ground_truth_df = judged.get_judged_messages(
        messages("message_id received_at lang text", timestamped_rows),
        create_df(spark, "message_id bigint, subreddit string", votes),
    )
    assert collect_tuples(
        judged.evaluate_labels(english_word_sets(ground_truth_df, ()), classifier)
    ) == [
        ("ants", 1, 0, 0, 1, 0, 0, None, 0.0),
        ("cats", 2, 2, 1, 1, 1, 0, 0.5, 0.5),
        ("dogs", 0, 1, 0, 0, 0, 1, 0.0, None),
    ]


def test_index_audit_and_drift(entries, classifier):
    totals_df = classifier.totals.rows.filter("subreddit != 'dogs'")
    assert collect_tuples(index_health.audit_model(entries, totals_df))[1:] == [
        ("cats", 20_000, 2, 1, 0.75, "present"),
        ("dogs", None, 1, 1, 1.0, "missing_total"),
        ("elks", 0, 0, 0, 0.0, "unindexed"),
    ]
    drift_df = index_health.measure_drift(entries, entries.replace("purr", "mew"))
    assert collect_tuples(drift_df)[:2] == [
        ("ants", 1, 0, 0, 0.0),
        ("cats", 1, 1, 1, 0.5),
    ]


def test_holdout_confusion_matrix_and_precision_recall(spark):
    rows = [
        ("cats", "purr", timestamp_at(0)),
        ("dogs", "woof", timestamp_at(0)),
        ("cats", "purr", timestamp_at(5)),
    ]
    rows += [
        ("dogs", "purr", timestamp_at(5)),
        ("dogs", "moo", timestamp_at(5)),
        ("dogs", "woof", None),
    ]
    posts_df = create_df(
        spark, "subreddit string, body string, created_at timestamp", rows
    )
    confusion_df = index_health.compute_holdout_confusion(
        posts_df, (), cutoff=timestamp_at(5)
    )
    assert collect_tuples(confusion_df) == [
        ("cats", "cats", 1),
        ("dogs", None, 1),
        ("dogs", "cats", 1),
    ]
    expected_metrics = [("cats", 1, 2, 1, 0.5, 1.0), ("dogs", 2, 0, 0, None, 0.0)]
    assert (
        collect_tuples(index_health.compute_precision_recall(confusion_df))
        == expected_metrics
    )


def test_snapshot_ranking_is_independent_of_json_key_order(spark):
    snapshots = [("x", '{"b": 1, "c": 2, "a": 1}'), ("y", "{}")]
    entries = snapshot_entries(create_df(spark, SCHEMAS["stored_snapshots"], snapshots))
    assert collect_tuples(entries) == [
        ("x", 1, "c", 2),
        ("x", 2, "a", 1),
        ("x", 3, "b", 1),
    ]
