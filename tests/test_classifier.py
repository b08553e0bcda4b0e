"""Tests for the index and classifier, using a corpus small enough to verify by hand."""

import json
import math
import random
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    select,
    collect_tuples,
)
from tests.support.frames import create_df, get_physical_plan
from topicstream.functions.text import word_set
from topicstream.model.classifier import (
    NO_KNOWN_WORD_LABEL,
    NO_WORDS_LABEL,
    TOPICS_TOO_SMALL_LABEL,
    Classifier,
    LabelRule,
)
from topicstream.model.index import pack_index, unpack_index
from topicstream.model.leaderboard import Leaderboard
from topicstream.model.terms import count_terms
from topicstream.operators.scoring import ScoringLimits, TopicScorer
from topicstream.plans import inputs
from topicstream.plans.indexes import inverted_index
from topicstream.sources.dataset import Dataset

STOP_WORDS = "the is a and of s t don to i".split()
POSTS = [
    ("cats", "The cat sat. CAT naps!"),
    ("cats", "Don't pet the cat's tail"),
    ("dogs", "Dog naps and dog runs"),
    ("dogs", ""),
    ("news", "Café news: the ½ price of naps_now"),
    ("news", "naps naps dog"),
    (None, "ignored"),
    ("ignored", None),
]
TEXTS = [
    "My CAT naps",
    "the of a!!!",
    "zebra",
    "café dog",
    "naps",
    "dog runs",
    "tail ☃cat☃ dog",
]
# Limits low enough that even a few rows are joined in multiple blocks, each split by topic.
NO_BROADCAST = ScoringLimits(
    broadcast_bytes=0, words_per_block=500, weights_per_task=20
)
LIMITS = {
    "broadcast": ScoringLimits(),
    "joined": NO_BROADCAST,
    "partly broadcast": ScoringLimits(broadcast_bytes=1_500),
    "partly broadcast and split": replace(NO_BROADCAST, broadcast_bytes=1_500),
}
parametrize_limits = pytest.mark.parametrize("limits", LIMITS.values(), ids=LIMITS)


@pytest.fixture(scope="module")
def terms(spark):
    return count_terms(
        create_df(spark, "subreddit string, body string", POSTS), STOP_WORDS
    )


def test_totals_count_word_occurrences(terms):
    totals = dict(collect_tuples(terms.totals.rows.select("subreddit", "word_count")))
    assert totals == {"cats": 7, "dogs": 4, "news": 8}


def test_topic_with_only_stop_words_is_counted(spark):
    posts_df = create_df(
        spark, "subreddit string, body string", [*POSTS, ("quiet", "the")]
    )
    terms = count_terms(posts_df, STOP_WORDS)
    assert terms.totals.topics == 4
    assert terms.word_weights().filter("word = 'naps'").first().weight == math.log(
        4 / 3
    )


def test_packed_index_orders_topics_by_occurrences_and_round_trips(terms):
    index_df = pack_index(terms.frequencies())
    entry = json.loads(index_df.filter("word = 'naps'").first().counts)
    assert list(entry.items()) == [("news", 2 / 8), ("cats", 1 / 7), ("dogs", 1 / 4)]
    columns = ["word", "subreddit", "frequency", "topic_count"]
    unpacked_df = unpack_index(index_df.select("word", "counts"))
    assert collect_tuples(unpacked_df.select(columns)) == collect_tuples(
        terms.entries().select(columns)
    )


def test_inverted_index_contains_all_frequencies_in_order(spark, awkward_dir):
    term_frequencies = select(awkward_dir, "SELECT * FROM term_frequencies")
    expected: dict[str, list[tuple]] = {}
    for entry in sorted(
        term_frequencies, key=lambda row: (-row["occurrences"], row["subreddit"])
    ):
        topic = entry["subreddit"]
        expected.setdefault(entry["word"], []).append(
            (topic, entry["occurrences"], (topic, pytest.approx(entry["frequency"])))
        )
    actual = {
        row["word"]: list(
            zip(row["topics"], row["occurrences"], json.loads(row["counts"]).items())
        )
        for row in collect_dicts(inverted_index(spark, awkward_dir))
    }
    assert actual == expected


@pytest.mark.parametrize(
    ("rule", "where_dogs_lead"),
    [
        (LabelRule(candidates=2, min_words=3), "dogs"),
        (LabelRule(candidates=2, min_words=4), "news"),
        (LabelRule(candidates=1, min_words=4), TOPICS_TOO_SMALL_LABEL),
        (LabelRule(candidates=2, size_ratio=5), "dogs"),
        (LabelRule(candidates=2, size_ratio=4), "news"),
    ],
)
def test_label_is_first_candidate_above_size_threshold(
    spark, terms, rule, where_dogs_lead
):
    texts_df = create_df(spark, "text string", [(text,) for text in TEXTS])
    classifier = Classifier(terms.entries(), terms.totals, rule)
    labelled_df = classifier.label(
        texts_df.withColumn("words", word_set("text", STOP_WORDS))
    )
    rows = {row["text"]: row for row in collect_dicts(labelled_df)}
    expected = [
        "cats",
        NO_WORDS_LABEL,
        NO_KNOWN_WORD_LABEL,
        where_dogs_lead,
        "cats",
        where_dogs_lead,
        "cats",
    ]
    assert [rows[text]["label"] for text in TEXTS] == expected
    assert rows["My CAT naps"]["score"] == pytest.approx(3 / 7 * math.log(3))
    assert (rows["naps"]["score"], rows["zebra"]["score"]) == (0, None)


@parametrize_limits
def test_labels_and_passthrough_columns_are_independent_of_broadcast_limits(
    spark, awkward_dir, limits
):
    dataset = Dataset(spark, awkward_dir)
    classifier = Classifier(
        inputs.load_stored_entries(dataset),
        inputs.stored_totals(dataset),
        limits=limits,
    )
    passthrough_columns = [
        "record_id",
        "user_name",
        "created_at",
        "user_info",
        "hashtags",
    ]
    labelled_df = classifier.label(
        inputs.load_word_sets(dataset, *passthrough_columns)
    ).drop("words")
    statement = f"""
        SELECT {", ".join(passthrough_columns)}, label, matched, score
        FROM classify_messages JOIN messages USING (record_id)
    """
    assert_same_rows(collect_dicts(labelled_df), select(awkward_dir, statement))
    assert ("CoGroup" in get_physical_plan(labelled_df)) == (limits != ScoringLimits())


@parametrize_limits
def test_scores_match_reference_sums(spark, limits):
    rng = random.Random(1)
    weights = {
        (f"w{word}", f"t{topic}"): rng.choice([0.0, -0.5, 0.25, rng.random()])
        for word in range(40)
        for topic in rng.sample(range(30), 30 if word < 3 else rng.randint(1, 4))
    }
    texts = [
        [f"w{rng.randrange(50)}" for _ in range(rng.randrange(6))] for _ in range(300)
    ]
    ddl = "word string, subreddit string, weight double"
    scorer = TopicScorer(
        create_df(spark, ddl, [(*key, weights[key]) for key in weights]), limits
    )
    texts_df = create_df(
        spark, "words array<string>", [(text,) for text in [*texts, None]]
    )
    ranked_rows = collect_dicts(
        scorer.rank(texts_df, count=4, decimals=10, with_total=True)
    )
    assert len(ranked_rows) == len(texts) + 1
    for row in ranked_rows:
        scores: dict[str, float] = {}
        for (word, topic), weight in weights.items():
            if occurrences := (row["words"] or []).count(word):
                scores[topic] = scores.get(topic, 0.0) + occurrences * weight
        top_topics = sorted(
            scores, key=lambda topic: (-round(scores[topic], 10), topic)
        )[:4]
        actual = [
            (topic["subreddit"], topic["score"]) for topic in row["ranking"]["best"]
        ]
        assert actual == [(topic, pytest.approx(scores[topic])) for topic in top_topics]
        expected_total = sum(map(math.exp, scores.values()))
        assert math.exp(row["ranking"]["log_total"]) == pytest.approx(expected_total)


@parametrize_limits
def test_empty_index_returns_no_known_word_label(spark, terms, limits):
    classifier = Classifier(terms.entries().limit(0), terms.totals, limits=limits)
    texts_df = spark.range(1).select(lit(["cat"]).alias("words"))
    assert collect_tuples(classifier.label(texts_df).select("label")) == [
        (NO_KNOWN_WORD_LABEL,)
    ]


@pytest.mark.parametrize(
    "limits", [ScoringLimits(broadcast_bytes=100_000), ScoringLimits(preload=False)]
)
def test_small_input_is_scored_without_shuffles_or_writes(spark, monkeypatch, limits):
    rare_df = spark.range(100_000).selectExpr(
        "'w' || id AS word", "'t' || id AS subreddit"
    )
    common_df = spark.range(100).selectExpr("'all' AS word", "'t' || id AS subreddit")
    scorer = TopicScorer(
        rare_df.union(common_df).withColumn("weight", lit(1.0)), limits
    )
    texts_df = create_df(
        spark, "words array<string>", [(["w99999", "w70", "all", "new"],)]
    )
    monkeypatch.delattr(DataFrameWriter, "parquet")
    ranked_df = scorer.rank(texts_df, count=2, decimals=10)
    assert collect_tuples(ranked_df.select("ranking.best.subreddit")) == [
        (["t70", "t0"],)
    ]
    assert "Exchange" not in get_physical_plan(ranked_df)


def test_block_without_known_words_is_labelled(spark, terms):
    classifier = Classifier(terms.entries(), terms.totals, limits=NO_BROADCAST)
    texts_df = create_df(spark, "words array<string>", [(["zebra"],), ([],)])
    assert collect_tuples(classifier.label(texts_df).select("label")) == [
        (NO_KNOWN_WORD_LABEL,),
        (NO_WORDS_LABEL,),
    ]


def test_snapshot_lists_top_topics_and_page_omits_first(spark):
    leaderboard = Leaderboard(size=4)
    counts = [("b", 5), ("z", 0), ('a"', 5), ("é", 0), ("B", 9)]
    snapshot_df = leaderboard.snapshot(
        create_df(spark, "subreddit string, message_count bigint", counts)
    )
    assert collect_tuples(snapshot_df) == [
        (leaderboard.category, '{"B":9,"a\\"":5,"b":5,"z":0}')
    ]
    assert leaderboard.page_json(snapshot_df) == '{"a\\"":5,"b":5,"z":0}'


@pytest.mark.parametrize(
    "content", ["", "{}", '{"a": 1}', '{"a": 1, "b": "2"}', "[1, 2]"]
)
def test_invalid_or_too_short_snapshot_returns_empty_page(spark, content):
    leaderboard = Leaderboard()
    snapshots_df = create_df(
        spark, "category string, content string", [(leaderboard.category, content)]
    )
    assert leaderboard.page_json(snapshots_df) == "{}"
