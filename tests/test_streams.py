"""Streaming results are independent of micro-batch boundaries and restarts."""

import json
import random
from contextlib import suppress
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from tests.support.compare import collect_tuples
from tests.support.frames import timestamp_at, create_df, unreadable_rows
from topicstream.config import Config
from topicstream.model.classifier import (
    NO_KNOWN_WORD_LABEL,
    TOPICS_TOO_SMALL_LABEL,
    english_word_sets,
)
from topicstream.model.leaderboard import Leaderboard
from topicstream.operators.scoring import ScoringLimits
from topicstream.session import changed_settings
from topicstream.sources.channels import NUMBERED_LINE_SCHEMA, FolderChannel
from topicstream.sources.dataset import SCHEMAS
from topicstream.sources.store import Store
from topicstream.streaming.base import TriggerSettings, running
from topicstream.streaming.deletions import DeletionStream
from topicstream.streaming.hashtags import HourlyHashtags
from topicstream.streaming.indexing import IndexStream
from topicstream.streaming.intake import LateRecords, ReceiverCounts, union_receivers
from topicstream.streaming.labelling import MATCHED_SCHEMA, LabelStream, LiveClassifier
from topicstream.streaming.leaderboard import LeaderboardHistory, LeaderboardStream
from topicstream.streaming.periods import is_near_slots
from topicstream.streaming.responses import EarlyResponses
from topicstream.streaming.sessions import AuthorSessions
from topicstream.streaming.topics import (
    DistinctTopicCounts,
    LiveInfluencers,
    SlidingTopicCounts,
)

HOUR = 3_600
DAY = 24 * HOUR
DRAIN = TriggerSettings(until_drained=True)
RECORD_IDS = count()


class InputChannel:
    """A streaming test source that accepts rows as dicts."""

    def __init__(self, folder, ddl=SCHEMAS["messages"]):
        self._spark, self._ddl = folder.spark, ddl
        self.channel = FolderChannel(folder / "inbox", ddl)

    def send(self, *rows):
        rows_with_ids = [{"record_id": next(RECORD_IDS), **row} for row in rows]
        self.channel.publish(
            create_df(self._spark, self._ddl, rows_with_ids).coalesce(1)
        )

    def drain(self, job_factory, prepare=lambda source: source):
        """Run a new job on all pending input, injecting one failure before its first commit."""
        failing_job = job_factory()
        write_batch = failing_job.write_batch

        def write_then_fail(batch_df, marker):
            write_batch(batch_df, marker)
            raise ConnectionError("made-up loss of the application")

        failing_job.write_batch = write_then_fail
        with suppress(StreamingQueryException):
            failing_job.start(
                prepare(self.channel.subscribe()), DRAIN
            ).awaitTermination()
        job = job_factory()
        job.start(prepare(self.channel.subscribe()), DRAIN).awaitTermination()
        return job

    def play(self, job, *batches, prepare=lambda source: source):
        """Send each batch to the running ``job`` in turn, and return the stopped query."""
        with running(job.start(prepare(self.channel.subscribe()))) as query:
            for rows in batches:
                self.send(*rows)
                query.processAllAvailable()
        return query


@pytest.fixture
def store(spark, folder):
    store = Store(folder / "store")
    store.import_tables(
        create_df(
            spark,
            SCHEMAS["stored_totals"],
            [("cats", 20_000), ("dogs", 20_000), ("ants", 0)],
        ),
        create_df(
            spark,
            SCHEMAS["stored_index"],
            [("purr", '{"cats": 1}'), ("bark", '{"dogs": 1}')],
        ),
        create_df(
            spark,
            SCHEMAS["stored_snapshots"],
            [("board", '{"ants": 99}'), ("other", "{}")],
        ),
    )
    return store


def make_english_messages(*texts, **columns):
    return [{"lang": "en", "text": text, **columns} for text in texts]


def with_words(source):
    return english_word_sets(source, ())


def test_leaderboard_counts_replayed_batch_once(folder, store):
    inbox = InputChannel(folder)
    leaderboard = Leaderboard(category="board")

    def make_job():
        return LeaderboardStream(
            folder / "job", LiveClassifier(store), store.snapshots, leaderboard
        )

    inbox.send(*make_english_messages("purr", "bark", "bark", "moo"))
    inbox.drain(make_job, with_words)
    assert (
        dict(collect_tuples(store.snapshots.read()))["board"]
        == '{"dogs":2,"cats":1,"ants":0}'
    )
    inbox.send(*make_english_messages("purr", "purr"))
    inbox.drain(make_job, with_words)
    expected = [("board", '{"cats":3,"dogs":2,"ants":0}'), ("other", "{}")]
    assert collect_tuples(store.snapshots.read()) == expected


@pytest.mark.parametrize(
    "limits",
    [ScoringLimits(), ScoringLimits(preload=False), ScoringLimits(broadcast_bytes=0)],
    ids=["broadcast", "looked up", "joined"],
)
def test_running_stream_refreshes_index_but_not_totals(spark, folder, store, limits):
    inbox = InputChannel(folder)
    job = LabelStream(
        folder / "job", LiveClassifier(store, limits=limits), "text string"
    )
    with running(job.start(with_words(inbox.channel.subscribe()))) as query:
        inbox.send(*make_english_messages("purr", "moo"))
        query.processAllAvailable()
        entries = [("purr", '{"dogs": 1}'), ("moo", '{"cows": 1}')]
        store.import_tables(
            create_df(spark, SCHEMAS["stored_totals"], [("cows", 20_000)]),
            create_df(spark, SCHEMAS["stored_index"], entries),
        )
        inbox.send(*make_english_messages("purr", "moo"))
        query.processAllAvailable()
    assert collect_tuples(job.result().select("index_version", "text", "label")) == [
        (1, "moo", NO_KNOWN_WORD_LABEL),
        (1, "purr", "cats"),
        (2, "moo", TOPICS_TOO_SMALL_LABEL),
        (2, "purr", "dogs"),
    ]


def test_history_has_leaderboard_for_each_active_hour(folder, store):
    job = LeaderboardHistory(folder / "job", LiveClassifier(store), (), size=2)
    InputChannel(folder).play(
        job,
        make_english_messages("bark", received_at=timestamp_at(0)),
        make_english_messages("purr", "purr", received_at=timestamp_at(HOUR - 1))
        + [{"received_at": timestamp_at(3 * HOUR)}],
        make_english_messages("bark", "bark", received_at=timestamp_at(3 * HOUR + 1)),
    )
    assert collect_tuples(job.result()) == [
        (timestamp_at(HOUR), 1, "cats", 2),
        (timestamp_at(HOUR), 2, "dogs", 1),
        (timestamp_at(4 * HOUR), 1, "dogs", 3),
        (timestamp_at(4 * HOUR), 2, "cats", 2),
    ]


def test_streamed_posts_are_counted_once(folder):
    inbox = InputChannel(folder, "subreddit string, body string")
    for body in ("purr nap", "purr purr"):
        inbox.send({"subreddit": "cats", "body": body}, {"body": "lost"})
        job = inbox.drain(lambda: IndexStream(folder / "job", ()))
    assert collect_tuples(job.result()) == [
        ("nap", "cats", 1, 0.25),
        ("purr", "cats", 3, 0.75),
    ]


def test_rate_limit_does_not_drop_records(folder):
    inboxes = [InputChannel(folder / name) for name in "ab"]
    for receiver, num_batches in enumerate((3, 1)):
        for _ in range(num_batches):
            inboxes[receiver].send(
                *make_english_messages(
                    "é", None, receiver=receiver, received_at=timestamp_at(5)
                )
            )
    job = ReceiverCounts(folder / "job")
    query = job.start(
        union_receivers([inbox.channel for inbox in inboxes], intake_limit=1), DRAIN
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [4, 2, 2]
    assert collect_tuples(job.result()) == [
        (0, timestamp_at(0), 6, 3, 6),
        (1, timestamp_at(0), 2, 1, 2),
    ]


def test_default_rate_limit_is_8000_records_per_second(spark, folder):
    channel = FolderChannel(folder / "inbox", SCHEMAS["messages"])
    stream_config = Config().stream
    channel.publish(
        spark.range(20_000, numPartitions=1).select(lit(0).alias("receiver"))
    )
    query = ReceiverCounts(folder / "job").start(
        channel.subscribe(stream_config.batch_rows), DRAIN
    )
    query.awaitTermination()
    assert [progress.numInputRows for progress in query.recentProgress] == [
        8_000,
        8_000,
        4_000,
    ]


def test_late_record_detection_is_independent_of_batch_boundaries(folder):
    def make_record(record_id, received, created):
        return {
            "record_id": record_id,
            "received_at": timestamp_at(received),
            "created_at": timestamp_at(created),
        }

    inbox = InputChannel(folder)
    inbox.send(make_record(1, 1, 1_000), make_record(2, 2, 5_000))
    inbox.drain(lambda: LateRecords(folder / "job"))
    inbox.send(make_record(3, 2, 400), make_record(4, 2, 399.5), make_record(5, 3, 0))
    job = inbox.drain(lambda: LateRecords(folder / "job"))
    late_records = job.result().select("record_id", "stream_time", "behind_seconds")
    assert collect_tuples(late_records) == [
        (4, timestamp_at(1_000), 600),
        (5, timestamp_at(5_000), 5_000),
    ]
    assert collect_tuples(job.on_time.read().select("record_id")) == [(1,), (2,), (3,)]


def test_streaming_sessions_match_reference_sessionization(folder):
    rng = random.Random(1)
    records = [(rng.randrange(3), 900 * rng.randrange(60), n // 2) for n in range(70)]
    rows = [
        {"user_id": u, "created_at": timestamp_at(t), "message_id": m}
        for u, t, m in records
    ]
    inbox = InputChannel(folder)
    inbox.play(AuthorSessions(folder / "job"), rows[:20], [{"user_id": 1}], rows[20:50])
    inbox.send(*rows[50:])
    job = inbox.drain(lambda: AuthorSessions(folder / "job"))

    sessions = []
    for user_id, event_time, message_id in sorted(records):
        if (
            not sessions
            or sessions[-1][0] != user_id
            or event_time - sessions[-1][1][-1] > 1_800
        ):
            sessions.append((user_id, [], set()))
        sessions[-1][1].append(event_time)
        sessions[-1][2].add(message_id)
    expected = [
        (user_id, timestamp_at(times[0]), timestamp_at(times[-1]), len(ids))
        for user_id, times, ids in sessions
    ]
    assert collect_tuples(job.result()) == expected


def test_detects_duplicates_after_restart(spark, folder):
    inbox = InputChannel(folder, MATCHED_SCHEMA)
    topics = create_df(spark, "subreddit string", [("cats",), ("dogs",), ("ants",)])
    for batch in ([("cats", 1), ("cats", 1)], [("cats", 1), ("dogs", 1), ("cats", 2)]):
        inbox.send(
            *(
                {"subreddit": topic, "message_id": message_id}
                for topic, message_id in batch
            )
        )
        job = inbox.drain(lambda: DistinctTopicCounts(folder / "job", topics))
    assert collect_tuples(job.result()) == [
        ("ants", 0, 0),
        ("cats", 2, 2),
        ("dogs", 1, 0),
    ]


def test_influencer_ranking_updates_across_batches(folder):
    def make_messages(*followers_by_author):
        return [
            {"subreddit": "cats", "user_id": u, "followers": n}
            for u, n in followers_by_author
        ]

    inbox = InputChannel(folder, MATCHED_SCHEMA)
    job = LiveInfluencers(folder / "job", size=1)
    inbox.play(job, make_messages((1, 10), (2, 6), (3, None)), make_messages((2, 6)))
    assert collect_tuples(job.result()) == [("cats", 1, 2, 2, 12)]
    inbox.play(job, make_messages((2, -5)))
    assert collect_tuples(job.result()) == [("cats", 1, 1, 1, 10)]


def test_joins_responses_within_one_hour_regardless_of_arrival_order(folder):
    def make_response(record_id, seconds):
        return {
            "record_id": record_id,
            "kind": "reply",
            "parent_id": 7,
            "created_at": timestamp_at(seconds),
        }

    original = {
        "record_id": 1,
        "message_id": 7,
        "kind": "original",
        "created_at": timestamp_at(0),
    }
    job = EarlyResponses(folder / "job")
    InputChannel(folder).play(
        job,
        [make_response(2, HOUR), make_response(3, HOUR + 0.5), make_response(4, -1)],
        [original],
        [make_response(5, 0.9)],
    )
    assert collect_tuples(job.result()) == [(1, 2, 7, HOUR), (1, 5, 7, 0)]


def test_later_batch_scans_only_adjacent_hours(folder, store):
    """Make the first batch's rows unreadable so that scanning any of its files would fail."""

    def make_records(seconds, **columns):
        timestamps = {
            "created_at": timestamp_at(seconds),
            "received_at": timestamp_at(seconds),
        }
        return make_english_messages(
            "purr", user_id=1, message_id=seconds, **timestamps, **columns
        )

    jobs = {
        "records": EarlyResponses(folder / "records"),
        "spans": AuthorSessions(folder / "spans"),
        "hourly": LeaderboardHistory(
            folder / "hourly", LiveClassifier(store), (), size=1
        ),
    }
    for table_name, job in jobs.items():
        inbox = InputChannel(job.folder)
        inbox.play(job, make_records(0, kind="original"))
        with unreadable_rows(job.folder / table_name):
            inbox.play(
                job,
                make_records(DAY + 60, parent_id=DAY),
                make_records(DAY, kind="original"),
            )
    assert [row[2:] for row in collect_tuples(jobs["records"].result())] == [(DAY, 60)]
    assert jobs["records"].records.read().count() == 3
    assert [row[1:] for row in collect_tuples(jobs["spans"].result())] == [
        (timestamp_at(0), timestamp_at(0), 1),
        (timestamp_at(DAY), timestamp_at(DAY + 60), 2),
    ]
    assert [row[3] for row in collect_tuples(jobs["hourly"].result())] == [1, 3]


def test_slot_filter_skips_gaps_between_time_ranges(spark):
    times = spark.range(200).filter(is_near_slots("id", "id", [2, 3, 15], length=10))
    assert [time for (time,) in collect_tuples(times)] == [
        *range(10, 50),
        *range(140, 170),
    ]
    sparse_times = spark.range(0, 50_000, 100)
    assert (
        sparse_times.filter(
            is_near_slots("id", "id", range(0, 5_000, 10), length=10)
        ).count()
        == 500
    )


def test_deletions_apply_to_earlier_and_later_messages_across_restarts(folder, store):
    def make_message(message_id, retweeted_id=None, **fields):
        retweet_fields = (
            {"retweeted_status": {"id": retweeted_id}} if retweeted_id else {}
        )
        payload = {
            "id": message_id,
            "text": "purr",
            "lang": "en",
            **retweet_fields,
            **fields,
        }
        return {"line_id": message_id, "raw_line": json.dumps(payload)}

    def make_deletion(message_id):
        return {"raw_line": json.dumps({"delete": {"status": {"id": message_id}}})}

    inbox = InputChannel(folder, NUMBERED_LINE_SCHEMA)
    batches = {
        (3, 0, 1): [
            make_message(1),
            make_message(2, 1),
            make_message(3, in_reply_to_status_id=1),
            make_message(4, 5),
        ],
        (2, 3, 1): [
            make_deletion(1),
            make_deletion(1),
            make_deletion(4),
            make_deletion("3"),
            make_message(5),
            make_message(6),
        ],
    }
    inbox.send(make_deletion(5))
    for expected_counts, rows in batches.items():
        inbox.send(*rows)
        job = inbox.drain(
            lambda: DeletionStream(folder / "job", LiveClassifier(store), ())
        )
        assert ("cats", *expected_counts) in collect_tuples(job.result())
    assert collect_tuples(job.standing().select("line_id", "label")) == [
        (3, "cats"),
        (6, "cats"),
    ]


def test_joins_responses_after_restart_with_more_shuffle_partitions(spark, folder):
    original = {"message_id": 7, "kind": "original", "created_at": timestamp_at(0)}
    inbox = InputChannel(folder)
    restarted_job = EarlyResponses(folder / "job")
    inbox.play(EarlyResponses(folder / "job"), [original] * 2)
    with changed_settings(spark, {"spark.sql.shuffle.partitions": "100"}):
        inbox.play(
            restarted_job, [{"parent_id": 7, "created_at": timestamp_at(1)}] * 30
        )
    pairs = collect_tuples(restarted_job.result())
    assert len(pairs) == len(set(pairs)) == 60


@pytest.mark.parametrize("kind", [SlidingTopicCounts, HourlyHashtags])
def test_watermark_evicts_expired_state(folder, kind):
    def add_watermark(source):
        return source.withColumn("subreddit", lit("cats")).withWatermark(
            "created_at", "1 hour"
        )

    daily_batches = [
        [
            {
                "message_id": n,
                "kind": "original",
                "hashtags": ["nap"],
                "created_at": timestamp_at(DAY * n),
            }
        ]
        + [{"parent_id": n, "created_at": timestamp_at(DAY * n + 1)}]
        for n in range(3)
    ]
    job = kind(folder / "job")
    query = InputChannel(folder).play(job, *daily_batches, prepare=add_watermark)
    state_row_counts = [
        op.numRowsTotal
        for progress in query.recentProgress
        for op in progress.stateOperators
    ]
    assert state_row_counts[-1] == state_row_counts[0]
    assert job.result().count() == (12 if kind is SlidingTopicCounts else 3)
