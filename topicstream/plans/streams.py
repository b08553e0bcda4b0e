"""The streaming jobs, backfilled by replaying a dataset's tables in a few micro-batches."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from topicstream.functions.numbers import hash_bucket
from topicstream.jobs.indexing import IndexRun
from topicstream.model.classifier import english_word_sets
from topicstream.model.terms import count_terms
from topicstream.plans import inputs
from topicstream.sources.channels import FolderChannel
from topicstream.sources.dataset import Dataset
from topicstream.sources.dumps import post_texts
from topicstream.sources.scratch import scratch_folder
from topicstream.sources.store import Store
from topicstream.streaming.base import TriggerSettings, StreamJob, running
from topicstream.streaming.hashtags import HourlyHashtags
from topicstream.streaming.indexing import IndexStream
from topicstream.streaming.intake import LateRecords, ReceiverCounts, union_receivers
from topicstream.streaming.labelling import LabelStream, LiveClassifier, MatchedFeed
from topicstream.streaming.leaderboard import LeaderboardHistory
from topicstream.streaming.replay import DEFAULT_BATCHES, Replay
from topicstream.streaming.responses import EarlyResponses
from topicstream.streaming.sessions import AuthorSessions
from topicstream.streaming.topics import (
    DistinctTopicCounts,
    LiveInfluencers,
    SlidingTopicCounts,
)

INDEX_REFRESHED_AT = datetime(2024, 3, 11, tzinfo=UTC)
_FILE_ROWS = 100_000


def stream_receiver_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union one rate-limited stream per receiver and count records by receiver and hour."""
    records = Dataset(spark, data_dir).texts("messages")
    records = records.select("receiver", "received_at", "lang", "text")
    folder = scratch_folder(spark, "receivers")
    writer = records.withColumn("inbox", col("receiver")).write.partitionBy("inbox")
    writer.option("maxRecordsPerFile", _FILE_ROWS).parquet(folder.path)
    input_dirs = folder.children() or [folder]
    files_per_batch = math.ceil(
        max(len(path.children()) for path in input_dirs) / DEFAULT_BATCHES
    )
    channels = [
        FolderChannel(path, records.schema, rows_per_file=_FILE_ROWS)
        for path in input_dirs
    ]
    stream = union_receivers(channels, files_per_batch * _FILE_ROWS)
    job = ReceiverCounts(scratch_folder(spark, "stream"))
    job.start(stream, TriggerSettings(until_drained=True)).awaitTermination()
    return job.result()


def stream_snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cumulative leaderboard as of the end of each hour."""
    dataset = Dataset(spark, data_dir)
    folder = scratch_folder(spark, "stream")
    classifier = inputs.load_stored_classifier(dataset)
    replay = Replay.by_arrival(
        dataset.texts("messages").select("received_at", "lang", "text")
    )
    return replay.run(LeaderboardHistory(folder, classifier, dataset.stop_words))


def stream_index_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label streamed messages, picking up a batch index update without restarting the query."""
    dataset = Dataset(spark, data_dir)
    store = Store(scratch_folder(spark, "store"))
    store.import_tables(dataset.table("stored_totals"), dataset.texts("stored_index"))
    records = dataset.texts("messages").select(
        "record_id", "received_at", "lang", "text"
    )
    replay = Replay(records, col("received_at"), [INDEX_REFRESHED_AT])
    job = LabelStream(
        scratch_folder(spark, "stream"), LiveClassifier(store), "record_id bigint"
    )
    with running(
        job.start(english_word_sets(replay.stream(), dataset.stop_words))
    ) as query:
        replay.play(query, deliveries=1)
        IndexRun(
            count_terms(post_texts(dataset.texts("post_lines")), dataset.stop_words)
        ).write(store)
        replay.play(query)
    return job.result().drop("score")


def stream_index_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update word frequencies incrementally from streamed posts, restarting the job mid-stream."""
    dataset = Dataset(spark, data_dir)
    batch_index = hash_bucket(DEFAULT_BATCHES, "post_id")
    posts = dataset.texts("posts").select("post_id", "subreddit", "body")
    replay = Replay(posts, batch_index, range(1, DEFAULT_BATCHES))
    folder = scratch_folder(spark, "stream")
    with running(
        IndexStream(folder, dataset.stop_words).start(replay.stream())
    ) as query:
        replay.play(query, deliveries=1)
    return replay.run(IndexStream(folder, dataset.stop_words))


def stream_sliding_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages per topic in one-hour event-time windows that slide every 15 minutes."""
    job = SlidingTopicCounts(scratch_folder(spark, "stream"))
    return _MatchedReplay(Dataset(spark, data_dir)).run(job)


def stream_distinct_topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running counts per topic, deduplicating redeliveries even across a restart."""
    dataset = Dataset(spark, data_dir)
    replay = _MatchedReplay(dataset)
    folder = scratch_folder(spark, "stream")
    replay.run(
        DistinctTopicCounts(folder, dataset.table("stored_totals")), deliveries=1
    )
    return replay.run(DistinctTopicCounts(folder, dataset.table("stored_totals")))


def stream_topic_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each topic's top five authors by potential reach."""
    job = LiveInfluencers(scratch_folder(spark, "stream"))
    return _MatchedReplay(Dataset(spark, data_dir)).run(job)


def stream_hourly_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most used hashtags per hour across all languages."""
    replay = _build_replay(spark, data_dir, "created_at", "hashtags")
    return replay.run(HourlyHashtags(scratch_folder(spark, "stream")))


def stream_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records that arrived more than ten minutes behind stream time, with their lag."""
    replay = Replay.by_arrival(Dataset(spark, data_dir).texts("messages"))
    late_records = replay.run(LateRecords(scratch_folder(spark, "stream")))
    return late_records.select(
        "record_id", "message_id", "stream_time", "behind_seconds"
    )


def stream_author_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each author's messages into sessions split by inactivity gaps of over 30 minutes."""
    replay = _build_replay(spark, data_dir, "user_id", "message_id", "created_at")
    return replay.run(AuthorSessions(scratch_folder(spark, "stream")))


def stream_early_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join original messages to the reshares and replies posted within their first hour."""
    columns = ("record_id", "message_id", "created_at", "kind", "parent_id")
    replay = _build_replay(spark, data_dir, *columns)
    return replay.run(EarlyResponses(scratch_folder(spark, "stream")))


def _build_replay(spark: SparkSession, data_dir: str, *columns: str) -> Replay:
    records = Dataset(spark, data_dir).table("messages")
    return Replay.by_arrival(records.select("received_at", *columns))


class _MatchedReplay:
    """Replays messages through the labelling feed to a subscriber job."""

    def __init__(self, dataset: Dataset) -> None:
        unused_columns = ("receiver", "hashtags", "kind", "parent_id", "parent_user_id")
        self._replay = Replay.by_arrival(
            dataset.texts("messages").drop(*unused_columns)
        )
        self._word_sets = english_word_sets(self._replay.stream(), dataset.stop_words)
        self._feed = MatchedFeed(
            scratch_folder(dataset.spark, "feed"),
            inputs.load_stored_classifier(dataset),
        )

    def run(self, job: StreamJob, deliveries: int | None = None) -> DataFrame:
        with (
            running(self._feed.start(self._word_sets)) as labelling_query,
            running(job.start(self._feed.channel.subscribe())) as subscriber_query,
        ):
            self._replay.play(labelling_query, subscriber_query, deliveries=deliveries)
        return job.result()
