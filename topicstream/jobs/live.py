"""Streaming jobs over raw messages, run standalone or together with their upstream jobs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from topicstream.config import Config
from topicstream.jobs.feed import run_feed_job
from topicstream.jobs.indexing import run_index_job
from topicstream.model.classifier import english_word_sets
from topicstream.sources.archives import typed_messages, typed_records
from topicstream.sources.location import Location
from topicstream.sources.store import Store
from topicstream.streaming.base import StreamJob, running, await_queries
from topicstream.streaming.deletions import DeletionStream
from topicstream.streaming.intake import RecordFeed
from topicstream.streaming.labelling import LabelStream, MatchedFeed
from topicstream.streaming.leaderboard import LeaderboardStream
from topicstream.streaming.page import AuthorPage

_LABELLED_COLUMNS = "line_id bigint, message_id bigint, user_name string"


def run_label_job(spark: SparkSession, config: Config) -> DataFrame:
    """Label every English message in the channel and return all labels once the stream ends."""
    config.paths.require("channel", "store", "streams")
    folder = config.stream_folder(spark, "labels")
    job = LabelStream(folder, config.classifier(spark), _LABELLED_COLUMNS)
    return _run_stream_job(job, _read_english_messages(spark, config), config)


def run_leaderboard_job(spark: SparkSession, config: Config) -> Store:
    """Count the channel's messages by topic, publishing the snapshot and page each micro-batch."""
    config.paths.require("channel", "store", "streams")
    store = config.store(spark)
    folder = config.stream_folder(spark, "leaderboard")
    page = Location(spark, config.paths.page) if config.paths.page else None
    classifier = config.classifier(spark)
    job = LeaderboardStream(
        folder, classifier, store.snapshots, config.leaderboard, page
    )
    _run_stream_job(job, _read_english_messages(spark, config), config)
    return store


def run_records_job(spark: SparkSession, config: Config) -> DataFrame:
    """Parse the channel's lines into typed records and write them to ``paths.records``."""
    config.paths.require("channel", "records", "streams")
    job = RecordFeed(config.stream_folder(spark, "records"), config.records(spark))
    return _run_stream_job(job, _lines(spark, config), config)


def run_deletions_job(spark: SparkSession, config: Config) -> DataFrame:
    """Label and count the channel's messages, applying its delete notices."""
    config.paths.require("channel", "store", "streams")
    folder = config.stream_folder(spark, "deletions")
    job = DeletionStream(folder, config.classifier(spark), config.text.stop_words)
    return _run_stream_job(job, _with_line_id(_lines(spark, config)), config)


def run_page_job(spark: SparkSession, config: Config) -> DataFrame:
    """Ingest new archives and maintain the leaderboard and its authors in ``paths.author_page``.

    One query parses and labels the channel's lines; a downstream query aggregates and publishes.
    """
    config.paths.require("channel", "store", "streams", "author_page")
    if config.paths.archives:
        run_feed_job(spark, config)
    classifier = config.classifier(spark)
    folder = config.stream_folder(spark, "page")
    feed = MatchedFeed(folder / "feed", classifier, config.stream.file_rows)
    page = AuthorPage(
        folder / "bars",
        classifier.totals.rows,
        config.store(spark).snapshots,
        config.leaderboard,
        Location(spark, config.paths.author_page),
    )
    records = typed_records(_lines(spark, config), need_id=False)
    word_sets = english_word_sets(records, config.text.stop_words)
    with (
        running(
            page.start(feed.channel.subscribe(config.stream.batch_rows))
        ) as page_query,
        running(feed.start(word_sets, config.stream)) as label_query,
    ):
        await_queries(
            [label_query] if config.stream.until_drained else [label_query, page_query]
        )
        page_query.processAllAvailable()
    return page.result()


def run_all_jobs(spark: SparkSession, config: Config) -> Store:
    """Index the dumps, publish the archives, and count messages until the channel is drained."""
    config.paths.require("dumps", "archives", "store", "channel", "streams")
    run_index_job(spark, config)
    run_feed_job(spark, config)
    drain_config = replace(config, stream=replace(config.stream, until_drained=True))
    return run_leaderboard_job(spark, drain_config)


def _run_stream_job(job: StreamJob, source: DataFrame, config: Config) -> DataFrame:
    job.start(source, config.stream).awaitTermination()
    return job.result()


def _lines(spark: SparkSession, config: Config) -> DataFrame:
    return config.channel(spark).subscribe(config.stream.batch_rows)


def _with_line_id(lines: DataFrame) -> DataFrame:
    if "line_id" in lines.columns:
        return lines
    return lines.withColumn("line_id", lit(None).cast("bigint"))


def _read_english_messages(spark: SparkSession, config: Config) -> DataFrame:
    messages = typed_messages(_with_line_id(_lines(spark, config)))
    word_sets = english_word_sets(messages, config.text.stop_words)
    return word_sets.select("line_id", "message_id", "user_name", "words")
