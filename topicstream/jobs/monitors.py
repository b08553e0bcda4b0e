"""Live statistics on typed message records, each with its own streaming query and directory."""

from collections.abc import Collection
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from topicstream.config import Config, ConfigError
from topicstream.model.classifier import english_word_sets
from topicstream.streaming.base import StreamJob, running, await_queries
from topicstream.streaming.hashtags import HourlyHashtags
from topicstream.streaming.intake import LateRecords, ReceiverCounts
from topicstream.streaming.labelling import MatchedFeed
from topicstream.streaming.leaderboard import LeaderboardHistory
from topicstream.streaming.responses import EarlyResponses
from topicstream.streaming.sessions import AuthorSessions
from topicstream.streaming.topics import (
    DistinctTopicCounts,
    LiveInfluencers,
    SlidingTopicCounts,
)

RECORD_MONITORS = ("receivers", "late", "hashtags", "sessions", "responses", "history")
TOPIC_MONITORS = ("sliding", "distinct", "influencers")
MONITORS = RECORD_MONITORS + TOPIC_MONITORS

# These keep event-time state, which the ``monitors.max_lateness`` watermark allows Spark to evict.
_EXPIRING_MONITORS = ("hashtags", "sliding")


def run_monitors(spark: SparkSession, config: Config, names: Collection[str]) -> None:
    """Run the named monitors on ``paths.records`` until all terminate or one fails.

    Monitors that need topics share a single upstream query that labels the records.
    """
    config.paths.require("records", "streams")
    records = config.records(spark)
    stream_config = config.stream
    monitors = {name: open_monitor(spark, config, name) for name in names}
    with ExitStack() as stack:
        queries = []

        def start_query(job: StreamJob, source: DataFrame) -> None:
            queries.append(
                stack.enter_context(running(job.start(source, stream_config)))
            )

        channels = dict.fromkeys(RECORD_MONITORS, records)
        if any(name in TOPIC_MONITORS for name in names):
            folder = config.stream_folder(spark, "feed")
            feed = MatchedFeed(
                folder, config.classifier(spark), stream_config.file_rows
            )
            record_stream = records.subscribe(stream_config.batch_rows)
            start_query(feed, english_word_sets(record_stream, config.text.stop_words))
            channels |= dict.fromkeys(TOPIC_MONITORS, feed.channel)
            if stream_config.until_drained:
                await_queries(queries)
        for name, monitor in monitors.items():
            source = channels[name].subscribe(stream_config.batch_rows)
            if name in _EXPIRING_MONITORS and config.monitors.max_lateness:
                source = source.withWatermark(
                    "created_at", config.monitors.max_lateness
                )
            start_query(monitor, source)
        await_queries(queries)


def open_monitor(spark: SparkSession, config: Config, name: str) -> StreamJob:
    """Return the named monitor. Its ``result()`` can be read whether or not it is running."""
    folder = config.stream_folder(spark, name)
    match name:
        case "receivers":
            return ReceiverCounts(folder)
        case "late":
            return LateRecords(folder)
        case "hashtags":
            return HourlyHashtags(folder)
        case "sessions":
            return AuthorSessions(folder)
        case "responses":
            return EarlyResponses(folder)
        case "history":
            classifier = config.classifier(spark)
            size = config.leaderboard.size
            return LeaderboardHistory(folder, classifier, config.text.stop_words, size)
        case "sliding":
            return SlidingTopicCounts(folder)
        case "distinct":
            return DistinctTopicCounts(folder, config.store(spark).totals.read())
        case "influencers":
            return LiveInfluencers(folder)
    raise ConfigError(f"unknown monitor {name}; there are {', '.join(MONITORS)}")
