"""Feed job that publishes message archives to the channel consumed by the streaming jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from topicstream.config import Config
from topicstream.sources.archives import english_lines
from topicstream.sources.channels import Channel, KafkaChannel
from topicstream.sources.lines import list_files, read_lines


def run_feed_job(spark: SparkSession, config: Config) -> Channel:
    """Publish each English message line in the configured archives once, unmodified."""
    config.paths.require("archives", "channel")
    channel = config.channel(spark)
    if isinstance(channel, KafkaChannel):
        config.paths.require("streams")
    publish_archives(spark, config.paths.archives, english_lines, channel)
    return channel


def publish_archives(
    spark: SparkSession,
    archives: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
    channel: Channel,
) -> None:
    """Transform and publish the lines of files not yet published to ``channel``."""
    new_files = sorted(set(list_files(spark, archives)) - channel.origins())
    if new_files:
        channel.publish(transform(read_lines(spark, new_files)), origins=new_files)
