"""Job that parses archives into typed records and ranks each topic's most influential accounts."""

from pyspark.sql import DataFrame, SparkSession

from topicstream.analytics.network import rank_influencers
from topicstream.config import Config
from topicstream.jobs.feed import publish_archives
from topicstream.model.classifier import english_word_sets, filter_matched
from topicstream.sources.archives import typed_records
from topicstream.sources.scratch import temporary_tables
from topicstream.sources.tables import Table

_INFLUENCER_SCHEMA = (
    "subreddit string, place int, user_id bigint, influence double, max_followers bigint, "
    "reshare_count bigint, reply_count bigint"
)


def run_influencer_job(spark: SparkSession, config: Config) -> DataFrame:
    """Ingest new archives into ``paths.records`` and rebuild stored rankings from all records."""
    config.paths.require("archives", "records", "store")
    channel = config.records(spark)
    publish_archives(spark, config.paths.archives, typed_records, channel)
    records = channel.read()
    word_sets = english_word_sets(records, config.text.stop_words)
    rankings = Table(config.store(spark).folder / "influencers", _INFLUENCER_SCHEMA)
    with temporary_tables():
        messages = word_sets.select("message_id", "user_id", "parent_user_id", "words")
        matched = filter_matched(config.classifier(spark).label(messages))
        rankings.replace(rank_influencers(matched, records))
    return rankings.read()
