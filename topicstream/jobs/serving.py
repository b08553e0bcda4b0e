"""Serving job that converts the published snapshot to the JSON rendered by the page."""

from pyspark.sql import DataFrame, SparkSession

from topicstream.config import Config
from topicstream.sources.location import Location


def run_serve_job(spark: SparkSession, config: Config) -> str:
    """Publish and return the store's leaderboard as topic-to-count JSON, highest count first."""
    return publish_page(config.store(spark).snapshots.read(), config)


def publish_page(snapshots: DataFrame, config: Config) -> str:
    """Return the page's JSON and, if ``paths.page`` is set, write it there for static hosting."""
    content = config.leaderboard.page_json(snapshots)
    if config.paths.page:
        Location(snapshots.sparkSession, config.paths.page).replace_text(content)
    return content
