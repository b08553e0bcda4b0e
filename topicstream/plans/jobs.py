"""The batch, feed, stream and serving jobs, run on a dataset's raw lines."""

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from topicstream.config import Config, Paths
from topicstream.functions.numbers import hash_bucket
from topicstream.jobs.audits import audit_archives, audit_dumps, quarantine_table
from topicstream.jobs.feed import run_feed_job
from topicstream.jobs.indexing import (
    IndexRun,
    index_each_dump,
    run_index_job,
    run_totals_job,
    with_outcome,
)
from topicstream.jobs.influencers import run_influencer_job
from topicstream.jobs.live import (
    run_all_jobs,
    run_deletions_job,
    run_label_job,
    run_leaderboard_job,
    run_page_job,
)
from topicstream.jobs.loading import load_messages, load_posts
from topicstream.jobs.release import run_release_job
from topicstream.jobs.retirement import retire_topics
from topicstream.jobs.serving import publish_page
from topicstream.model.classifier import RELATIVE_SIZE_RULE
from topicstream.model.index import unpack_index
from topicstream.model.leaderboard import snapshot_entries
from topicstream.plans import inputs
from topicstream.sources.dataset import Dataset
from topicstream.sources.dumps import post_texts
from topicstream.sources.lines import write_named_lines
from topicstream.sources.scratch import scratch_folder
from topicstream.sources.store import Store
from topicstream.streaming.base import RECORDS_PER_SECOND, TriggerSettings
from topicstream.streaming.replay import DEFAULT_BATCHES


def batch_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the forum dumps into an empty store and return the written entries."""
    store = run_index_job(spark, _config_with_dumps(Dataset(spark, data_dir)))
    return store.with_word_count(unpack_index(store.index_texts())).select(
        "word", "subreddit", "place", "frequency", "word_count"
    )


def batch_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dumps' per-topic word counts and return the outcome for each topic."""
    dataset = Dataset(spark, data_dir)
    config = _config_with_dumps(dataset)
    existing_totals = dataset.table("stored_totals")
    config.store(spark).import_tables(totals=existing_totals)
    updated_totals = run_totals_job(spark, config).totals.read()
    return with_outcome(updated_totals, existing_totals, "subreddit").drop("run")


def batch_index_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the dumps' entries into an existing index and return the outcome for each word."""
    dataset = Dataset(spark, data_dir)
    config = _config_with_dumps(dataset)
    existing_index = dataset.table("stored_index")
    config.store(spark).import_tables(dataset.table("stored_totals"), existing_index)
    updated_index = run_index_job(spark, config).index_texts()
    entries = unpack_index(with_outcome(updated_index, existing_index, "word"))
    return entries.select("word", "subreddit", "frequency", "outcome")


def batch_runs_per_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index each dump in turn into one store, resuming a run interrupted between its two writes."""
    dataset = Dataset(spark, data_dir)
    dumps = inputs.export_dump_files(dataset)
    folder = scratch_folder(spark, "store")
    if dumps:
        first = min(dumps)
        IndexRun.of_dump(spark, first, dumps[first], dataset.stop_words).write_totals(
            Store(folder)
        )
    store = Store(folder)
    index_each_dump(spark, dumps, store, dataset.stop_words)
    return store.with_word_count(unpack_index(store.index_texts())).select(
        "word", "subreddit", col("run").alias("dump_name"), "frequency", "word_count"
    )


def index_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate a candidate index on hand-labelled messages and promote it unless it regresses."""
    dataset = Dataset(spark, data_dir)
    config = _config_with_stored_model(dataset, _config_with_dumps(dataset))
    return run_release_job(
        spark, config.overridden({"paths": {"judged": str(data_dir)}})
    )


def topic_retirement_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove closed and orphaned topics from the store and return the affected words."""
    dataset = Dataset(spark, data_dir)
    store = _config_with_stored_model(
        dataset, inputs.create_scratch_config(dataset)
    ).store(spark)
    posts = dataset.table("posts").select("subreddit", "body")
    return retire_topics(
        store, posts.unionByName(post_texts(dataset.texts("post_lines")))
    )


def feed_english_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the English lines from compressed message archives and return the payloads."""
    dataset = Dataset(spark, data_dir)
    channel = run_feed_job(
        spark, _config_with_archives(dataset, inputs.create_scratch_config(dataset))
    )
    return channel.read().toDF("payload")


def stream_classify_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw message lines and classify the English ones using the stored index."""
    labels = run_label_job(spark, _config_with_queued_lines(Dataset(spark, data_dir)))
    return labels.select("line_id", "user_name", "label", "matched")


def stream_leaderboard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw message lines, count them by topic and return the latest published top ten."""
    dataset = Dataset(spark, data_dir)
    config = _config_with_queued_lines(dataset)
    config.store(spark).import_tables(snapshots=dataset.table("stored_snapshots"))
    return config.leaderboard.entries(
        run_leaderboard_job(spark, config).snapshots.read()
    )


def stream_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live service on the archives and return the chart bars, each with its top author."""
    dataset = Dataset(spark, data_dir)
    config = _config_with_stored_model(
        dataset, _config_with_archives(dataset, inputs.create_scratch_config(dataset))
    )
    config.store(spark).import_tables(snapshots=dataset.table("stored_snapshots"))
    paths = {"author_page": (scratch_folder(spark, "page") / "bars.json").path}
    return run_page_job(
        spark, config.overridden({"paths": paths, "scoring": {"preload": False}})
    )


def stream_deletions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed messages by topic, excluding deleted messages and their reshares."""
    return run_deletions_job(spark, _config_with_queued_lines(Dataset(spark, data_dir)))


def serve_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the page from the stored snapshot and return its bars, which omit the top entry."""
    snapshots = Dataset(spark, data_dir).table("stored_snapshots")
    config = Config(Paths(page=(scratch_folder(spark, "page") / "bars.json").path))
    publish_page(snapshots, config)
    return config.leaderboard.bars(snapshots)


def published_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack every stored snapshot into ranked rows so that leaderboards can be compared."""
    return snapshot_entries(Dataset(spark, data_dir).table("stored_snapshots"))


def archives_to_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all jobs on raw dumps and archives with a new store and return the chart bars."""
    dataset = Dataset(spark, data_dir)
    config = _config_with_archives(dataset, _config_with_dumps(dataset))
    store = run_all_jobs(spark, replace(config, labels=RELATIVE_SIZE_RULE))
    return config.leaderboard.bars(store.snapshots.read())


def archives_to_influencers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw message archives into typed records and return the top ten accounts per topic."""
    dataset = Dataset(spark, data_dir)
    config = _config_with_stored_model(
        dataset, _config_with_archives(dataset, inputs.create_scratch_config(dataset))
    )
    return run_influencer_job(spark, config)


def scan_post_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load dumps with different schemas and compression codecs into one typed posts table."""
    lines = Dataset(spark, data_dir).texts("post_lines")
    folder = scratch_folder(spark, "dumps")
    codecs = ("none", "gzip", "bzip2")
    dumps: dict[str, str] = {}
    for bucket, codec in enumerate(codecs):
        bucket_lines = lines.filter(
            hash_bucket(len(codecs), "dump_name") == lit(bucket)
        )
        dumps |= write_named_lines(bucket_lines, "dump_name", folder / codec, codec)
    return load_posts(spark, dumps, (folder / "posts").path)


def parse_message_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw, nested JSON message lines into one typed table."""
    lines = Dataset(spark, data_dir).texts("message_lines").drop("archive_name")
    return load_messages(lines, scratch_folder(spark, "messages").path)


def post_dump_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines the batch job accepts and rejects, by dump and rejection reason."""
    quarantine = quarantine_table(scratch_folder(spark, "quarantine"))
    return audit_dumps(Dataset(spark, data_dir).texts("post_lines"), quarantine)


def audit_message_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines the feed accepts and rejects, by archive and rejection reason."""
    quarantine = quarantine_table(scratch_folder(spark, "quarantine"))
    return audit_archives(Dataset(spark, data_dir).texts("message_lines"), quarantine)


def _config_with_dumps(dataset: Dataset) -> Config:
    dump_paths = list(inputs.export_dump_files(dataset).values())
    return inputs.create_scratch_config(dataset).overridden(
        {"paths": {"dumps": dump_paths}}
    )


def _config_with_archives(dataset: Dataset, config: Config) -> Config:
    config = replace(config, stream=_backlog_trigger_settings(dataset))
    return config.overridden(
        {"paths": {"archives": inputs.export_archive_files(dataset)}}
    )


def _config_with_stored_model(dataset: Dataset, config: Config) -> Config:
    config.store(dataset.spark).import_tables(
        dataset.table("stored_totals"), dataset.texts("stored_index")
    )
    return config


def _config_with_queued_lines(dataset: Dataset) -> Config:
    """Build a config with a copy of the stored model and all message lines queued in a channel."""
    channel_path = (scratch_folder(dataset.spark, "channel") / "lines.parquet").path
    config = replace(
        inputs.create_scratch_config(dataset), stream=_backlog_trigger_settings(dataset)
    )
    config = config.overridden({"paths": {"channel": channel_path}})
    config.channel(dataset.spark).publish(
        dataset.texts("message_lines").select("line_id", "raw_line")
    )
    return _config_with_stored_model(dataset, config)


def _backlog_trigger_settings(dataset: Dataset) -> TriggerSettings:
    """Size the trigger to drain the backlog in a few default-rate batches of one file per core."""
    num_cores = dataset.spark.sparkContext.defaultParallelism
    # Add headroom so that tasks with above-average row counts do not write an extra file.
    file_rows = math.ceil(
        1.2 * (dataset.table("message_lines").count() + 1) / DEFAULT_BATCHES / num_cores
    )
    interval = (file_rows * num_cores + 0.5) / RECORDS_PER_SECOND
    return TriggerSettings(
        interval_seconds=interval, until_drained=True, rows_per_file=file_rows
    )
