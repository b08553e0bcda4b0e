"""Command-line interface. Arguments override settings loaded from a TOML file."""

import inspect
import logging
import tomllib
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from topicstream.config import Config, ConfigError
from topicstream.jobs.audits import (
    audit_archives,
    audit_dumps,
    read_audit_lines,
    quarantine_table,
)
from topicstream.jobs.feed import run_feed_job
from topicstream.jobs.indexing import (
    index_each_dump,
    read_posts,
    run_index_job,
    run_merge_job,
)
from topicstream.jobs.influencers import run_influencer_job
from topicstream.jobs.live import (
    run_all_jobs,
    run_deletions_job,
    run_label_job,
    run_leaderboard_job,
    run_page_job,
    run_records_job,
)
from topicstream.jobs.loading import load_messages, load_posts
from topicstream.jobs.monitors import MONITORS, open_monitor, run_monitors
from topicstream.jobs.release import run_release_job
from topicstream.jobs.retirement import retire_topics
from topicstream.jobs.serving import run_serve_job
from topicstream.plans.catalog import all_queries
from topicstream.session import create_spark_session
from topicstream.sources.dataset import Dataset
from topicstream.sources.lines import read_lines
from topicstream.sources.location import Location

_PATH_HELP = {
    "dumps": "files or folders of forum posts as JSON lines",
    "archives": "files or folders of messages as JSON lines",
    "store": "folder of the totals, index and snapshot tables",
    "channel": "folder or kafka://host:port/topic that carries raw messages",
    "records": "folder in which typed message records arrive as Parquet",
    "streams": "folder for the checkpoints and tables of the streams",
    "page": "file that gets the page's JSON",
    "author_page": "file that gets the JSON of the bars with their leading authors",
    "judged": "folder with the Parquet tables messages and message_judgements",
}
_MULTI_PATH_ARGS = ("dumps", "archives")

Command = Callable[[SparkSession, Config, Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process arguments."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        config = _build_config(arguments)
        arguments.command(create_spark_session(arguments.name), config, arguments)
    except ConfigError as error:
        parser.error(str(error))


def _index(spark: SparkSession, config: Config, arguments: Namespace) -> None:
    """Build per-topic word totals and the inverted index from forum dumps."""
    if not arguments.each_dump:
        run_index_job(spark, config)
        return
    config.paths.require("dumps")
    dumps = {path: path for path in config.paths.dumps}
    index_each_dump(spark, dumps, config.store(spark), config.text.stop_words)


def _merge(spark: SparkSession, config: Config, _: Namespace) -> None:
    """Incrementally merge new forum dumps, giving the same index as a full rebuild."""
    run_merge_job(spark, config)


def _release(spark: SparkSession, config: Config, _: Namespace) -> None:
    """Index forum dumps and promote the result only if it does not regress on judged messages."""
    run_release_job(spark, config).show()


def _retire(spark: SparkSession, config: Config, arguments: Namespace) -> None:
    """Remove topics from the store that have no total or no posts in the dumps."""
    config.paths.require("dumps", "store")
    posts = read_posts(spark, *config.paths.dumps)
    _write_or_show(retire_topics(config.store(spark), posts), arguments.output)


def _import(spark: SparkSession, config: Config, arguments: Namespace) -> None:
    """Import a dataset's stored_* tables into the store."""
    dataset = Dataset(spark, arguments.dataset)
    tables = ("stored_totals", "stored_index", "stored_snapshots")
    config.store(spark).import_tables(*map(dataset.table, tables))


def _audit(spark: SparkSession, config: Config, arguments: Namespace) -> None:
    """Count dump or archive lines by status and quarantine suspect lines."""
    config.paths.require(arguments.kind)
    quarantine = quarantine_table(Location(spark, arguments.quarantine))
    if arguments.kind == "dumps":
        counts = audit_dumps(
            read_audit_lines(spark, config.paths.dumps, "dump_name"), quarantine
        )
    else:
        lines = read_audit_lines(spark, config.paths.archives, "archive_name")
        counts = audit_archives(lines, quarantine)
    _write_or_show(counts, arguments.output)


def _load(spark: SparkSession, config: Config, arguments: Namespace) -> None:
    """Load dumps or archives into a typed Parquet table."""
    config.paths.require(arguments.kind)
    if arguments.kind == "dumps":
        load_posts(spark, {path: path for path in config.paths.dumps}, arguments.table)
    else:
        load_messages(read_lines(spark, config.paths.archives), arguments.table)


def _feed(spark: SparkSession, config: Config, _: Namespace) -> None:
    """Publish the English lines of message archives to the channel."""
    run_feed_job(spark, config)


def _label(spark: SparkSession, config: Config, arguments: Namespace) -> None:
    """Label the channel's messages by topic, then show or save all labels once it is drained."""
    _write_or_show(run_label_job(spark, config), arguments.output)


def _leaderboard(spark: SparkSession, config: Config, _: Namespace) -> None:
    """Count the channel's messages by topic and publish the top topics after every batch."""
    run_leaderboard_job(spark, config)


def _page(spark: SparkSession, config: Config, _: Namespace) -> None:
    """Ingest new archives and keep the page's bar chart and top authors up to date."""
    run_page_job(spark, config)


def _deletions(spark: SparkSession, config: Config, arguments: Namespace) -> None:
    """Label and count the channel's messages, retracting those with a deletion notice."""
    _write_or_show(run_deletions_job(spark, config), arguments.output)


def _records(spark: SparkSession, config: Config, _: Namespace) -> None:
    """Parse the channel's raw lines into typed records for the monitors."""
    run_records_job(spark, config)


def _influencers(spark: SparkSession, config: Config, arguments: Namespace) -> None:
    """Add message archives to the typed records and list each topic's top influencers."""
    _write_or_show(run_influencer_job(spark, config), arguments.output)


def _serve(spark: SparkSession, config: Config, _: Namespace) -> None:
    """Print the page's bar chart data as JSON."""
    print(run_serve_job(spark, config))


def _all(spark: SparkSession, config: Config, _: Namespace) -> None:
    """Index, feed, count until the channel is drained, and print the page's bar chart data."""
    run_all_jobs(spark, config)
    print(run_serve_job(spark, config))


def _monitor(spark: SparkSession, config: Config, arguments: Namespace) -> None:
    """Compute streaming statistics on typed message records."""
    run_monitors(spark, config, arguments.monitors)


def _report(spark: SparkSession, config: Config, arguments: Namespace) -> None:
    """Show or save a monitor's current results."""
    _write_or_show(
        open_monitor(spark, config, arguments.monitor).result(), arguments.output
    )


def _query(spark: SparkSession, _: Config, arguments: Namespace) -> None:
    """Run a predefined query on a dataset."""
    _write_or_show(
        all_queries()[arguments.query](spark, arguments.dataset), arguments.output
    )


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=60)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="topicstream", description="Topic trends in short messages."
    )
    subparsers = parser.add_subparsers(dest="name", required=True, metavar="command")

    def add_command(name: str, command: Command, *path_args: str) -> ArgumentParser:
        summary = inspect.getdoc(command)
        sub = subparsers.add_parser(name, help=summary, description=summary)
        sub.set_defaults(command=command)
        sub.add_argument("--config", help="TOML file of settings")
        sub.add_argument(
            "--set",
            action="append",
            type=_parse_setting,
            default=[],
            metavar="SECTION.NAME=VALUE",
        )
        for arg in path_args:
            nargs = "+" if arg in _MULTI_PATH_ARGS else None
            sub.add_argument(
                f"--{arg.replace('_', '-')}", nargs=nargs, help=_PATH_HELP[arg]
            )
        return sub

    index = add_command("index", _index, "dumps", "store")
    index.add_argument(
        "--each-dump", action="store_true", help="one resumable run per new dump"
    )
    add_command("merge", _merge, "dumps", "store")
    add_command("release", _release, "dumps", "store", "judged")
    retire = add_command("retire", _retire, "dumps", "store")
    add_command("import", _import, "store").add_argument(
        "dataset", help="folder of Parquet tables"
    )
    audit = add_command("audit", _audit, *_MULTI_PATH_ARGS)
    load = add_command("load", _load, *_MULTI_PATH_ARGS)
    for sub in (audit, load):
        sub.add_argument("kind", choices=_MULTI_PATH_ARGS)
    audit.add_argument("quarantine", help="folder of the table of suspect lines")
    load.add_argument("table", help="new folder for the table")
    add_command("feed", _feed, "archives", "channel")
    label = add_command("label", _label, "channel", "store", "streams")
    add_command("leaderboard", _leaderboard, "channel", "store", "streams", "page")
    add_command("page", _page, "archives", "channel", "store", "streams", "author_page")
    deletions = add_command("deletions", _deletions, "channel", "store", "streams")
    add_command("records", _records, "channel", "records", "streams")
    influencers = add_command(
        "influencers", _influencers, "archives", "records", "store"
    )
    add_command("serve", _serve, "store", "page")
    add_command("all", _all, "dumps", "archives", "store", "channel", "streams", "page")
    monitor = add_command("monitor", _monitor, "records", "store", "streams")
    monitor.add_argument("monitors", nargs="+", choices=MONITORS)
    report = add_command("report", _report, "store", "streams")
    report.add_argument("monitor", choices=MONITORS)
    query = add_command("query", _query)
    query.formatter_class, query.epilog = (
        RawDescriptionHelpFormatter,
        _format_query_list(),
    )
    query.add_argument(
        "query", choices=all_queries(), metavar="query", help="see below"
    )
    query.add_argument("dataset", help="folder of Parquet tables")
    for sub in (retire, audit, label, deletions, influencers, report, query):
        sub.add_argument(
            "--output", help="new folder for the rows as Parquet; else some are shown"
        )
    return parser


def _format_query_list() -> str:
    return "\n".join(
        f"{name}\n    {query.__doc__}" for name, query in all_queries().items()
    )


def _parse_setting(text: str) -> dict[str, dict[str, Any]]:
    """Parse a dotted TOML assignment into the same nested tables as a config file."""
    try:
        return tomllib.loads(text)
    except tomllib.TOMLDecodeError as error:
        raise ArgumentTypeError(
            f"{text} is not SECTION.NAME=VALUE in TOML: {error}"
        ) from error


def _build_config(arguments: Namespace) -> Config:
    config = Config.load(arguments.config) if arguments.config else Config()
    paths = {
        name: value for name in _PATH_HELP if (value := getattr(arguments, name, None))
    }
    for overrides in (*arguments.set, {"paths": paths}):
        config = config.overridden(overrides)
    return config
