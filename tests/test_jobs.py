"""End-to-end tests that run jobs on files through the CLI. All text is synthetic."""

import bz2
import gzip
import json
import shutil
from pathlib import Path

import pytest

from tests.support.awkward import write_dataset
from tests.support.compare import (
    assert_same_rows,
    collect_dicts,
    select,
    collect_tuples,
)
from tests.support.frames import timestamp_at
from topicstream.cli import main
from topicstream.config import Config, ConfigError, Paths
from topicstream.jobs.audits import quarantine_table
from topicstream.jobs.indexing import index_each_dump, merge_dump
from topicstream.jobs.monitors import MONITORS
from topicstream.jobs.release import decision_table
from topicstream.model.counts import SavedCounts
from topicstream.sources.store import Store

DRAIN_ARGS = ["--set", "stream.until_drained=true"]


def write_dump(path: Path, **bodies: str) -> str:
    lines = [
        json.dumps({"subreddit": topic, "body": body}) for topic, body in bodies.items()
    ]
    path.write_bytes(gzip.compress("\n".join([*lines, "{cut"]).encode()))
    return str(path)


def write_archive(path: Path, *texts: str) -> str:
    lines = [
        json.dumps({"text": text, "lang": "en", "user": {"name": "Ann"}})
        for text in texts
    ]
    path.write_bytes(
        bz2.compress("\n".join([*lines, '{"text": "purr", "lang": "fr"}']).encode())
    )
    return str(path)


def entries(store: Store) -> dict[str, dict]:
    return {
        word: json.loads(counts)
        for word, counts, _ in collect_tuples(store.index.read())
    }


@pytest.fixture
def dumps(tmp_path) -> dict[str, str]:
    return {
        "1": write_dump(
            tmp_path / "1.gz", cats="purr nap", dogs="bark nap", ants="dig"
        ),
        "2": write_dump(tmp_path / "2.gz", cats="nap nap nap mew", ants="the"),
    }


def test_all_stages_run_from_single_config(spark, tmp_path, dumps, capsys):
    archive = write_archive(
        tmp_path / "a.bz2", "Purr!", "bark", "the bark", "bark", "mew", "moo"
    )
    config_path = tmp_path / "jobs.toml"
    config_path.write_text(f"""
        [paths]
        dumps = {json.dumps(list(dumps.values()))}
        archives = ["overridden"]
        store = "{tmp_path}/store"
        channel = "{tmp_path}/channel"
        streams = "{tmp_path}/streams"

        [labels]
        min_words = 1
    """)
    common_args = ["--config", str(config_path)]
    main(
        [
            "all",
            *common_args,
            "--archives",
            archive,
            "--page",
            str(tmp_path / "bars.json"),
        ]
    )
    assert capsys.readouterr().out.strip() == '{"cats":2,"ants":0}'
    assert (tmp_path / "bars.json").read_text() == '{"cats":2,"ants":0}'

    archive_args = [
        "--archives",
        archive,
        write_archive(tmp_path / "b.bz2", "purr", "purr"),
    ]
    for _ in range(2):
        main(["feed", *common_args, *archive_args])
    with open(tmp_path / "bars.json") as existing_reader:
        main(
            [
                "leaderboard",
                *common_args,
                *DRAIN_ARGS,
                "--page",
                str(tmp_path / "bars.json"),
            ]
        )
        assert existing_reader.read() == '{"cats":2,"ants":0}'
    assert (tmp_path / "bars.json").read_text() == '{"dogs":3,"ants":0}'
    main(["serve", *common_args, "--set", "leaderboard.hidden_leaders=0"])
    assert capsys.readouterr().out.strip() == '{"cats":4,"dogs":3,"ants":0}'

    main(["label", *common_args, *DRAIN_ARGS, "--output", str(tmp_path / "labels")])
    counts_df = (
        spark.read.parquet(str(tmp_path / "labels"))
        .groupBy("label", "user_name")
        .count()
    )
    assert collect_tuples(counts_df) == [
        ("No matched", "Ann", 1),
        ("cats", "Ann", 4),
        ("dogs", "Ann", 3),
    ]


def test_raw_messages_propagate_to_monitors_influencers_and_author_page(
    spark, tmp_path, dumps
):
    def make_line(message_id, user_id, followers, text, **fields):
        user = {"id": user_id, "followers_count": followers}
        return json.dumps(
            {"id": message_id, "text": text, "lang": "en", "user": user, **fields}
        )

    lines = [
        make_line(1, 10, 5, "purr"),
        *[
            make_line(
                2, 20, 4, "RT purr", retweeted_status={"id": 1, "user": {"id": 10}}
            )
        ]
        * 2,
        make_line(
            3,
            30,
            None,
            "oui",
            lang="fr",
            in_reply_to_status_id=1,
            in_reply_to_user_id=10,
        ),
        make_line(4, 10, 70, "bark"),
        '{"delete": {"status": {"id": 9}}}',
    ]
    (tmp_path / "archive.json").write_text("\n".join(lines))
    paths = {
        name: f"{tmp_path}/{name}"
        for name in ("store", "channel", "records", "streams")
    }
    paths |= {"dumps": [dumps["1"]], "archives": [f"{tmp_path}/archive.json"]}
    settings = [f"paths.{name} = {json.dumps(path)}" for name, path in paths.items()]
    (tmp_path / "jobs.toml").write_text("\n".join([*settings, "labels.min_words = 0"]))

    def run_cli(*args):
        main([*args, "--config", str(tmp_path / "jobs.toml"), *DRAIN_ARGS])

    for command in (["index"], ["feed"], ["records"], ["monitor", "influencers"]):
        run_cli(*command)
    run_cli("report", "influencers", "--output", f"{tmp_path}/live")
    expected_report = [
        ("cats", 1, 20, 2, 8),
        ("cats", 2, 10, 1, 5),
        ("dogs", 1, 10, 1, 70),
    ]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/live")) == expected_report

    run_cli("page", "--author-page", f"{tmp_path}/bars.json")
    bars = [
        tuple(bar.values()) for bar in json.loads((tmp_path / "bars.json").read_text())
    ]
    assert bars == [(2, "dogs", 1, 10, 70), (3, "ants", 0, None, None)]

    run_cli(
        "influencers",
        "--records",
        f"{tmp_path}/all records",
        "--output",
        f"{tmp_path}/ranked",
    )
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/ranked")) == [
        ("cats", 1, 10, pytest.approx(1.85 / 2.85, abs=1e-4), 70, 1, 1),
        ("cats", 2, 20, pytest.approx(1 / 2.85, abs=1e-4), 4, 0, 0),
    ]


@pytest.mark.parametrize(
    ("text", "verdict", "released"), [("mew", "cats", 1), ("dig", "ants", 0)]
)
def test_candidate_is_released_only_if_accuracy_does_not_regress(
    spark, folder, tmp_path, dumps, text, verdict, released
):
    record = (
        1,
        0,
        timestamp_at(0),
        7,
        None,
        None,
        None,
        "en",
        text,
        None,
        "original",
        None,
        None,
    )
    write_dataset(tmp_path, messages=[record], message_judgements=[(1, 7, verdict)])
    store = Store(folder / "store")
    common_args = ["--store", store.folder.path, "--set", "labels.min_words=0"]
    main(["index", "--dumps", dumps["1"], *common_args])
    main(["release", "--dumps", dumps["2"], "--judged", str(tmp_path), *common_args])
    assert ("mew" in entries(store)) == released
    assert dict(collect_tuples(store.totals.read().drop("run")))["ants"] == 1 - released
    decision_df = (
        decision_table(store).read().select("store_version", "right_count", "chosen")
    )
    assert collect_tuples(decision_df) == [
        ("candidate", *[released] * 2),
        ("current", *[1 - released] * 2),
    ]


def test_retiring_topics_is_idempotent_and_updates_only_affected_words(
    folder, tmp_path, dumps
):
    store = Store(folder / "store")
    main(["index", "--dumps", dumps["1"], "--store", store.folder.path])
    for _ in range(2):
        main(["retire", "--dumps", dumps["2"], "--store", store.folder.path])
    assert entries(store) == {
        "purr": {"cats": 0.5},
        "nap": {"cats": 0.5},
        "dig": {"ants": 1.0},
    }
    assert collect_tuples(store.totals.read().drop("run")) == [("ants", 1), ("cats", 2)]
    assert store.index.read().filter("run = 'all dumps'").count() == 2
    assert (store.totals.version(), store.index.version()) == (2, 2)


def test_later_run_upserts_whole_entries_and_totals(folder, dumps):
    store = Store(folder / "store")
    for path in (dumps["1"], dumps["2"], dumps["2"]):
        main(["index", "--dumps", path, "--store", (folder / "store").path])
    assert collect_tuples(store.totals.read().drop("run")) == [
        ("ants", 0),
        ("cats", 4),
        ("dogs", 2),
    ]
    assert entries(store) == {
        "purr": {"cats": 0.5},
        "bark": {"dogs": 0.5},
        "dig": {"ants": 1.0},
        "nap": {"cats": 0.75},
        "mew": {"cats": 0.25},
    }


def test_indexing_resumes_after_failure_between_table_writes(
    spark, folder, dumps, monkeypatch
):
    baseline_store = Store(folder / "unbroken")
    failed_store = Store(folder / "stopped")
    index_each_dump(spark, dumps, baseline_store, ())
    monkeypatch.setattr(failed_store.index, "upsert", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        index_each_dump(spark, dumps, failed_store, ())
    resumed_store = Store(folder / "stopped")
    for _ in range(2):
        index_each_dump(spark, dumps, resumed_store, ())
    assert entries(resumed_store) == entries(baseline_store)
    assert collect_tuples(resumed_store.totals.read()) == collect_tuples(
        baseline_store.totals.read()
    )
    assert (resumed_store.totals.version(), resumed_store.index.version()) == (2, 2)


def test_merge_dump_accumulates_counts_and_is_idempotent(spark, folder, dumps):
    counts = SavedCounts(folder / "counts")
    was_merged = [
        merge_dump(spark, name, dumps[name], counts, ["the"]) for name in "212"
    ]
    assert was_merged == [True, True, False]
    frequencies_df = counts.read().frequencies().filter("word = 'nap'")
    assert collect_tuples(frequencies_df) == [
        ("nap", "cats", 4, 4 / 6),
        ("nap", "dogs", 1, 0.5),
    ]


def test_incremental_merge_matches_full_build(folder, dumps):
    for name in "121":
        main(["merge", "--dumps", dumps[name], "--store", (folder / "merged").path])
    main(["index", "--dumps", *dumps.values(), "--store", (folder / "built").path])
    merged_store = Store(folder / "merged")
    full_store = Store(folder / "built")
    assert collect_tuples(merged_store.index.read()) == collect_tuples(
        full_store.index.read()
    )
    assert collect_tuples(merged_store.totals.read()) == collect_tuples(
        full_store.totals.read()
    )


@pytest.mark.parametrize(
    ("kind", "dropped", "suspects"),
    [("dumps", "malformed", [("{cut",)]), ("archives", "other_lang", [])],
)
def test_files_are_audited_and_loaded(spark, tmp_path, folder, kind, dropped, suspects):
    files = {
        "dumps": write_dump(tmp_path / "d.gz", cats="purr"),
        "archives": write_archive(tmp_path / "a.bz2", "purr"),
    }
    source_args = [f"--{kind}", files[kind]]
    counts_path = f"{tmp_path}/counts"
    table_path = f"{tmp_path}/table"
    main(
        [
            "audit",
            kind,
            (folder / "suspects").path,
            "--output",
            counts_path,
            *source_args,
        ]
    )
    counts_df = spark.read.parquet(counts_path).select("status", "line_count")
    assert collect_tuples(counts_df) == [("accepted", 1), (dropped, 1)]
    assert (
        collect_tuples(quarantine_table(folder / "suspects").read().select("raw_line"))
        == suspects
    )
    main(["load", kind, table_path, *source_args])
    assert spark.read.parquet(table_path).count() == 2 - len(suspects)


def test_monitors_run_concurrently_on_imported_store(spark, tmp_path, awkward_dir):
    (tmp_path / "records").mkdir()
    shutil.copy(f"{awkward_dir}/messages.parquet", tmp_path / "records")
    store_args = ["--store", str(tmp_path / "store")]
    stream_args = ["--streams", str(tmp_path / "streams")]
    main(["import", awkward_dir, *store_args])
    stop_words = [
        row["word"] for row in select(awkward_dir, "SELECT word FROM stop_words")
    ]
    config_args = [*DRAIN_ARGS, "--set", f"text.stop_words={json.dumps(stop_words)}"]
    record_args = ["--records", str(tmp_path / "records")]
    main(["monitor", *MONITORS, *record_args, *store_args, *stream_args, *config_args])
    reference_queries = {
        "distinct": "stream_distinct_topic_counts",
        "history": "stream_snapshot_history",
    }
    for name, query in reference_queries.items():
        main(
            [
                "report",
                name,
                *store_args,
                *stream_args,
                "--output",
                str(tmp_path / name),
            ]
        )
        actual = collect_dicts(spark.read.parquet(str(tmp_path / name)))
        assert_same_rows(actual, select(awkward_dir, f"SELECT * FROM {query}"))


def test_query_command_prints_rows(spark, awkward_dir, capsys):
    main(["query", "serve_leaderboard", awkward_dir])
    assert "dögs" in capsys.readouterr().out


def test_query_help_includes_descriptions(capsys):
    with pytest.raises(SystemExit):
        main(["query", "--help"])
    assert "topic_keywords\n    Each topic's twenty" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["feed"], "paths.archives, paths.channel"),
        (["serve", "--set", "labels.candidates=0"], "at least 1"),
        (["serve", "--set", "labels.colour=1"], "colour"),
        (["serve", "--set", "colour.labels=1"], "unknown section"),
        (["serve", "--set", "labels"], "SECTION.NAME=VALUE"),
    ],
)
def test_invalid_config_exits_with_descriptive_error(
    spark, arguments, complaint, capsys
):
    with pytest.raises(SystemExit):
        main(arguments)
    assert complaint in capsys.readouterr().err


def test_config_rejects_string_for_path_list():
    with pytest.raises(ConfigError):
        Config().overridden({"paths": {"dumps": "one"}})


def test_example_config_matches_defaults():
    example = Config.load(Path(__file__).parents[1] / "topicstream.example.toml")
    assert example.overridden({"paths": vars(Paths())}) == Config()
