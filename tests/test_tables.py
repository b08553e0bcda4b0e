"""Tests for atomic, idempotent table writes and scratch tables in the shared folder."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import raise_error

from tests.support.compare import collect_tuples
from tests.support.frames import create_df
from topicstream.session import changed_settings
from topicstream.sources import tables
from topicstream.sources.scratch import (
    materialize,
    materialize_with_metrics,
    temporary_tables,
)
from topicstream.sources.tables import (
    KeyedTable,
    LatestRecordTable,
    WriteMarker,
    SumTable,
    Table,
)

SCHEMA = "name string, amount bigint"


@pytest.fixture
def rows(spark):
    return lambda **amounts: create_df(spark, SCHEMA, amounts.items())


def content(table: Table) -> dict:
    return dict(collect_tuples(table.read()))


def test_new_table_is_empty(folder):
    assert content(Table(folder, SCHEMA)) == {}


def test_upsert_updates_inserts_and_preserves_other_rows(folder, rows):
    table = KeyedTable(folder, SCHEMA, "name", "amount")
    table.replace(rows(a=1, b=2))
    snapshot = table.read()
    for _ in range(2):
        table.upsert(rows(b=0, B=3))
        assert collect_tuples(table.read()) == [("B", 3), ("a", 1), ("b", 0)]
    assert dict(collect_tuples(snapshot)) == {"a": 1, "b": 2}


def test_upsert_writes_incrementally_and_treats_null_as_delete(
    spark, folder, rows, monkeypatch
):
    table = KeyedTable(folder, SCHEMA, "name", "amount")
    table.replace(rows(a=1, b=2, c=3, d=4))
    table.upsert(rows(a=None, b=5))
    assert spark.read.parquet(f"{folder.path}/parts/*").count() == 6
    assert content(table) == {"b": 5, "c": 3, "d": 4}
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 3)
    table.upsert(rows(b=None))
    table.upsert(rows(a=6))
    assert content(table) == {"a": 6, "c": 3, "d": 4}


def test_gate_file_commits_writes_to_two_tables_atomically(folder, rows):
    keyed_tables = [
        KeyedTable(folder / name, SCHEMA, "name", "amount") for name in "xy"
    ]
    for table in keyed_tables:
        table.replace(rows(a=1))
        table.upsert(rows(b=9), WriteMarker("rejected", gate="never"))
        table.upsert(rows(a=2), WriteMarker("accepted", gate="open"))
    assert list(map(content, keyed_tables)) == [{"a": 1}] * 2
    assert collect_tuples(keyed_tables[0].read(keyed_tables[0].newest_version())) == [
        ("a", 2)
    ]
    (folder / "open").create_text("")
    assert list(map(content, keyed_tables)) == [{"a": 2}] * 2


def test_failed_write_leaves_table_readable(folder, rows):
    table = KeyedTable(folder, SCHEMA, "name", "amount")
    table.replace(rows(a=1))
    failing_df = rows(a=2).withColumn("amount", raise_error("name").cast("bigint"))
    with pytest.raises(PySparkException):
        table.upsert(failing_df, WriteMarker("job"))
    assert content(table) == {"a": 1}
    assert not table.has(WriteMarker("job"))


def test_write_with_marker_is_idempotent_across_restarts(folder, rows):
    for marker in (
        WriteMarker("stream", 0),
        WriteMarker("stream", 1),
        WriteMarker("stream", 1),
        WriteMarker("other", 0),
    ):
        SumTable(folder, SCHEMA, ["name"]).append(rows(a=1), marker)
    assert content(SumTable(folder, SCHEMA, ["name"])) == {"a": 3}


@pytest.mark.parametrize(
    ("kind", "expected"),
    [(SumTable, {"all": 21, "even": 12}), (LatestRecordTable, {"all": 6, "even": 6})],
)
def test_compaction_preserves_values_and_limits_file_count(
    folder, rows, monkeypatch, kind, expected
):
    monkeypatch.setattr(tables, "PARTS_PER_MERGE", 2)
    monkeypatch.setattr(tables, "COMMITS_KEPT", 1)
    table = kind(folder, SCHEMA, ["name"])
    for step in range(7):
        table.append(rows(all=step) if step % 2 else rows(all=step, even=step))
    assert content(table) == expected
    assert len((folder / "parts").children()) == 3


def test_cleanup_preserves_files_from_previous_runs(folder, rows, monkeypatch):
    monkeypatch.setattr(tables, "COMMITS_KEPT", 1)
    Table(folder, SCHEMA).replace(rows(a=1))
    reopened_table = Table(folder, SCHEMA)
    for amount in (2, 3, 4):
        reopened_table.replace(rows(a=amount))
    assert collect_tuples(reopened_table.read(version=1)) == [("a", 1)]


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_exit(
    spark, tmp_path, rows
):
    allow_core_overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    checkpoint_conf = {"spark.checkpoint.dir": str(tmp_path)}
    with changed_settings(spark, allow_core_overrides), changed_settings(
        spark, checkpoint_conf
    ):
        retained_df = materialize(rows(a=1))
        with temporary_tables():
            temp_df, metrics = materialize_with_metrics(
                rows(a=1, b=2), total=F.sum("amount")
            )
            files = [Path(name.removeprefix("file:")) for name in temp_df.inputFiles()]
    assert metrics == {"total": 3}
    assert files and all(
        file.is_relative_to(tmp_path) and not file.exists() for file in files
    )
    assert collect_tuples(retained_df) == [("a", 1)]
