"""Helpers to run DuckDB SQL over a dataset directory and compare results, ignoring row order."""

import math
from datetime import UTC, datetime

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from topicstream.plans.catalog import inline_sql_dependencies
from topicstream.sources.dataset import SCHEMAS


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a self-contained SQL statement over the tables in ``data_dir`` and return its rows."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    relation = connection.sql(statement)
    return [
        dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
    ]


def select(data_dir: str, statement: str) -> list[dict]:
    """Inline any library SQL files that ``statement`` references, run it and return its rows."""
    return run_sql(data_dir, inline_sql_dependencies(statement))


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows of ``df`` as dicts with timezone-aware timestamps."""
    table: pa.Table = df.toArrow()
    return table.to_pylist()


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect the rows of ``df`` as a sorted list of tuples."""
    return sorted((tuple(row.values()) for row in collect_dicts(df)), key=_sort_key)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order.

    Floats are compared with a relative tolerance of 1e-9.
    """
    assert len(actual) == len(expected)
    if not actual:
        return
    assert list(actual[0]) == list(expected[0])
    sorted_tables = (
        sorted(map(dict.values, rows), key=_floats_last_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(*sorted_tables, strict=True):
        assert all(map(_values_match, got, wanted)), f"{list(got)} != {list(wanted)}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-15)
    return type(got) is type(wanted) and got == wanted


def _floats_last_sort_key(values) -> list:
    return _sort_key(sorted(values, key=lambda value: isinstance(value, float)))


def _sort_key(values) -> list:
    def to_comparable(value: object) -> tuple:
        if isinstance(value, list):
            return "list", _sort_key(value)
        if isinstance(value, datetime):
            return "datetime", value.astimezone(UTC)
        return type(value).__name__, value

    return [to_comparable(value) for value in values]
