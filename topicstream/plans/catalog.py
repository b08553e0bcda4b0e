"""Look up queries and their reference SQL by name."""

import inspect
import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import DataFrame, SparkSession

from topicstream.plans import (
    audience,
    estimates,
    indexes,
    jobs,
    labels,
    models,
    network,
    streams,
    trends,
    vocabulary,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    jobs,
    indexes,
    labels,
    vocabulary,
    trends,
    audience,
    network,
    streams,
    estimates,
    models,
)
_RELATION_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by function name."""
    return {
        name: value
        for module in _MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def has_sql(name: str) -> bool:
    """Return whether ``sql/`` has a statement for the query or shared CTE ``name``."""
    return _sql_file(name).is_file()


def get_expected_sql(name: str) -> str:
    """Return DuckDB SQL that computes the expected rows of query ``name`` from the dataset's tables."""
    return inline_sql_dependencies(f"SELECT * FROM {name}")


def inline_sql_dependencies(statement: str) -> str:
    """Make ``statement`` self-contained by inlining the ``sql/`` files it references as CTEs."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in _RELATION_PATTERN.findall(sql):
            if name not in ctes and has_sql(name):
                body = _sql_file(name).read_text(encoding="utf-8")
                collect_ctes(body)
                ctes[name] = f"{name} AS MATERIALIZED (\n{body})"

    collect_ctes(statement)
    definitions = ",\n".join(ctes.values())
    return f"WITH {definitions}\nSELECT * FROM (\n{statement}\n)" if ctes else statement


def _sql_file(name: str) -> Traversable:
    return resources.files(__package__) / "sql" / f"{name}.sql"
