"""Versioned Parquet tables with atomic, idempotent writes.

A write saves its rows to a new directory under ``parts/``, then adds a small numbered manifest
under ``commits/`` listing the table's current parts. Readers use the latest commit, so a failed
write leaves the previous version readable. Each commit also records every writer's progress, which
makes replaying a micro-batch or dump a no-op. Concurrent writers are not supported.
"""

import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, zeroifnull
from pyspark.sql.types import StructType

from topicstream.sources.location import Location

# Number of parts in one generation that triggers compaction into one part of the next generation.
PARTS_PER_MERGE = 16
# Parts of this generation are never compacted, which bounds the latency that compaction can add.
FINAL_GENERATION = 3
# Superseded commits stay readable until this many newer ones exist.
COMMITS_KEPT = 20

_log = logging.getLogger(__name__)


class WriteMarker(NamedTuple):
    """Idempotency key for a write: a writer ID and that writer's increasing sequence number.

    If ``gate`` is set, the write becomes visible only once that file exists, relative to the
    table's parent directory. One file can therefore publish writes to several tables atomically.
    """

    writer: str
    position: int = 0
    gate: str | None = None


@dataclass(frozen=True)
class _Commit:
    version: int = 0
    parts: dict[str, int] = field(default_factory=dict)
    marks: dict[str, int] = field(default_factory=dict)
    gate: str | None = None

    def has(self, marker: WriteMarker | None) -> bool:
        return (
            marker is not None and self.marks.get(marker.writer, -1) >= marker.position
        )


class Table:
    """A table with a declared schema. It is empty until first written.

    Each file is sorted by ``sorted_by`` so that filters on that column can skip most Parquet pages.
    """

    def __init__(
        self, folder: Location, schema: str, sorted_by: str | None = None
    ) -> None:
        self._folder = folder
        self._ddl = schema
        self._sorted_by = sorted_by
        self._own_commits: list[_Commit] = []
        self._own_parts: set[str] = set()

    def version(self) -> int:
        """Return the latest version visible to readers."""
        return self._commit().version

    def newest_version(self) -> int:
        """Return the latest version, including staged writes that are not yet visible."""
        commits = (self._folder / "commits").children()
        return int(commits[-1].name) if commits else 0

    def has(self, marker: WriteMarker) -> bool:
        """Return whether the write identified by ``marker`` has been committed."""
        return self._commit().has(marker)

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or a recent ``version``, isolated from later writes."""
        return self._scan(list(self._commit(version).parts))

    def replace(self, df: DataFrame, marker: WriteMarker | None = None) -> None:
        """Overwrite the table with ``df``."""
        base = self._commit()
        if not base.has(marker):
            self._publish(base, {self._write(df): 0}, marker)

    def append(self, df: DataFrame, marker: WriteMarker | None = None) -> None:
        """Append ``df``. The cost scales with the number of new rows, not the table size."""
        base = self._commit()
        if base.has(marker):
            return
        parts = {**base.parts, self._write(df): 0}
        for generation in range(FINAL_GENERATION):
            parts_to_compact = [name for name in parts if parts[name] == generation]
            if len(parts_to_compact) >= PARTS_PER_MERGE:
                parts = {
                    name: parts[name] for name in parts if name not in parts_to_compact
                }
                parts[self._write(self._fold(self._scan(parts_to_compact)))] = (
                    generation + 1
                )
        self._publish(base, parts, marker)

    def _fold(self, df: DataFrame) -> DataFrame:
        return df

    @cached_property
    def _schema(self) -> StructType:
        return StructType.fromDDL(self._ddl)

    def _scan(self, parts: Sequence[str]) -> DataFrame:
        paths = [(self._folder / "parts" / name).path for name in parts]
        return self._folder.spark.read.schema(self._ddl).parquet(*paths)

    def _write(self, df: DataFrame) -> str:
        part = (self._folder / "parts").fresh("part")
        df = df.select(*self._schema.names).to(self._schema)
        if self._sorted_by:
            df = df.sortWithinPartitions(self._sorted_by)
        df.write.parquet(part.path)
        self._own_parts.add(part.name)
        return part.name

    def _commit_file(self, version: int) -> Location:
        return self._folder / "commits" / f"{version:012d}"

    def _commit(self, version: int | None = None) -> _Commit:
        if version is None:
            commit = self._commit(self.newest_version())
            while commit.gate and not (self._folder.parent / commit.gate).exists():
                commit = self._commit(commit.version - 1)
            return commit
        if version == 0:
            return _Commit()
        return _Commit(**json.loads(self._commit_file(version).read_text()))

    def _publish(
        self, base: _Commit, parts: dict[str, int], marker: WriteMarker | None
    ) -> None:
        markers = (
            {**base.marks, marker.writer: marker.position} if marker else base.marks
        )
        commit = _Commit(
            self.newest_version() + 1, parts, markers, marker.gate if marker else None
        )
        self._commit_file(commit.version).create_text(json.dumps(asdict(commit)))
        _log.info("%s is at version %d", self._folder.path, commit.version)
        self._own_commits.append(commit)
        if not commit.gate:
            self._remove_expired()

    def _remove_expired(self) -> None:
        """Delete expired commits and unreferenced parts, but only those this instance wrote."""
        if len(self._own_commits) <= COMMITS_KEPT:
            return
        self._commit_file(self._own_commits.pop(0).version).remove()
        referenced_parts = {
            name for commit in self._own_commits for name in commit.parts
        }
        for name in self._own_parts - referenced_parts:
            (self._folder / "parts" / name).remove()
        self._own_parts &= referenced_parts


class SumTable(Table):
    """A counter table that groups appended rows by ``keys`` and sums all other columns."""

    def __init__(
        self,
        folder: Location,
        schema: str,
        keys: Sequence[str],
        sorted_by: str | None = None,
    ) -> None:
        super().__init__(folder, schema, sorted_by)
        self._keys = list(keys)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the summed counters for each key."""
        return self._fold(super().read(version))

    def read_some(self, key_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Like :meth:`read`, but apply ``key_filter`` first so only matching keys are shuffled."""
        return self._fold(key_filter(super().read()))

    def _fold(self, df: DataFrame) -> DataFrame:
        counter_cols = [name for name in self._schema.names if name not in self._keys]
        return df.groupBy(*self._keys).agg(
            *(F.sum(name).alias(name) for name in counter_cols)
        )


class LatestRecordTable(Table):
    """A sink for update-mode streams that deduplicates by ``keys``, keeping the latest record."""

    def __init__(self, folder: Location, schema: str, keys: Sequence[str]) -> None:
        super().__init__(folder, f"{schema}, _version bigint")
        self._keys = list(keys)

    def append(self, df: DataFrame, marker: WriteMarker | None = None) -> None:
        """Append ``df`` as the latest values for its keys. Expects one row per key."""
        super().append(df.withColumn("_version", lit(self.version() + 1)), marker)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the latest record for each key."""
        return self._fold(super().read(version)).drop("_version")

    def last_written(self) -> DataFrame:
        """Return the rows from the most recent append."""
        version = self.version()
        latest_parts = list(self._commit(version).parts)[-1:]
        return (
            self._scan(latest_parts).filter(col("_version") == version).drop("_version")
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in self._schema.names if name not in self._keys]
        agg_exprs = (
            max_by(name, zeroifnull("_version")).alias(name) for name in value_cols
        )
        return df.groupBy(*self._keys).agg(*agg_exprs)


class KeyedTable(LatestRecordTable):
    """A table with one row per ``key``, optimized for small upserts into a large table."""

    def __init__(self, folder: Location, schema: str, key: str, value: str) -> None:
        super().__init__(folder, schema, [key])
        self._value = value

    def upsert(self, df: DataFrame, marker: WriteMarker | None = None) -> None:
        """Upsert ``df`` by key without rewriting the table. A null ``value`` deletes the key."""
        self.append(df, marker)

    def replace(self, df: DataFrame, marker: WriteMarker | None = None) -> None:
        """Overwrite the table with ``df``."""
        super().replace(df.withColumn("_version", lit(0)), marker)

    def read(self, version: int | None = None) -> DataFrame:
        """Return the latest row per key. The large first part is filtered, not aggregated."""
        parts = list(self._commit(version).parts)
        df = self._scan(parts[:1])
        if parts[1:]:
            updates_df = self._scan(parts[1:])
            df = df.join(updates_df, self._keys, "anti").unionByName(
                self._fold(updates_df)
            )
        return df.dropna(subset=self._value).drop("_version")
