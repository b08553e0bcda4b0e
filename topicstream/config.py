"""Shared configuration for all jobs, loaded from a TOML file with one table per section."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import Any

from pyspark.sql import SparkSession

from topicstream.functions.text import ENGLISH_STOP_WORDS
from topicstream.model.classifier import LabelRule
from topicstream.model.leaderboard import Leaderboard
from topicstream.operators.scoring import ScoringLimits
from topicstream.sources.channels import Channel, FolderChannel, create_line_channel
from topicstream.sources.dataset import SCHEMAS
from topicstream.sources.location import Location
from topicstream.sources.store import Store
from topicstream.streaming.base import TriggerSettings
from topicstream.streaming.labelling import LiveClassifier


class ConfigError(ValueError):
    """Raised when a setting is missing, unknown or out of range."""


@dataclass(frozen=True)
class Paths:
    """Input and output paths. Each job requires only a subset."""

    dumps: Sequence[str] | None = None
    archives: Sequence[str] | None = None
    store: str | None = None
    channel: str | None = None
    records: str | None = None
    streams: str | None = None
    page: str | None = None
    author_page: str | None = None
    judged: str | None = None

    def __post_init__(self) -> None:
        if isinstance(self.dumps, str) or isinstance(self.archives, str):
            raise ValueError("dumps and archives must be lists of paths")

    def require(self, *names: str) -> None:
        """Raise ``ConfigError`` unless all the named paths are set."""
        if missing := [
            f"paths.{name}" for name in names if getattr(self, name) in (None, "")
        ]:
            raise ConfigError(f"missing setting: {', '.join(missing)}")


@dataclass(frozen=True)
class Text:
    """Tokenisation settings."""

    stop_words: Sequence[str] = ENGLISH_STOP_WORDS


@dataclass(frozen=True)
class Monitoring:
    """Allowed lateness of records for the monitors, such as ``"3 days"``. Unbounded if unset."""

    max_lateness: str | None = None


@dataclass(frozen=True)
class Config:
    """All settings, shared by the batch and streaming jobs so that they use the same store."""

    paths: Paths = Paths()
    text: Text = Text()
    labels: LabelRule = LabelRule()
    leaderboard: Leaderboard = Leaderboard()
    stream: TriggerSettings = TriggerSettings()
    monitors: Monitoring = Monitoring()
    scoring: ScoringLimits = ScoringLimits()

    @classmethod
    def load(cls, path: str) -> Config:
        """Load a TOML file. Omitted settings keep their defaults."""
        with open(path, "rb") as file:
            return cls().overridden(tomllib.load(file))

    def store(self, spark: SparkSession) -> Store:
        """Return the store at ``paths.store``."""
        self.paths.require("store")
        return Store(Location(spark, self.paths.store))

    def channel(self, spark: SparkSession) -> Channel:
        """Return the channel of raw message lines at ``paths.channel``."""
        self.paths.require("channel")
        ledger = self.stream_folder(spark, "sent") if self.paths.streams else None
        return create_line_channel(
            spark, self.paths.channel, self.stream.file_rows, ledger
        )

    def records(self, spark: SparkSession) -> FolderChannel:
        """Return the channel of typed message records at ``paths.records``."""
        self.paths.require("records")
        folder = Location(spark, self.paths.records)
        return FolderChannel(
            folder, SCHEMAS["messages"], rows_per_file=self.stream.file_rows
        )

    def stream_folder(self, spark: SparkSession, name: str) -> Location:
        """Return the named stream's folder under ``paths.streams``."""
        self.paths.require("streams")
        return Location(spark, self.paths.streams) / name

    def classifier(self, spark: SparkSession) -> LiveClassifier:
        """Create a classifier that tracks updates to the store's index."""
        return LiveClassifier(self.store(spark), self.labels, self.scoring)

    def overridden(self, overrides: Mapping[str, Mapping[str, Any]]) -> Config:
        """Return a copy with ``overrides`` applied, keyed by section and setting name."""
        known_sections = {section.name for section in fields(self)}
        updated_sections = {}
        for name, settings in overrides.items():
            if name not in known_sections:
                raise ConfigError(f"unknown section [{name}]")
            try:
                updated_sections[name] = replace(getattr(self, name), **settings)
            except (TypeError, ValueError) as error:
                raise ConfigError(f"in section [{name}]: {error}") from error
        return replace(self, **updated_sections)
