"""Channels that pass records from a producer job to any number of streaming consumers."""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft
from pyspark.sql.types import StructType

from topicstream.sources.location import Location

LINE_SCHEMA = "raw_line string"
NUMBERED_LINE_SCHEMA = "line_id bigint, raw_line string"
ROWS_PER_FILE = 1_000
_ORIGINS_FILE = "_origins"


@dataclass(frozen=True)
class FolderChannel:
    """A directory-backed channel that publishes each batch atomically. Requires atomic renames.

    Spark's file source reads whole files, so the per-batch record limit relies on each published
    file having at most ``rows_per_file`` rows.
    """

    folder: Location
    schema: StructType | str
    format: str = "parquet"
    rows_per_file: int = ROWS_PER_FILE

    def publish(
        self, df: DataFrame, name: str | None = None, origins: Collection[str] = ()
    ) -> None:
        """Atomically publish ``df`` with its ``origins``. No-op if ``name`` already exists."""
        if name is not None and (self.folder / name).exists():
            return
        staging_dir = self.folder.fresh("_draft")
        df.write.save(
            staging_dir.path, self.format, maxRecordsPerFile=self.rows_per_file
        )
        if origins:
            (staging_dir / _ORIGINS_FILE).write_text(json.dumps(list(origins)))
        self.deliver(staging_dir, name)

    def origins(self) -> set[str]:
        """Return the origins recorded for all published batches."""
        return _read_origins(self.folder)

    def deliver(self, staging_dir: Location, name: str | None = None) -> None:
        """Move a directory of fully written files into the channel."""
        self.folder.make_folder()
        staging_dir.move_to(
            self.folder / name if name else self.folder.fresh("delivery")
        )

    def subscribe(self, intake_limit: int | None = None) -> DataFrame:
        """Stream all records, up to ``intake_limit`` per micro-batch but at least one file."""
        self.folder.make_folder()
        reader = self.folder.spark.readStream
        if intake_limit:
            reader = reader.option(
                "maxFilesPerTrigger", max(intake_limit // self.rows_per_file, 1)
            )
        return self._load(reader)

    def read(self) -> DataFrame:
        """Read all published records as a batch DataFrame."""
        return self._load(self.folder.spark.read)

    def _load(self, reader) -> DataFrame:
        return reader.load(
            self.folder.path,
            self.format,
            self.schema,
            recursiveFileLookup=True,
            lineSep="\n",
        )


@dataclass(frozen=True)
class KafkaChannel:
    """A Kafka topic of UTF-8 lines. Requires Spark's Kafka connector on the classpath.

    Origins are recorded in ``ledger`` after their lines are sent, so duplicates are only produced
    if publishing is interrupted.
    """

    spark: SparkSession
    servers: str
    topic: str
    ledger: Location | None = None

    def publish(self, df: DataFrame, origins: Collection[str] = ()) -> None:
        """Send each ``raw_line`` as the value of one record."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        to_kafka_records(df).write.format("kafka").options(**options).save()
        if self.ledger:
            (self.ledger.fresh("delivery") / _ORIGINS_FILE).create_text(
                json.dumps(list(origins))
            )

    def origins(self) -> set[str]:
        """Return the origins recorded for all published lines."""
        return _read_origins(self.ledger) if self.ledger else set()

    def subscribe(self, intake_limit: int | None = None) -> DataFrame:
        """Stream all lines, reading at most ``intake_limit`` records per micro-batch."""
        reader = self.spark.readStream.format("kafka").options(
            **self.read_options(intake_limit)
        )
        return from_kafka_records(reader.load())

    def read_options(self, intake_limit: int | None = None) -> dict[str, str]:
        """Return the Kafka source options, requesting at least one Spark partition per core."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
        }
        if intake_limit:
            options["maxOffsetsPerTrigger"] = str(intake_limit)
        return options


Channel = FolderChannel | KafkaChannel


def create_line_channel(
    spark: SparkSession,
    uri: str,
    rows_per_file: int = ROWS_PER_FILE,
    ledger: Location | None = None,
) -> Channel:
    """Create a channel of raw lines for ``uri``.

    ``uri`` is either ``kafka://host:port[,host:port]/topic``, a ``*.parquet`` directory whose rows
    include a ``line_id``, or any other directory, which is treated as text files.
    """
    if uri.startswith("kafka://"):
        servers, _, topic = uri.removeprefix("kafka://").partition("/")
        if not servers or not topic:
            raise ValueError(f"expected kafka://host:port/topic, got {uri}")
        return KafkaChannel(spark, servers, topic, ledger)
    folder = Location(spark, uri)
    if folder.name.endswith(".parquet"):
        return FolderChannel(folder, NUMBERED_LINE_SCHEMA, "parquet", rows_per_file)
    return FolderChannel(folder, LINE_SCHEMA, "text", rows_per_file)


def to_kafka_records(lines_df: DataFrame) -> DataFrame:
    """Convert raw lines to the Kafka sink schema."""
    return lines_df.select(col("raw_line").cast("binary").alias("value"))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to raw lines, deriving ``line_id`` from partition and offset."""
    return records_df.select(
        (shiftleft(col("partition").cast("bigint"), 48) + col("offset")).alias(
            "line_id"
        ),
        col("partition").alias("receiver"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("raw_line"),
    )


def _read_origins(folder: Location) -> set[str]:
    files = (batch_dir / _ORIGINS_FILE for batch_dir in folder.children())
    return {
        origin
        for file in files
        if file.exists()
        for origin in json.loads(file.read_text())
    }
