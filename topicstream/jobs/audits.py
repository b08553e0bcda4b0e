"""Data quality audits that count raw lines by status and quarantine suspect ones for review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, when

from topicstream.sources.archives import validate_message_lines
from topicstream.sources.dumps import validate_post_lines
from topicstream.sources.lines import ACCEPTED, read_named_lines
from topicstream.sources.location import Location
from topicstream.sources.scratch import materialize
from topicstream.sources.tables import Table


def quarantine_table(folder: Location) -> Table:
    """Return the table of unmodified suspect lines, with their source and occurrence count."""
    schema = "line_id bigint, source string, status string, raw_line string, line_count bigint"
    return Table(folder, schema)


def read_audit_lines(
    spark: SparkSession, paths: Sequence[str], source_col: str
) -> DataFrame:
    """Read lines from ``paths``, recording each line's path in ``source_col``.

    Files have no ``line_id``, so duplicate suspect lines from one path share a quarantine row.
    """
    lines = read_named_lines(spark, {path: path for path in paths}, source_col)
    return lines.withColumn("line_id", lit(None).cast("bigint"))


def audit_dumps(lines: DataFrame, quarantine: Table) -> DataFrame:
    """Return each status's line count and share per ``dump_name``, quarantining rejected lines."""
    validated = validate_post_lines(lines).withColumn(
        "suspect", col("status") != ACCEPTED
    )
    counts = _quarantine_and_count(validated, "dump_name", quarantine)
    share = col("line_count") / F.sum("line_count").over(
        Window.partitionBy("dump_name")
    )
    return counts.select("dump_name", "status", "line_count", share.alias("line_share"))


def audit_archives(lines: DataFrame, quarantine: Table) -> DataFrame:
    """Count lines and bytes by ``archive_name`` and status.

    Notices and other languages are expected, so only malformed lines and messages without a
    language are quarantined.
    """
    is_suspect = col("status").isin("malformed", "no_lang")
    validated = validate_message_lines(lines).withColumn("suspect", is_suspect)
    return _quarantine_and_count(validated, "archive_name", quarantine)


def _quarantine_and_count(
    validated: DataFrame, source_col: str, quarantine: Table
) -> DataFrame:
    """Quarantine suspect lines and aggregate counts by source and status, parsing only once."""
    is_suspect = col("suspect")
    detail_cols = [
        when(is_suspect, col(name)).alias(name) for name in ("line_id", "raw_line")
    ]
    counts = materialize(
        validated.withColumn("bytes", octet_length("raw_line"))
        .groupBy(source_col, "status", "suspect", *detail_cols)
        .agg(count("*").alias("line_count"), F.sum("bytes").alias("byte_count"))
    )
    quarantine.replace(
        counts.filter(is_suspect).withColumnRenamed(source_col, "source")
    )
    return counts.groupBy(source_col, "status").agg(
        F.sum("line_count").alias("line_count"), F.sum("byte_count").alias("byte_count")
    )
