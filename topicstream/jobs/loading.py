"""Jobs that load raw lines into typed Parquet tables, so downstream jobs need not reparse them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from topicstream.sources.archives import typed_messages
from topicstream.sources.dumps import parse_posts
from topicstream.sources.lines import read_named_lines


def load_posts(
    spark: SparkSession, dumps: Mapping[str, str], output_path: str
) -> DataFrame:
    """Load posts from ``dumps``, a name-to-path mapping, into the new directory ``output_path``."""
    return _write_and_reload(
        parse_posts(read_named_lines(spark, dumps, "dump_name")), output_path
    )


def load_messages(lines: DataFrame, output_path: str) -> DataFrame:
    """Load messages from ``lines`` into the new directory ``output_path``."""
    return _write_and_reload(typed_messages(lines), output_path)


def _write_and_reload(df: DataFrame, output_path: str) -> DataFrame:
    df.write.parquet(output_path)
    return df.sparkSession.read.schema(df.schema).parquet(output_path)
