"""Parse forum dumps: JSON Lines of comments, each with a topic (``subreddit``) and ``body``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import LongType, StringType, StructType

from topicstream.functions.clock import MICROS_PER_SECOND, from_epoch
from topicstream.functions.numbers import parse_digits
from topicstream.functions.strict_json import STRING_OR_INTEGER, with_json_object
from topicstream.sources.lines import ACCEPTED, strip_whitespace

POST_TEXT_SCHEMA = StructType().add("subreddit", StringType()).add("body", StringType())
POST_SCHEMA = (
    StructType(list(POST_TEXT_SCHEMA))
    .add("id", LongType())
    .add("created_utc", STRING_OR_INTEGER)
)


def validate_post_lines(
    lines: DataFrame, schema: StructType = POST_TEXT_SCHEMA
) -> DataFrame:
    """Parse ``raw_line`` into ``post`` and add a ``status``: accepted or the rejection reason."""
    line = strip_whitespace("raw_line")
    status = (
        when(col("post").isNull(), when(line == "", "blank").otherwise("malformed"))
        .when(col("post.subreddit").isNull(), "no_subreddit")
        .when(col("post.body").isNull(), "no_body")
        .otherwise(ACCEPTED)
    )
    return with_json_object(lines, line, schema, "post").withColumn("status", status)


def post_texts(lines: DataFrame) -> DataFrame:
    """Return ``subreddit`` and ``body`` for valid lines, the only columns the index needs."""
    return validate_post_lines(lines).filter(col("status") == ACCEPTED).select("post.*")


def parse_posts(lines: DataFrame) -> DataFrame:
    """Parse valid lines into typed posts, passing through all columns except ``raw_line``."""
    passthrough_cols = [name for name in lines.columns if name != "raw_line"]
    valid_df = validate_post_lines(lines, POST_SCHEMA).filter(col("status") == ACCEPTED)
    seconds = coalesce(
        "post.created_utc.integer", parse_digits(col("post.created_utc.string"))
    )
    return valid_df.select(
        *passthrough_cols,
        col("post.id").alias("post_id"),
        from_epoch(seconds, MICROS_PER_SECOND).alias("created_at"),
        "post.subreddit",
        "post.body",
    )
