"""Parsing of message archives: JSON lines, each a short message or a notification without text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, uuid, when, xxhash64
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from topicstream.functions.clock import MICROS_PER_MILLI, from_epoch
from topicstream.functions.numbers import parse_digits
from topicstream.functions.strict_json import with_json_object
from topicstream.sources.lines import ACCEPTED, strip_whitespace

ENGLISH = "en"

MESSAGE_TEXT_SCHEMA = StructType().add("text", StringType()).add("lang", StringType())
_ID_SCHEMA = StructType().add("id", LongType())
_USER_SCHEMA = (
    StructType(list(_ID_SCHEMA))
    .add("name", StringType())
    .add("followers_count", LongType())
)
_HASHTAG_SCHEMA = StructType().add("text", StringType())
MESSAGE_SCHEMA = (
    StructType(list(MESSAGE_TEXT_SCHEMA))
    .add("id", LongType())
    .add("timestamp_ms", StringType())
    .add("user", _USER_SCHEMA)
    .add("entities", StructType().add("hashtags", ArrayType(_HASHTAG_SCHEMA)))
)
_RECORD_SCHEMA = (
    StructType(list(MESSAGE_SCHEMA))
    .add("in_reply_to_status_id", LongType())
    .add("in_reply_to_user_id", LongType())
    .add("retweeted_status", StructType(list(_ID_SCHEMA)).add("user", _ID_SCHEMA))
)
_EVENT_SCHEMA = (
    StructType([*MESSAGE_TEXT_SCHEMA, *_ID_SCHEMA])
    .add("retweeted_status", _ID_SCHEMA)
    .add("delete", StructType().add("status", _ID_SCHEMA))
)


def validate_message_lines(lines: DataFrame) -> DataFrame:
    """Add a ``status`` per ``raw_line``: accepted for English messages, else a rejection reason."""
    line = strip_whitespace("raw_line")
    status = (
        when(col("message").isNull(), when(line == "", "blank").otherwise("malformed"))
        .when(col("message.text").isNull(), "no_text")
        .when(col("message.lang").isNull(), "no_lang")
        .when(col("message.lang") != ENGLISH, "other_lang")
        .otherwise(ACCEPTED)
    )
    parsed = with_json_object(lines, line, MESSAGE_TEXT_SCHEMA, "message")
    return parsed.withColumn("status", status).drop("message")


def english_lines(lines: DataFrame) -> DataFrame:
    """Return the accepted lines, trimmed of surrounding whitespace but otherwise unchanged."""
    accepted = validate_message_lines(lines).filter(col("status") == ACCEPTED)
    return accepted.withColumn("raw_line", strip_whitespace("raw_line")).drop("status")


def typed_messages(lines: DataFrame) -> DataFrame:
    """Parse lines with text in any language into typed messages, passing other columns through."""
    passthrough_columns = [name for name in lines.columns if name != "raw_line"]
    message = col("message")
    parsed = with_json_object(
        lines, strip_whitespace("raw_line"), MESSAGE_SCHEMA, "message"
    )
    return parsed.filter(message["text"].isNotNull()).select(
        *passthrough_columns,
        message["id"].alias("message_id"),
        _parse_created_at(message).alias("created_at"),
        message["user"]["id"].alias("user_id"),
        message["user"]["name"].alias("user_name"),
        message["lang"].alias("lang"),
        message["text"].alias("text"),
        message["entities"]["hashtags"]["text"].alias("hashtags"),
    )


def typed_records(lines: DataFrame, need_id: bool = True) -> DataFrame:
    """Parse lines that have text (and an id, if ``need_id``) into records for monitors and reports.

    The input's ``line_id``, ``receiver`` and ``received_at`` columns are used when present. They
    default to a random id, receiver 0 and the processing time, respectively.
    """

    def get_column_or_default(name: str, default: Column) -> Column:
        return col(name) if name in lines.columns else default

    message = col("message")
    user = message["user"]
    reshared = message["retweeted_status"]
    reply_to_id = message["in_reply_to_status_id"]
    is_reshare = reshared.isNotNull()
    is_reply = reply_to_id.isNotNull()
    columns = {
        "record_id": get_column_or_default("line_id", xxhash64(uuid())),
        "receiver": get_column_or_default("receiver", lit(0)),
        "received_at": get_column_or_default("received_at", current_timestamp()),
        "message_id": message["id"],
        "created_at": _parse_created_at(message),
        "user_id": user["id"],
        "user_info": user.dropFields("id"),
        "lang": message["lang"],
        "text": message["text"],
        "hashtags": message["entities"]["hashtags"]["text"],
        "kind": when(is_reshare, "reshare")
        .when(is_reply, "reply")
        .otherwise("original"),
        "parent_id": when(is_reshare, reshared["id"]).otherwise(reply_to_id),
        "parent_user_id": when(is_reshare, reshared["user"]["id"]).otherwise(
            message["in_reply_to_user_id"]
        ),
    }
    parsed = with_json_object(
        lines, strip_whitespace("raw_line"), _RECORD_SCHEMA, "message"
    )
    records = parsed.select(*(expr.alias(name) for name, expr in columns.items()))
    return records.dropna(subset=["message_id", "text"] if need_id else "text")


def parse_message_events(lines: DataFrame) -> DataFrame:
    """Parse each line's ``lang``, ``text``, ``message_id``, ``reshared_id`` and ``deleted_id``."""
    passthrough_columns = [name for name in lines.columns if name != "raw_line"]
    return with_json_object(
        lines, strip_whitespace("raw_line"), _EVENT_SCHEMA, "event"
    ).select(
        *passthrough_columns,
        "event.lang",
        "event.text",
        col("event.id").alias("message_id"),
        col("event.retweeted_status.id").alias("reshared_id"),
        col("event.delete.status.id").alias("deleted_id"),
    )


def _parse_created_at(message: Column) -> Column:
    return from_epoch(parse_digits(message["timestamp_ms"]), MICROS_PER_MILLI)
