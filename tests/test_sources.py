"""Tests for raw line parsing, file sources and channels. The malformed lines are synthetic."""

import bz2
import gzip
import json
import random
from contextlib import suppress
from datetime import UTC, datetime

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.sql.functions import col, lit

from tests.support.compare import collect_dicts, collect_tuples
from tests.support.frames import timestamp_at, create_df, get_physical_plan
from topicstream.jobs.audits import audit_archives, audit_dumps, quarantine_table
from topicstream.jobs.loading import load_posts
from topicstream.sources.archives import (
    validate_message_lines,
    english_lines,
    typed_messages,
    typed_records,
)
from topicstream.sources.channels import (
    KafkaChannel,
    from_kafka_records,
    to_kafka_records,
    create_line_channel,
)
from topicstream.sources.dumps import validate_post_lines, parse_posts
from topicstream.sources.lines import list_files, read_lines, read_named_lines
from topicstream.sources.parallelism import repartition_if_needed

POST = '{"subreddit": "cats", "body": "purr"}'
POST_STATUSES = {
    POST: "accepted",
    f" \t{POST} \r": "accepted",
    '{"body": "", "subreddit": "", "id": "x"}': "accepted",
    "": "blank",
    " \t": "blank",
    POST[:-1]: "malformed",
    POST[:-1] + ",}": "malformed",
    POST[:-1] + ', "score": NaN}': "malformed",
    POST + " more": "malformed",
    POST + POST: "malformed",
    f"{POST},{POST}": "malformed",
    f"{POST}]": "malformed",
    f"{POST},{{}}]}}": "malformed",
    f'{POST}],"other":[1': "malformed",
    f"[{POST}]": "malformed",
    POST.replace('"', "'"): "malformed",
    "null": "malformed",
    "12": "malformed",
    '""': "malformed",
    "{}": "no_subreddit",
    '{"subreddit": 5, "body": "purr"}': "no_subreddit",
    '{"Subreddit": "cats", "body": "purr"}': "no_subreddit",
    f'{{"crosspost": {POST}}}': "no_subreddit",
    '{"subreddit": "cats", "body": null}': "no_body",
    '{"subreddit": "cats", "body": {"body": "purr"}}': "no_body",
}
MESSAGE_STATUSES = {
    '{"text": "", "lang": "en"}': "accepted",
    '{"text": "hi", "lang": "EN"}': "other_lang",
    '{"text": "hi", "user": {"lang": "en"}}': "no_lang",
    '{"text": true, "lang": "en"}': "no_text",
    '{"delete": {"text": "hi"}}': "no_text",
    '{"text": "hi", "lang": "en"': "malformed",
    "\t": "blank",
}


def create_lines_df(spark, lines):
    return create_df(spark, "raw_line string", [(line,) for line in lines])


def collect_statuses(validated_df) -> dict[str, str]:
    return dict(collect_tuples(validated_df.select("raw_line", "status")))


def test_post_line_requires_single_object_with_string_subreddit_and_body(spark):
    assert (
        collect_statuses(validate_post_lines(create_lines_df(spark, POST_STATUSES)))
        == POST_STATUSES
    )


def test_message_line_requires_top_level_text_and_lang(spark):
    assert (
        collect_statuses(
            validate_message_lines(create_lines_df(spark, MESSAGE_STATUSES))
        )
        == MESSAGE_STATUSES
    )


def test_parsing_fuzzed_lines_matches_strict_json_parser(spark):
    valid_line = (
        '{"id": 10, "user": {"id": -2.5e3, "name": "a\\n"}, "text": "b\\u00e9", "x": [true, {}],'
        ' "entities": {"hashtags": [{"text": "c"}, null]}, "lang": "en"}'
    )
    rng, expected = random.Random(1), {}
    for _ in range(20_000):
        line = valid_line
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(line))
            inserted = rng.choice(["", *'{}[],:"\\0e.-x\t'])
            line = line[:position] + inserted + line[position + rng.randrange(3) :]
        with suppress(ValueError):
            if isinstance(text := json.loads(line).get("text"), str):
                expected[line] = text
        expected.setdefault(line, None)
    parsed_df = typed_messages(
        create_lines_df(spark, expected).withColumn("line", col("raw_line"))
    )
    actual = dict(collect_tuples(parsed_df.select("line", "text")))
    assert not [line for line in expected if actual.get(line) != expected[line]][:5]


@pytest.mark.parametrize("escaped", [True, False])
def test_json_like_strings_round_trip_unchanged(spark, escaped):
    texts = [
        "5",
        "true",
        "{}",
        "[deleted]",
        "@",
        "é🔥",
        '": "',
        "\\",
        '\\"',
        '"a\\n' * 50_000,
    ]
    encoded = [json.dumps({"text": text}, ensure_ascii=escaped) for text in texts]
    actual = collect_tuples(
        typed_messages(create_lines_df(spark, [*encoded, encoded[-1][:-2]])).select(
            "text"
        )
    )
    assert actual == [(text,) for text in sorted(texts)]


def test_english_lines_are_unchanged_except_for_trimmed_whitespace(spark):
    line = '{ "lang":"en",  "text": "caf\\u00e9 é" }'
    assert collect_tuples(
        english_lines(create_lines_df(spark, [f"\t{line} ", line, "{"]))
    ) == [(line,), (line,)]


def test_invalid_post_ids_and_timestamps_parse_as_null(spark):
    field_values = [
        (1, 60),
        (2, "60"),
        ("3", "-60"),
        (4.5, 60.5),
        (2**70, 2**62),
        (None, "6e1"),
    ]
    raw_lines = [
        json.dumps({**json.loads(POST), "id": id_, "created_utc": t})
        for id_, t in field_values
    ]
    expected_timestamp = datetime(1970, 1, 1, 0, 1, tzinfo=UTC)
    actual = collect_tuples(
        parse_posts(create_lines_df(spark, raw_lines)).select("post_id", "created_at")
    )
    assert actual == [(None, None)] * 4 + [
        (1, expected_timestamp),
        (2, expected_timestamp),
    ]


def test_parsed_message_does_not_inherit_fields_from_reshared_message(spark):
    message = {
        "retweeted_status": {"id": 1, "user": {"id": 2}},
        "text": "🔥",
        "timestamp_ms": "1001",
        "user": {"id": "3", "name": "Zoë"},
        "entities": {"hashtags": [{"text": "A"}, {"text": 4}, "b", {"text": "A"}]},
    }
    assert collect_dicts(
        typed_messages(create_lines_df(spark, [json.dumps(message)]))
    ) == [
        {
            "message_id": None,
            "created_at": datetime(1970, 1, 1, 0, 0, 1, 1_000, tzinfo=UTC),
            "user_id": None,
            "user_name": "Zoë",
            "lang": None,
            "text": "🔥",
            "hashtags": ["A", None, None, "A"],
        }
    ]


def test_dumps_load_regardless_of_codec_and_field_order(spark, tmp_path):
    content = (
        f'{POST}\nnot json\n{{"body": "é", "id": 7, "subreddit": "dogs"}}\n'.encode()
    )
    codecs = {
        "json": bytes,
        "gz": gzip.compress,
        "bz2": bz2.compress,
        "zst": zstandard.compress,
    }
    for suffix, compress in codecs.items():
        (tmp_path / f"dump.{suffix}").write_bytes(compress(content))
    dump_paths = {suffix: str(tmp_path / f"dump.{suffix}") for suffix in codecs}
    posts_df = load_posts(spark, dump_paths, str(tmp_path / "posts")).drop("created_at")
    assert set(collect_tuples(posts_df)) == {
        (name, *post)
        for name in codecs
        for post in [(None, "cats", "purr"), (7, "dogs", "é")]
    }
    assert read_lines(spark, list(dump_paths.values())).count() == 3 * len(codecs)


def test_records_include_kind_parent_id_and_parent_user_id(spark):
    reply = {"in_reply_to_status_id": 3, "in_reply_to_user_id": 4}
    field_overrides = [
        {"user": {"id": 9, "followers_count": 12}, "in_reply_to_user_id": 4},
        {"user": {"followers_count": "12"}, "retweeted_status": [5], **reply},
        {"retweeted_status": {"id": 5, "user": {"id": 6}}, **reply},
        {"retweeted_status": {"user": "me", "id": 5}},
        {"retweeted_status": {}, **reply},
        {"id": None},
    ]
    raw_lines = [
        json.dumps({"id": n, "text": "", **fields})
        for n, fields in enumerate(field_overrides)
    ]
    records_df = typed_records(create_lines_df(spark, raw_lines))
    columns = [
        "message_id",
        "user_info.followers_count",
        "kind",
        "parent_id",
        "parent_user_id",
    ]
    assert collect_tuples(records_df.select(columns)) == [
        (0, 12, "original", None, 4),
        (1, None, "reply", 3, 4),
        (2, None, "reshare", 5, 6),
        (3, None, "reshare", 5, None),
        (4, None, "reshare", None, None),
    ]


def test_named_paths_with_special_characters_are_read_in_one_scan(spark, tmp_path):
    for dir_name, file_name in (
        ("a", "x y%20+.txt"),
        ("a", "[1]{*}.txt"),
        ("b c", "plain"),
    ):
        (tmp_path / dir_name).mkdir(exist_ok=True)
        (tmp_path / dir_name / file_name).write_text(file_name[0])
    paths = {"one": str(tmp_path / "a"), "two": f"file://{tmp_path}/b c"}
    named_lines_df = read_named_lines(spark, paths, "name")
    assert get_physical_plan(named_lines_df).count("FileScan") == 1
    assert collect_tuples(named_lines_df) == [("[", "one"), ("p", "two"), ("x", "one")]
    assert read_lines(spark, list_files(spark, [str(tmp_path)])).count() == 3


def test_audits_quarantine_invalid_lines_unchanged(spark, folder):
    quarantine = quarantine_table(folder)
    ddl = "line_id bigint, {} string, raw_line string"
    posts = [(1, "d", POST), (2, "d", " {"), (3, "d", " {"), (4, "d", "")]
    status_counts_df = audit_dumps(
        create_df(spark, ddl.format("dump_name"), posts), quarantine
    )
    assert collect_tuples(status_counts_df.drop("dump_name")) == [
        ("accepted", 1, 0.25),
        ("blank", 1, 0.25),
        ("malformed", 2, 0.5),
    ]
    quarantined_rows = [
        (2, "d", "malformed", " {"),
        (3, "d", "malformed", " {"),
        (4, "d", "blank", ""),
    ]
    assert collect_tuples(quarantine.read()) == [(*row, 1) for row in quarantined_rows]

    messages = [(line_id, "a", line) for line_id, line in enumerate(MESSAGE_STATUSES)]
    audit_archives(create_df(spark, ddl.format("archive_name"), messages), quarantine)
    quarantined_rows = collect_tuples(quarantine.read().select("line_id", "status"))
    assert quarantined_rows == [(2, "no_lang"), (5, "malformed")]


def test_channel_publish_is_idempotent_per_batch_name(spark, tmp_path):
    channel = create_line_channel(spark, str(tmp_path))
    for batch_name in ("first", "first", "second"):
        channel.publish(create_lines_df(spark, ["é"]), batch_name)
    assert collect_tuples(channel.read()) == [("é",), ("é",)]


def test_kafka_url_is_parsed_into_connector_options(spark):
    channel = create_line_channel(spark, "kafka://one:9092,two:9092/messages")
    assert channel == KafkaChannel(spark, "one:9092,two:9092", "messages")
    options = channel.read_options(intake_limit=8_000)
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == (
        "messages",
        "8000",
    )
    with pytest.raises(ValueError):
        create_line_channel(spark, "kafka://one:9092")


def test_lines_round_trip_through_kafka_records_as_utf8(spark):
    records_df = to_kafka_records(create_lines_df(spark, ["é🔥"]))
    assert collect_tuples(records_df) == [("é🔥".encode(),)]
    kafka_metadata = {
        "partition": lit(1),
        "offset": lit(7),
        "timestamp": lit(timestamp_at(0)),
    }
    assert collect_tuples(
        from_kafka_records(records_df.withColumns(kafka_metadata))
    ) == [(2**48 + 7, 1, timestamp_at(0), "é🔥")]


def test_input_is_repartitioned_only_if_it_has_few_files(spark, tmp_path):
    for num_files, expect_shuffle in (
        (1, True),
        (spark.sparkContext.defaultParallelism, False),
    ):
        path = str(tmp_path / str(num_files))
        spark.range(100, numPartitions=num_files).write.parquet(path)
        assert (
            "Exchange"
            in get_physical_plan(repartition_if_needed(spark.read.parquet(path)))
        ) == expect_shuffle


@pytest.mark.parametrize(("row_groups", "shuffled"), [(1, True), (20, False)])
def test_large_file_is_repartitioned_only_if_it_has_few_row_groups(
    spark, tmp_path, row_groups, shuffled
):
    num_rows = 2_000_000
    path = str(tmp_path / "numbers.parquet")
    table = pa.table({"number": np.arange(num_rows)})
    pq.write_table(
        table, path, row_group_size=num_rows // row_groups, compression="none"
    )
    assert (
        "Exchange" in get_physical_plan(repartition_if_needed(spark.read.parquet(path)))
    ) == shuffled
