"""Physical plan checks for scan pruning, shuffles and Python UDF execution."""

import re
import shutil

import pytest

from tests.support.frames import capture_plans, get_physical_plan
from topicstream.plans import (
    audience,
    indexes,
    jobs,
    labels,
    network,
    trends,
    vocabulary,
)
from topicstream.session import changed_settings
from topicstream.sources.archives import typed_messages
from topicstream.sources.dataset import Dataset
from topicstream.sources.dumps import post_texts

FULL_SCAN_METADATA_CONF = {"spark.sql.maxMetadataStringLength": "2000"}


def test_classification_prunes_columns_and_pushes_down_filters(spark, awkward_dir):
    with changed_settings(spark, FULL_SCAN_METADATA_CONF):
        plan = get_physical_plan(labels.classify_messages(spark, awkward_dir))
    assert "EqualTo(lang,en)" in plan
    assert (
        "struct<record_id:bigint,user_info:struct<name:string>,lang:string,text:string>"
        in plan
    )


def test_classifying_many_files_with_small_index_scores_once_without_shuffle(
    spark, awkward_dir, tmp_path
):
    data_dir = shutil.copytree(
        awkward_dir, tmp_path / "data", ignore=lambda *_: ["messages.parquet"]
    )
    Dataset(spark, awkward_dir).texts("messages").write.parquet(
        f"{data_dir}/messages.parquet"
    )
    plan = get_physical_plan(labels.top_k_topics(spark, str(data_dir)))
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "query",
    [
        labels.unknown_words,
        labels.score_topics,
        labels.label_explanations,
        trends.trending_words,
    ],
)
def test_each_text_is_tokenized_once(spark, awkward_dir, query):
    assert get_physical_plan(query(spark, awkward_dir)).count("regexp_extract_all") == 1


def test_word_pairs_are_shuffled_as_integer_ids(spark, awkward_dir):
    plan = get_physical_plan(vocabulary.related_words(spark, awkward_dir))
    # Spark plans mark bigint columns with an L suffix.
    assert re.search(
        r"HashAggregate\(keys=\[\w+#\d+L, \w+#\d+L\], functions=\[partial_sum", plan
    )
    assert re.search(r"WindowGroupLimit \[first#\d+L\]", plan)


@pytest.mark.parametrize(
    ("table", "parse", "lists_of_objects"),
    [("post_lines", post_texts, 0), ("message_lines", typed_messages, 1)],
)
def test_only_rejected_lines_are_reparsed(
    spark, awkward_dir, table, parse, lists_of_objects
):
    plan = get_physical_plan(parse(Dataset(spark, awkward_dir).table(table)))
    assert plan.count("from_json(StructField(seal_") == 2
    assert plan.count("from_json") == 2 + lists_of_objects
    assert "rejected) OR isnull(from_json" in plan


@pytest.mark.parametrize(
    "query",
    [
        indexes.inverted_index,
        jobs.post_dump_audit,
        labels.topic_counts,
        trends.trending_topics,
        vocabulary.related_words,
        audience.topic_influencers,
        network.author_influence_rank,
    ],
)
def test_plans_avoid_cross_joins_single_partitions_and_row_wise_udfs(
    spark, awkward_dir, query
):
    forbidden = "CartesianProduct|NestedLoop|SinglePartition|BatchEvalPython"
    assert not re.search(forbidden, capture_plans(lambda: query(spark, awkward_dir)))
