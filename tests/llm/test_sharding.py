"""Tests that sharding balances shard sizes, assigns contiguous slots and preserves all rows."""

import random
from collections import defaultdict

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import (
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    collect_tuples,
)
from topicstream.llm.sharding import RangeSharder, write_shards


def doc_size_bytes(text):
    return len((text or "").encode()) + 8


def make_skewed_docs(count):
    rng = random.Random(3)
    return [
        (i, f"{i % 2500}é" * int(1 + 400 * (i % 2500 / 2500) ** 9))
        for i in range(count)
    ] + [(count + i, "y" * rng.randrange(9)) for i in range(50)]


@pytest.mark.parametrize(
    "docs",
    [
        make_skewed_docs(3000),
        make_skewed_docs(2000) + [(5000 + i, "one text " * 20) for i in range(1000)],
        make_skewed_docs(2000) + [(7, "one row " * 20)] * 1000,
        make_skewed_docs(300) + make_edge_case_docs(1000),
        [(1, None)],
        [],
    ],
    ids=["uneven", "hot text", "hot row", "odd", "single", "empty"],
)
def test_shards_are_balanced_and_slots_are_contiguous(spark, docs):
    input_df = create_docs_df(spark, docs)
    sharded_df = RangeSharder(shards=7).shard_documents(input_df)
    assert sorted(sharded_df.columns) == sorted(input_df.columns)
    rows = sharded_df.collect()
    assert sort_rows((row.doc_id, row.text) for row in rows) == sort_rows(docs)
    assert {row.key for row in rows} <= {"own"}
    sizes = [
        [doc_size_bytes(row.text) for row in rows if row.shard == shard]
        for shard in range(7)
    ]
    expected_slots = [
        (shard, slot) for shard in range(7) for slot in range(len(sizes[shard]))
    ]
    assert [(row.shard, row.slot) for row in rows] == expected_slots
    mean_shard_bytes = sum(doc_size_bytes(text) for _, text in docs) / 7
    tolerance = max(
        [mean_shard_bytes / 32, *(doc_size_bytes(text) for _, text in docs)]
    )
    assert all(abs(sum(shard) - mean_shard_bytes) <= tolerance for shard in sizes)


def test_small_duplicate_groups_are_not_split_across_shards(spark):
    docs = [(i, f"text {i % 3000}") for i in range(9000)]
    sharded_df = RangeSharder(shards=24, ranges_per_shard=8).shard_documents(
        create_docs_df(spark, docs)
    )
    shards_by_text = defaultdict(set)
    for text, shard in collect_tuples(sharded_df, "text", "shard"):
        shards_by_text[text].add(shard)
    assert {len(shard_ids) for shard_ids in shards_by_text.values()} == {1}


def test_shard_assignment_depends_on_seed_but_not_partitioning(spark):
    docs_df = create_docs_df(spark, make_skewed_docs(500))
    baseline, repartitioned, reseeded = (
        collect_tuples(
            RangeSharder(5, seed).shard_documents(df), "doc_id", "shard", "slot"
        )
        for seed, df in ((0, docs_df), (0, docs_df.repartition(9)), (1, docs_df))
    )
    assert baseline == repartitioned != reseeded


@pytest.mark.parametrize("count", [0, 200])
def test_manifest_matches_written_files_and_covers_all_rows(spark, tmp_path, count):
    docs = [(i, "word " * i) for i in range(count)]
    output_dir = tmp_path / "shards"
    sharded_df = RangeSharder(3).shard_documents(create_docs_df(spark, docs))
    written_docs = []
    for entry in write_shards(sharded_df, str(output_dir)).collect():
        file = output_dir / f"shard={entry.shard}" / entry.file
        rows = spark.read.parquet(str(file)).collect()
        assert (file.stat().st_size, len(rows)) == (entry.file_bytes, entry.rows)
        assert [row.slot for row in rows] == list(
            range(entry.first_slot, entry.last_slot + 1)
        )
        written_docs += [(row.doc_id, row.text) for row in rows]
    assert sorted(written_docs) == docs
    assert (
        spark.read.schema(sharded_df.schema).parquet(str(output_dir)).count() == count
    )
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(sharded_df, str(output_dir))
