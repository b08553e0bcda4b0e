"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    reverse,
    sequence,
    transform,
    when,
)

from tests.llm.corpora import (
    create_docs_df,
    sort_rows,
    make_edge_case_docs,
    prose,
    collect_tuples,
    sliding_windows,
    words_of,
)
from topicstream.llm.near_duplicates import JaccardJoin
from topicstream.session import changed_settings


def make_near_duplicate_corpus():
    """Build pairs around the threshold, an edit chain, exact duplicates and a large cluster."""
    rng = random.Random(8)

    def mutate(words, num_edits):
        words = list(words)
        for _ in range(num_edits):
            pos = rng.randrange(len(words))
            words[pos : pos + rng.randrange(2)] = prose(rng, rng.randrange(3), 30)
        return words

    footer = prose(rng, 40)
    cluster_base = prose(rng, 150)
    edit_chain = [prose(rng, 120)]
    originals = [
        prose(rng, rng.randrange(1, 200)) + footer * (i % 2) for i in range(40)
    ]
    for _ in range(25):
        edit_chain.append(mutate(edit_chain[-1], 1))
    texts = (
        originals
        + [mutate(words, rng.randrange(5)) for words in originals * 2]
        + edit_chain
    )
    texts += [mutate(cluster_base, rng.randrange(6)) for _ in range(90)] + [footer] * 20
    texts += [["a", "b"], ["A", "B"], ["a"], ["a"] * 9, ["a"] * 30]
    rng.shuffle(texts)
    docs = [(i, " ".join(words)) for i, words in enumerate(texts)]
    return [*docs, *make_edge_case_docs(1000), (None, " ".join(cluster_base))]


def reference_groups(docs, words, threshold):
    shingles = [
        set(sliding_windows(w, min(words, len(w) or 1)))
        for w in (words_of(t) for _, t in docs)
    ]
    groups = [{i} for i in range(len(docs))]
    link_counts = [0] * len(docs)
    for a, b in combinations(range(len(docs)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= Fraction(str(threshold)) * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            link_counts[a], link_counts[b] = link_counts[a] + 1, link_counts[b] + 1
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    component_ids = [
        min({docs[i][0] for i in group} - {None}, default=None) for group in groups
    ]
    return sort_rows(
        zip(
            (doc_id for doc_id, _ in docs),
            map(len, shingles),
            component_ids,
            link_counts,
        )
    )


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(3, 0.9),
        JaccardJoin(tile_weight=30_000, crowded_cell=2),
        JaccardJoin(2, 0.5),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, join):
    docs = make_near_duplicate_corpus()
    expected = reference_groups(docs, join.shingle_words, join.threshold)
    assert max(row[3] for row in expected) > 30
    assert (
        collect_tuples(join.groups(create_docs_df(spark, docs), count_links=True), "*")
        == expected
    )
    assert collect_tuples(join.groups(create_docs_df(spark, docs)), "*") == sort_rows(
        row[:3] for row in expected
    )


def test_similarity_threshold_is_inclusive(spark):
    docs = [
        (1, "a b c d e f g h i j"),
        (2, "a b c d e f g h i"),
        (3, "c d e f g h i j"),
    ]
    groups_df = JaccardJoin(1, 0.9).groups(create_docs_df(spark, docs))
    assert collect_tuples(groups_df, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (3, 3),
    ]


def test_large_clusters_and_templated_texts_avoid_pairwise_comparison(spark):
    """With 30,000 texts of each kind, pairwise comparison would need nearly a billion pairs."""
    template = lit(" ".join(f"w{i}" for i in range(45)))
    suffix_length = when(col("id") < 30_000, 1).otherwise(4)
    suffix = transform(
        sequence(lit(1), suffix_length), lambda n: concat_ws("-", "id", n)
    )
    docs_df = spark.range(60_000).select("id", concat_ws(" ", template, suffix))
    text_col = when(col("doc_id") < 30_000, col("text")).otherwise(reverse("text"))
    groups_df = JaccardJoin(3, 0.9).groups(
        docs_df.toDF("doc_id", "text").withColumn("text", text_col)
    )
    assert (
        groups_df.filter("component_id = if(doc_id < 30000, 0, doc_id)").count()
        == 60_000
    )


def test_deduplicate_keeps_one_document_per_group_and_preserves_columns(spark):
    text = " ".join(prose(random.Random(1), 200))
    expected = [(1, text), (3, "other words"), (4, None), (5, None), (None, "no id")]
    docs_df = create_docs_df(
        spark, [*expected, (2, f"{text} more"), (1, text), (6, "OTHER  words")]
    )
    deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id", "text") == sort_rows(expected)


def test_small_tables_have_bounded_file_count_regardless_of_task_count(
    spark, monkeypatch
):
    file_counts = []
    original_write = DataFrameWriter.parquet

    def write_and_count_files(writer, path):
        original_write(writer, path)
        if not {"codes", "shingles"} & set(writer._df.columns):
            file_counts.append(
                len(list(Path(path.removeprefix("file:")).glob("*.parquet")))
            )

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_files)
    texts = [" ".join(f"w{doc_id}-{pos}" for pos in range(60)) for doc_id in range(50)]
    docs_df = create_docs_df(
        spark, list(enumerate(texts + [f"{text} more" for text in texts]))
    )
    many_partitions_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with changed_settings(spark, many_partitions_conf):
        deduplicated_df = JaccardJoin().deduplicate(docs_df)
    assert collect_tuples(deduplicated_df, "doc_id") == sort_rows(
        (doc_id,) for doc_id in range(50)
    )
    assert 0 < max(file_counts) <= spark.sparkContext.defaultParallelism


def test_deduplicate_handles_empty_input(spark):
    assert JaccardJoin().deduplicate(create_docs_df(spark, [])).count() == 0
