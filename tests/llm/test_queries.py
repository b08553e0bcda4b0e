"""End-to-end tests of the predefined queries and the pipeline on sample and edge-case tables."""

import hashlib
import html
import random
import re
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import CONFLICTING_COLUMNS, make_edge_case_docs, prose, words_of
from tests.llm.test_personal_data import plain_base_spans
from tests.support.compare import assert_same_rows, collect_dicts
from topicstream.llm import queries


def read_rows_by_id(data_dir: str, table_name: str) -> dict[int, dict]:
    rows = pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    return {next(iter(row.values())): row for row in rows}


def write_corpus(corpus_dir, docs, labels, items) -> str:
    def write_table(name, rows, **column_types):
        records = [dict(zip(column_types, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, pa.schema(column_types)),
            corpus_dir / f"{name}.parquet",
        )

    extra_columns = dict.fromkeys(["source", *CONFLICTING_COLUMNS], pa.string())
    write_table("documents", docs, doc_id=pa.int64(), text=pa.string(), **extra_columns)
    write_table("labels", labels, doc_id=pa.int64(), quality=pa.int32())
    write_table("benchmark", items, item_id=pa.int64(), text=pa.string())
    return str(corpus_dir)


@pytest.mark.parametrize(
    "query", [queries.near_duplicate_groups, queries.benchmark_overlap]
)
def test_query_matches_reference_sql(spark, sample_dir, query):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{sample_dir}/{name}.parquet'"
        )
    sql_result = connection.sql(queries.get_expected_sql(query.__name__))
    expected = [dict(zip(sql_result.columns, row)) for row in sql_result.fetchall()]
    assert_same_rows(collect_dicts(query(spark, sample_dir)), expected)


def test_ngram_model_outperforms_unigram_on_held_out_documents(spark, sample_dir):
    rows = collect_dicts(queries.language_model_scores(spark, sample_dir))
    held_out_ids = {
        i
        for i in read_rows_by_id(sample_dir, "documents")
        if zlib.crc32(b"%d" % i) % 10 == 0
    }
    assert {row["doc_id"] for row in rows if row["held_out"]} == held_out_ids
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.9
    )


def test_main_text_matches_article_on_every_page(spark, sample_dir):
    pages = read_rows_by_id(sample_dir, "pages")
    rows = collect_dicts(queries.page_main_texts(spark, sample_dir))
    assert len(rows) == len(pages)
    for row in rows:
        article = re.search(
            "(?s)<article>(.*)</article>", pages[row["page_id"]]["html"]
        )[1]
        blocks = (
            " ".join(html.unescape(text).split()) for text in re.split("<.*?>", article)
        )
        assert row["text"] == "\n".join(filter(None, blocks))
        assert row["n_chars"] == len(row["text"])


def test_every_document_is_assigned_to_one_of_24_shards(spark, sample_dir):
    texts = {
        i: row["text"].encode()
        for i, row in read_rows_by_id(sample_dir, "documents").items()
    }
    rows = collect_dicts(queries.document_shards(spark, sample_dir))
    expected = [
        (i, len(text) + 8, zlib.crc32(text)) for i, text in sorted(texts.items())
    ]
    assert (
        sorted((row["doc_id"], row["size"], row["text_crc32"]) for row in rows)
        == expected
    )
    assert {row["shard"] for row in rows if row["slot"] == 0} == set(range(24))


def test_nearest_vectors_recall_is_at_least_90_percent(spark, sample_dir):
    embedding_rows = read_rows_by_id(sample_dir, "embeddings")
    vectors = {i: np.array(row["embedding"]) for i, row in embedding_rows.items()}
    ground_truth = {
        (query_id, vec_id)
        for query_id in vectors
        if query_id % 100 == 0
        for vec_id in sorted(
            vectors, key=lambda i: np.linalg.norm(vectors[i] - vectors[query_id])
        )[1:11]
    }
    rows = collect_dicts(queries.nearest_vectors(spark, sample_dir))
    assert len(
        {(row["query_id"], row["vec_id"]) for row in rows} & ground_truth
    ) >= 0.9 * len(ground_truth)


def test_quality_predictions_match_held_out_labels(spark, sample_dir):
    labels = read_rows_by_id(sample_dir, "labels")
    rows = collect_dicts(queries.quality_scores(spark, sample_dir).filter("held_out"))
    labelled_rows = [row for row in rows if row["doc_id"] in labels]
    assert (
        np.mean(
            [
                row["predicted"] == labels[row["doc_id"]]["quality"]
                for row in labelled_rows
            ]
        )
        >= 0.98
    )


def test_pii_digest_and_counts_match_base_spans(spark, sample_dir):
    docs = read_rows_by_id(sample_dir, "documents")
    for row in collect_dicts(queries.personal_data_spans(spark, sample_dir)):
        spans = plain_base_spans(docs.pop(row["doc_id"])["text"])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row["spans"].split(","))
        counts = Counter(
            {kind: row[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")}
        )
        assert counts == Counter(kind for kind, *_ in spans)
    assert not docs


def test_source_mix_samples_150_percent_of_corpus_words(spark, sample_dir):
    total_words = sum(
        len(words_of(doc["text"]))
        for doc in read_rows_by_id(sample_dir, "documents").values()
    )
    rows = collect_dicts(queries.source_mix(spark, sample_dir))
    assert sum(row["taken"] for row in rows) == pytest.approx(
        1.5 * total_words, rel=0.001
    )
    assert all(row["taken"] <= 2 * row["size"] for row in rows)


def test_pipeline_drops_only_low_quality_duplicate_and_contaminated_documents(
    spark, tmp_path
):
    rng = random.Random(11)
    clean_docs = [(i, " ".join(prose(rng, rng.randrange(100, 300)))) for i in range(60)]
    low_quality_docs = [(100 + i, "!!! ".join(prose(rng, 90))) for i in range(20)]
    benchmark_text = " ".join(prose(rng, 30))
    injected_docs = [
        (200, clean_docs[0][1]),
        (201, f"{clean_docs[1][1]} more"),
        clean_docs[2],
    ]
    injected_docs.append((202, " ".join([*prose(rng, 150), benchmark_text])))
    docs = [
        (*doc, "web") for doc in clean_docs + low_quality_docs + injected_docs
    ] + make_edge_case_docs(1000)
    labels = [(i, 1) for i in range(30)] + [(100 + i, 0) for i in range(10)]
    rows = collect_dicts(
        corpus_pipeline.run(
            spark, write_corpus(tmp_path, docs, labels, [(1, benchmark_text)])
        )
    )
    copy_counts = Counter(row["doc_id"] for row in rows if row["source"] == "web")
    assert copy_counts == dict.fromkeys(range(60), 2)
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(rows)


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).count() == 0
