"""Queries that run each corpus operator, with production settings, on a corpus directory."""

from collections.abc import Sequence
from importlib import resources
from itertools import cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    transform,
    xxhash64,
    zeroifnull,
)

from topicstream.llm.decontamination import Decontaminator
from topicstream.llm.language_model import score_texts
from topicstream.llm.main_text import train_default_tree, extract_main_text
from topicstream.llm.mixing import Mixer
from topicstream.llm.near_duplicates import JaccardJoin
from topicstream.llm.personal_data.model import SpanClassifier
from topicstream.llm.personal_data.rules import RULES
from topicstream.llm.quality import rank_quality
from topicstream.llm.repeats import remove_repeated_passages
from topicstream.llm.sharding import RangeSharder, document_bytes
from topicstream.llm.tables import read_table
from topicstream.llm.vector_search import VectorIndex


def _round_robin_weights(sources: Sequence[str | None]) -> list[int]:
    return list(islice(cycle((3, 1, 2)), len(sources)))


SHARDER = RangeSharder(shards=24)
MIXER = Mixer(_round_robin_weights, budget=1.5, max_epochs=2, shards=SHARDER.shards)


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on a 90% split."""
    scores = score_texts(read_table(spark, sf_dir, "documents"), trains=_fold(10) != 0)
    return scores.select(
        "doc_id",
        (~col("trains")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "perplexity",
    )


def page_main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each web page's main text, dropping menus, adverts, comments and markup."""
    text = extract_main_text(col("html"), train_default_tree())
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id", "url", text.alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("bigint"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards of nearly equal size in bytes."""
    records = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        document_bytes(col("text")).alias("size"),
        zeroifnull(crc32(col("text").cast("binary"))).alias("text_crc32"),
        lit("bytes").alias("law"),
        xxhash64("text").alias("group"),
    )
    assignments = SHARDER.assign(records, col("group"), col("doc_id"), col("size"))
    return assignments.drop("group").withColumn("grown_shard", lit(None).cast("int"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of each embedding whose id is a multiple of 100."""
    vectors = read_table(spark, sf_dir, "embeddings")
    index = VectorIndex.build(vectors)
    return index.search(
        vectors.filter(col("vec_id") % 100 == 0), 10, index.calibrate(10)
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also appear in an earlier document."""
    deduplicated = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    span_cols = ("repeated_spans", "removed_spans")
    return deduplicated.withColumns(
        {name: _format_spans(col(name), "start", "end") for name in span_cols}
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on two thirds of the labels."""
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    held_out = _fold(3) == 1
    _, scores = rank_quality(docs, labels.filter(~held_out))
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted)


def personal_data_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the base spans."""
    docs = read_table(spark, sf_dir, "documents")
    detections = docs.select(
        "doc_id", SpanClassifier.train(docs).spans(col("text")).alias("found")
    )
    base_spans = F.filter("found", lambda span: span["base"])

    def count_base_spans(kind: str) -> Column:
        return size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    return detections.select(
        "doc_id",
        *(
            count_base_spans(rule.kind).alias(f"n_{rule.kind}")
            for rule in RULES
            if rule.binding
        ),
        sha2(_format_spans(base_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(col("found"), "kind", "start", "end").alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.9 on 3-word shingles."""
    docs = read_table(spark, sf_dir, "documents")
    return JaccardJoin(shingle_words=3, threshold=0.9).groups(docs)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled per document for a mix 1.5 times the corpus size."""
    mix = MIXER.mix(read_table(spark, sf_dir, "documents"))
    pieces = _format_spans(col("pieces"), "shard", "start", "end").alias("pieces")
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", pieces
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item."""
    docs, items = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    overlap = Decontaminator().overlap(docs, items)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def get_expected_sql(name: str) -> str:
    """Load the DuckDB SQL that computes the expected rows of query ``name`` from the corpus."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _fold(num_folds: int) -> Column:
    """Assign a fold from the CRC32 of the document id, so other systems can reproduce the split."""
    return crc32(col("doc_id").cast("string").cast("binary")) % num_folds


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's ``fields`` with colons."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[name] for name in fields))
    )
    return array_join(formatted, ",")
