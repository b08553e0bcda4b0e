"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output and the corpus directory. Every
stage except the last preserves its input columns. Handling of nulls, duplicate rows and empty
tables is documented by the operator that each stage calls.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from topicstream.llm.decontamination import Decontaminator
from topicstream.llm.near_duplicates import JaccardJoin
from topicstream.llm.quality import drop_low_quality
from topicstream.llm.queries import MIXER, SHARDER
from topicstream.llm.sharding import write_shards
from topicstream.llm.tables import read_table
from topicstream.session import create_spark_session
from topicstream.sources.scratch import MaterializationScope, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a quality ranking model trained on the ``labels`` table."""
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group (Jaccard >= 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten consecutive words with an item in the ``benchmark`` table."""
    return Decontaminator().clean(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of words."""
    return MIXER.mix(docs).apply(docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns and sort by them."""
    return SHARDER.shard_documents(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    scope = MaterializationScope()
    for _, stage in STAGES:
        with scope.superseding():
            docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and write the shards and their manifest."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(create_spark_session("corpus pipeline"), args.corpus), args.output)


if __name__ == "__main__":
    main()
