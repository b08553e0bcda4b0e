"""Read the Parquet tables in a corpus folder.

- ``documents``: doc_id, text, source and any additional columns
- ``labels``: doc_id and quality (0 or 1), for a subset of the documents
- ``benchmark``: item_id and text of the test items that must be excluded from training data
- ``pages``: page_id, url, html
- ``embeddings``: vec_id, embedding
"""

from pyspark.sql import DataFrame, SparkSession

from topicstream.sources.location import Location
from topicstream.sources.parallelism import repartition_if_needed


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, repartitioning small files to use all cores."""
    df = spark.read.parquet((Location(spark, str(folder)) / f"{name}.parquet").path)
    return repartition_if_needed(df, df.columns[0])
