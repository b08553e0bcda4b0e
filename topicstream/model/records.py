"""Deduplicate messages, which can be delivered more than once, with one record per delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def deduplicate_messages(records: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns of the earliest record for each ``message_id``."""
    earliest_record = F.min(
        struct("received_at", "record_id", struct(*columns).alias("own"))
    )
    deduplicated_df = records.groupBy("message_id").agg(earliest_record.alias("first"))
    return deduplicated_df.select("message_id", "first.own.*")
