"""Helpers for DataFrames of unordered pairs stored in the columns ``first`` and ``second``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, inline, struct

from topicstream.operators.joins import join_lookup


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, with ``first`` and ``second`` as the leading columns."""
    passthrough_cols = [
        name for name in pairs.columns if name not in ("first", "second")
    ]
    swapped = struct(col("second").alias("first"), col("first").alias("second"))
    return pairs.select(
        inline(array(struct("first", "second"), swapped)), *passthrough_cols
    )


def join_pair_values(
    pairs: DataFrame, values: DataFrame, key_col: str, value_col: str
) -> DataFrame:
    """Add ``first_<value_col>`` and ``second_<value_col>`` from a table unique on ``key_col``."""
    for side in ("first", "second"):
        lookup = values.select(
            col(key_col).alias(side), col(value_col).alias(f"{side}_{value_col}")
        )
        pairs = join_lookup(pairs, lookup, side)
    return pairs
