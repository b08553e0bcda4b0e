"""Binary search over an array column, using only built-in Spark functions."""

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, when


def binary_search_floor(bounds: Column, value: Column, length: int) -> Column:
    """Return the index of the last of ``length`` ascending ``bounds`` <= ``value``, or else 0."""

    def advance(low: Column, stride: Column) -> Column:
        return when(get(bounds, low + stride) <= value, low + stride).otherwise(low)

    strides = [1 << power for power in reversed(range(length.bit_length()))]
    return aggregate(lit(strides), lit(0), advance)
