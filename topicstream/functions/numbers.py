"""Numeric column expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    rint,
    try_divide,
    when,
    xxhash64,
)


def safe_ratio(numerator: Column | str, denominator: Column | int) -> Column:
    """Return ``numerator / denominator``, or 0 on division by zero or null input."""
    return coalesce(try_divide(numerator, lit(denominator)), lit(0.0))


def desc_rounded(column: str, decimals: int) -> Column:
    """Return a descending sort key on ``column`` rounded to ``decimals`` places."""
    # Spark's round goes through a decimal string, which takes longer than the sort itself.
    return rint(col(column) * 10.0**decimals).desc()


def hash_bucket(num_buckets: Column | int, *columns: Column | str) -> Column:
    """Hash ``columns`` to a deterministic, uniformly distributed bucket in ``[0, num_buckets)``."""
    return pmod(xxhash64(*columns), lit(num_buckets))


def parse_digits(text: Column) -> Column:
    """Parse a string of ASCII digits as a bigint, returning null for other input or overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast("bigint"))
