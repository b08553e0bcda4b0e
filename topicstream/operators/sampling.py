"""Deterministic sampling with a bounded sample size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64


def sample_by_hash(
    df: DataFrame, total_rows: int, sample_size: int, *key_cols: str
) -> DataFrame:
    """Return up to ``sample_size`` rows with the lowest hashes of ``key_cols``, in hash order.

    With only a limit, every task would send ``sample_size`` rows to a single task. Prefiltering on
    a hash threshold leaves about twice that many rows in total.
    """
    key_hash = xxhash64(*key_cols)
    candidates = df.filter(
        (key_hash / 2.0**64 + 0.5) * total_rows < 2 * sample_size + 100
    )
    return candidates.orderBy(key_hash).limit(sample_size)
