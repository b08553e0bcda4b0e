"""Explode array columns into rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode_outer


def explode_words(texts: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode the ``words`` array into one row per ``word``, keeping ``passthrough_cols``.

    With a plain explode, Spark infers a filter on the array and pushes it down to the scan, which
    tokenizes every text three times. ``explode_outer`` avoids the inferred filter.
    """
    return texts.select(*passthrough_cols, explode_outer("words").alias("word")).dropna(
        subset="word"
    )
