"""Rankings and running aggregates that never sort a whole table or a skewed group in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    sequence,
    spark_partition_id,
)

from topicstream.sources.scratch import materialize_with_metrics

SortOrder = Sequence[Column | str]


def top_per_group(
    df: DataFrame, group_col: str, order: SortOrder, count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``count`` rows
    for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(group_col).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= count)


def top_overall(df: DataFrame, order: SortOrder, count: int) -> DataFrame:
    """Return the global top ``count`` rows, with a 1-based rank in ``place``.

    No task receives more than ``count`` rows from any other task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(spark_partition_id()).orderBy(*order)
    )
    return df.orderBy(*order).limit(count).withColumn("place", row_number)


def number_rows(df: DataFrame, order: SortOrder, output_col: str) -> DataFrame:
    """Add a global 1-based row number according to ``order``, which must have no ties."""
    counted = with_preceding_aggregate(df, order, lit(1), F.sum, output_col)
    return counted.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def with_preceding_aggregate(
    df: DataFrame,
    order: SortOrder,
    value: Column,
    agg_func: Callable[[str], Column],
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the sum, minimum or maximum of ``value`` over all preceding rows.

    Rows are range-partitioned by ``order``, which must have no ties. Each partition is scanned
    independently, starting from a prefix row that holds the aggregate of all earlier partitions.
    The first row overall gets null.
    """
    partitioned, metrics = materialize_with_metrics(
        df.repartitionByRange(*order).withColumns(
            {"_range": spark_partition_id(), "_value": value, "_own": lit(True)}
        ),
        last_range=coalesce(F.max("_range"), lit(0)),
    )
    later_ranges = sequence(col("_range") + 1, lit(metrics["last_range"]))
    prefix_rows = (
        partitioned.filter(col("_range") < metrics["last_range"])
        .groupBy("_range")
        .agg(agg_func("_value").alias("_value"))
        .withColumn("_range", explode(later_ranges))
        .groupBy("_range")
        .agg(agg_func("_value").alias("_value"), lit(False).alias("_own"))
    )
    preceding_window = (
        Window.partitionBy("_range")
        .orderBy("_own", *order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partitioned.unionByName(prefix_rows, allowMissingColumns=True)
        .withColumn(output_col, agg_func("_value").over(preceding_window))
        .filter("_own")
        .drop("_range", "_value", "_own")
    )
