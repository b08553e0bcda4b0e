"""Read and write line-delimited text files, plain or compressed."""

import re
from collections.abc import Mapping, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    lit,
    regexp_replace,
    replace,
    when,
)

from topicstream.sources.location import Location
from topicstream.sources.parallelism import repartition_if_needed

# Status of a line that passes all validation checks for its format.
ACCEPTED = "accepted"

# The lookbehind tries the second branch only once per whitespace run, keeping matching linear.
_OUTER_SPACE_PATTERN = r"(?U)\A\s++|(?<!\s)\s++\z"
_FOLDER_PREFIX = "name=@"


def read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read ``paths`` into ``raw_line``, inferring the codec from the suffix (.gz, .bz2, .zst)."""
    return repartition_if_needed(
        _scan(spark, paths).withColumnRenamed("value", "raw_line")
    )


def list_files(spark: SparkSession, paths: Sequence[str]) -> list[str]:
    """List the files that :func:`read_lines` would read, with glob characters escaped."""
    file_paths = map(unquote, _scan(spark, paths).inputFiles())
    return sorted(re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path) for path in file_paths)


def read_named_lines(
    spark: SparkSession, paths: Mapping[str, str], name_col: str
) -> DataFrame:
    """Read named paths like :func:`read_lines`, adding each line's source name as ``name_col``."""
    files = {name: _scan(spark, [path]).inputFiles() for name, path in paths.items()}
    listing = [{"file": file, name_col: name} for name in files for file in files[name]]
    schema = pa.schema({"file": pa.string(), name_col: pa.string()})
    # Safe to broadcast: one row per file, and the planner already holds the file list in memory.
    names_df = broadcast(spark.createDataFrame(pa.Table.from_pylist(listing, schema)))
    lines_df = _scan(spark, sorted(set(paths.values()))).select(
        col("value").alias("raw_line"), col("_metadata.file_path").alias("file")
    )
    # Normalize the join key: inputFiles() and _metadata format URIs without a host differently.
    file = replace("file", lit(":///"), lit(":/"))
    joined_df = lines_df.withColumn("file", file).join(
        names_df.withColumn("file", file), "file"
    )
    return repartition_if_needed(joined_df.drop("file"))


def write_named_lines(
    lines_df: DataFrame, name_col: str, folder: Location, compression: str
) -> dict[str, str]:
    """Write ``raw_line`` partitioned by ``name_col`` and return the partition paths by value."""
    # The "@" prefix keeps empty names out of Spark's default partition for nulls.
    output_df = lines_df.select("raw_line", concat(lit("@"), name_col).alias("name"))
    output_df.write.partitionBy("name").text(folder.path, compression=compression)
    return {
        unquote(child.name.removeprefix(_FOLDER_PREFIX)): child.path
        for child in folder.children()
    }


def strip_whitespace(line: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace from ``line``."""
    line = col(line) if isinstance(line, str) else line
    is_bare_object = line.startswith("{") & line.endswith("}")
    return when(is_bare_object, line).otherwise(
        regexp_replace(line, _OUTER_SPACE_PATTERN, "")
    )


def _scan(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    return spark.read.text(list(paths), lineSep="\n", recursiveFileLookup=True)
