"""Strict JSON parsing.

By default ``from_json`` ignores trailing content, accepts single quotes and coerces numbers and
objects into string fields. Archive lines need stricter validation, so each input is parsed as the
first element of an array whose second element, a sentinel, is only reached if the input is one
complete value. Strings are prefixed with a marker before parsing to distinguish ``"5"`` from ``5``.

The variant type also preserves JSON types, but Spark 4.1 decodes its strings with the JVM's default
charset, which corrupts non-ASCII text on executors without a UTF-8 locale.
"""

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    concat,
    exists,
    explode,
    explode_outer,
    from_json,
    get,
    lit,
    map_entries,
    map_from_arrays,
    map_keys,
    map_values,
    regexp_replace,
    size,
    struct,
    substr,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}
# Key of the wrapper array and its sentinel. Random, so input cannot close the array and forge it.
_SENTINEL = f"seal_{secrets.token_hex(6)}"
_STRING_MARKER = "@"
# The closing quote is optional so that a truncated string is scanned only once.
_STRING_PATTERN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'

# Placeholder type for a leaf of either type. Parsed as a struct of ``string`` and ``integer``.
STRING_OR_INTEGER = NullType()


def with_json_object(
    df: DataFrame, text: Column, schema: StructType, output_col: str
) -> DataFrame:
    """Parse ``text`` with ``schema`` into ``output_col``; null unless it is exactly one JSON object.

    Fields that are missing or have the wrong JSON type become null without invalidating the object.
    Leaves of ``schema`` must be strings, bigints or :data:`STRING_OR_INTEGER`.
    """

    def parse(source: Column, fields: StructType) -> Column:
        return _parse_in_envelope(
            source, _to_marked_schema(fields).add(_SENTINEL, LongType())
        )

    marked_text = regexp_replace(text, _STRING_PATTERN, f'"{_STRING_MARKER}$1')
    envelope = col("_envelope")
    # Spark reports schema mismatches and syntax errors the same way, and continues after both.
    # Reparsing the few rejected records with an empty schema distinguishes the two.
    is_valid = (
        envelope["rejected"].isNull() | parse(text, StructType())["rejected"].isNull()
    )
    # A generator blocks predicate pushdown, which would duplicate the parse in later filters.
    json_object = explode_outer(when(is_valid, _unwrap_envelope(envelope)))
    parsed = df.withColumn("_envelope", parse(marked_text, schema)).withColumn(
        output_col, json_object
    )
    return parsed.withColumn(output_col, _cast_to_type(col(output_col), schema)).drop(
        "_envelope"
    )


def with_json_entries(
    df: DataFrame, text: Column, value_type: DataType, output_col: str
) -> DataFrame:
    """Parse a JSON object of numeric values into a ``(key, value)`` array in ``output_col``.

    Rows with any other content are dropped. For duplicate keys, the last value is kept.
    """
    envelope = col("_envelope")
    parsed = df.withColumn(
        "_envelope", _parse_in_envelope(text, MapType(StringType(), value_type))
    )
    valid_maps = when(envelope["rejected"].isNull(), _unwrap_envelope(envelope))
    has_null = exists(map_values(output_col), lambda value: value.isNull())
    return (
        parsed.withColumn(output_col, explode(valid_maps))
        .filter(~has_null)
        .withColumn(output_col, _deduplicate_keys(col(output_col)))
        .drop("_envelope")
    )


def to_ordered_json(keys: Column, values: Column) -> Column:
    """Serialize ``keys`` and ``values`` as a JSON object, preserving key order."""
    return to_json(map_from_arrays(keys, values))


def _parse_in_envelope(text: Column, value_type: DataType) -> Column:
    schema = (
        StructType().add(_SENTINEL, ArrayType(value_type)).add("rejected", StringType())
    )
    wrapped = concat(lit(f'{{"{_SENTINEL}":['), text, lit(f',{{"{_SENTINEL}":1}}]}}'))
    return from_json(wrapped, schema, _OPTIONS)


def _unwrap_envelope(envelope: Column) -> Column:
    """Return the parsed value as a single-element array, or null if no sentinel follows it."""
    values = envelope[_SENTINEL]
    return when(get(values, 1)[_SENTINEL].isNotNull(), F.slice(values, 1, 1))


def _to_marked_schema(data_type: DataType) -> DataType:
    """Build the schema for marked text: prefixed field names, string leaves and array elements."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(
                    _STRING_MARKER + field.name, _to_marked_schema(field.dataType)
                )
                for field in data_type
            ]
        )
    return ArrayType(StringType()) if isinstance(data_type, ArrayType) else StringType()


def _cast_to_type(raw: Column, data_type: DataType) -> Column:
    match data_type:
        case StructType(fields=fields):
            columns = (
                _cast_to_type(raw[_STRING_MARKER + f.name], f.dataType).alias(f.name)
                for f in fields
            )
            return when(raw.isNotNull(), struct(*columns))
        case ArrayType(elementType=element_type):
            elements = _parse_elements(raw, element_type)
            return transform(
                elements, lambda element: _cast_to_type(element, element_type)
            )
        case StringType():
            return when(raw.startswith(_STRING_MARKER), substr(raw, lit(2)))
        case LongType():
            return raw.try_cast(data_type)
    if data_type != STRING_OR_INTEGER:
        raise TypeError(f"cannot read a field as {data_type.simpleString()}")
    string = _cast_to_type(raw, StringType())
    integer = _cast_to_type(raw, LongType())
    return struct(string.alias("string"), integer.alias("integer"))


def _parse_elements(elements: Column, data_type: DataType) -> Column:
    """Parse each object in an array separately, so an invalid element does not affect the rest."""
    if not isinstance(data_type, StructType):
        return elements
    schema = _to_marked_schema(data_type)
    return transform(
        elements, lambda text: when(text.startswith("{"), from_json(text, schema))
    )


def _deduplicate_keys(map_col: Column) -> Column:
    keys = map_keys(map_col)
    entries = map_entries(map_col)

    def is_last_occurrence(entry: Column, position: Column) -> Column:
        return ~array_contains(F.slice(keys, position + 2, size(keys)), entry["key"])

    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, F.filter(entries, is_last_occurrence)).otherwise(
        entries
    )
