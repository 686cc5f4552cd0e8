"""Strict parsing of JSON documents in a string column; the entire string must be well-formed.

Fields are read as strings and cast afterwards, so one unparseable field does not invalidate its
document.
"""

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    schema_of_variant,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from flightmill.functions.parsing import parse_as
from flightmill.operators.execution import with_column_once

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
SENTINEL = f"marker_{uuid.uuid4().hex}"


def string_fields_schema(names: Iterable[str]) -> StructType:
    """Build a schema that reads the named fields as strings, regardless of their JSON type."""
    return StructType([StructField(name, StringType()) for name in names])


def value_fields_schema(names: Iterable[str]) -> StructType:
    """Build a schema of variant fields, which preserve their JSON type for :func:`parse_value`."""
    return StructType([StructField(name, VariantType()) for name in names])


def parse_value(value: Column, kind: DataType) -> Column:
    """Parse a JSON string, number or boolean as ``kind``; return null for an object or array."""
    text = value.try_cast("string")
    is_nested = text.rlike(r"\A[{\[]") & (schema_of_variant(value) != "STRING")
    return when(~is_nested, parse_as(text, kind))


def with_parsed_json(
    df: DataFrame, name: str, text: Column, schema: DataType
) -> DataFrame:
    """Add a column with ``text`` parsed as exactly one JSON value of ``schema``, or null if invalid.

    ``from_json`` alone ignores content after the first value and tolerates some syntax errors. The
    text is therefore wrapped in an array, followed by a sentinel, and that array must parse without
    errors into just those two elements. The sentinel and the array use a random field name, so the
    input cannot spoof them.
    """
    is_array = isinstance(schema, ArrayType)
    record_schema = StructType(
        [
            *(schema.elementType if is_array else schema),
            *string_fields_schema([SENTINEL]),
        ]
    )
    sentinel_json = f'[{{"{SENTINEL}":1}}]' if is_array else f'{{"{SENTINEL}":1}}'
    wrapper_type = ArrayType(ArrayType(record_schema) if is_array else record_schema)
    envelope = from_json(
        concat(lit(f'{{"{SENTINEL}":['), text, lit(f",{sentinel_json}]}}")),
        string_fields_schema(["corrupt"]).add(SENTINEL, wrapper_type),
        STRICT_JSON_OPTIONS,
    )
    values = col("_envelope")[SENTINEL]
    sentinel_record = get(get(values, 1), 0) if is_array else get(values, 1)
    is_fully_parsed = isnull("_envelope.corrupt") & isnotnull(sentinel_record[SENTINEL])
    document = when(is_fully_parsed, get(values, 0))
    parsed_df = with_column_once(df.withColumn("_envelope", envelope), name, document)
    return parsed_df.drop("_envelope")
