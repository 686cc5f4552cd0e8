"""Readers for CSV, JSON Lines, Parquet, ORC and versioned tables."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from flightmill.functions.parsing import (
    lossless_parse_type,
    finite_or_null,
    parse_as,
    parse_number,
    try_cast_integral,
)
from flightmill.operators.documents import string_fields_schema
from flightmill.sources.snapshots import SnapshotTable
from flightmill.storage import find_first_file_name, is_file

COLUMNAR_FORMATS = ("parquet", "orc")
HEADER_MATCH_FIELD_COUNT = 3

# RFC 4180 quoting. Setting nullValue to a sentinel that never occurs keeps quoted empty fields as
# empty strings, while unquoted empty fields are still null. Every file's header is validated.
READ_OPTIONS = {
    "csv": {
        "header": "true",
        "escape": '"',
        "nullValue": "\0",
        "enforceSchema": "false",
    }
}


def detect_format(spark: SparkSession, path: str) -> str:
    """Detect a table's format from its file extension, defaulting to CSV."""
    suffixes = (find_first_file_name(spark, path) or "").split(".")[1:]
    return next(
        (name for name in (*COLUMNAR_FORMATS, "json") if name in suffixes), "csv"
    )


def read_table(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a file or folder, casting the columns in ``schema`` to their declared types.

    Columns are resolved by name, and CSV types are not inferred: without a schema every column is
    a string, so values round-trip unchanged. With a schema, repeated headers are dropped and
    unparseable values become null. All files in a folder must have the same header; use
    :mod:`flightmill.plans.dataset_files` for folders with mixed headers.
    """
    snapshot_table = SnapshotTable(spark, path)
    if not is_file(spark, path) and snapshot_table.version():
        return snapshot_table.visible()
    file_format = detect_format(spark, path)
    reader = spark.read.format(file_format).options(**READ_OPTIONS.get(file_format, {}))
    if schema is None:
        return reader.load(path)
    if file_format == "json":
        reader = reader.schema(get_read_schema(file_format, schema))
    return parse_rows(reader.load(path), file_format, schema)


def get_read_schema(file_format: str, schema: StructType) -> StructType:
    """Return the schema to read with before :func:`parse_rows`; text formats use all strings."""
    return (
        schema
        if file_format in COLUMNAR_FORMATS
        else string_fields_schema(schema.names)
    )


def parse_rows(df: DataFrame, file_format: str, schema: StructType) -> DataFrame:
    """Drop repeated CSV headers and cast a batch or streaming DataFrame to ``schema``.

    Headers are detected from the first few declared fields to avoid parsing the rest.
    """
    if file_format == "csv":
        column_lookup = {name.lower(): name for name in df.columns}
        header_cols = [
            column_lookup[name] for name in schema.names if name in column_lookup
        ][:HEADER_MATCH_FIELD_COUNT]
        if header_cols:
            df = df.filter(
                ~reduce(and_, (col(name).eqNullSafe(name) for name in header_cols))
            )
    return cast_to_schema(df, schema)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with schema inference, which requires an extra full scan."""
    return spark.read.options(**READ_OPTIONS["csv"]).csv(path, inferSchema=True)


def cast_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast the columns declared in ``schema``; unparseable values and NaN become null."""
    target_types = {field.name: field.dataType for field in schema}
    # Parse numeric strings in a separate projection, so that narrowing casts do not parse them again.
    numeric_exprs = {}
    for name, source_type in df.dtypes:
        target_type = target_types.get(name.lower())
        if source_type == "string" and isinstance(target_type, NumericType):
            numeric_exprs[name] = parse_number(
                col(name), lossless_parse_type(target_type)
            )
    df, cast_exprs = df.withColumns(numeric_exprs), {}
    for field in df.schema:
        target_type = target_types.get(field.name.lower())
        if target_type and (
            target_type != field.dataType or isinstance(target_type, DoubleType)
        ):
            cast_exprs[field.name] = _cast_column(
                col(field.name), field.dataType, target_type
            )
    return df.withColumns(cast_exprs)


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string, as it would appear in a CSV file."""
    non_string_cols = [name for name, dtype in df.dtypes if dtype != "string"]
    return df.withColumns({name: col(name).cast("string") for name in non_string_cols})


def _cast_column(value: Column, source_type: DataType, target_type: DataType) -> Column:
    if isinstance(source_type, StringType):
        return parse_as(value, target_type)
    if isinstance(target_type, DoubleType):
        return finite_or_null(value.try_cast(target_type))
    if isinstance(target_type, IntegralType):
        return try_cast_integral(value, target_type)
    return value.try_cast(target_type)
