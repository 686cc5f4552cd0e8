"""Helpers for comparing Spark results with each other and with DuckDB."""

import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

DUCKDB_TO_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(file_pattern)).create_view(table_path.stem)
    return connection


def collect_sorted_rows(result: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Collect rows as tuples, sorted so that floating-point noise does not affect the order."""
    rows = result
    if isinstance(result, DataFrame):
        rows = zip(*(column.to_pylist() for column in result.toArrow().columns))

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            repr(value) if not isinstance(value, float) else "" for value in row
        ]
        return exact_values, [
            round(value, 6) for value in row if isinstance(value, float)
        ]

    return sorted(map(tuple, rows), key=sort_key)


def assert_same_rows(actual: DataFrame, expected: DataFrame | Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, with a 1e-9 float tolerance."""
    actual_rows = collect_sorted_rows(actual)
    expected_rows = collect_sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} != {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``actual`` has the same columns, types and rows as DuckDB's result for ``sql``."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            DUCKDB_TO_SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        expected_dtypes = list(zip(expected.columns, spark_types))
        assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"
        assert_same_rows(actual, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan of ``df`` as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
