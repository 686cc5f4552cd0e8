"""Ad hoc SQL and comparison jobs for any flight table or report."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from flightmill import schemas
from flightmill.errors import CheckFailed
from flightmill.operators.diff import diff_tables
from flightmill.sources import catalog
from flightmill.sources.sinks import write_table
from flightmill.sources.snapshots import SnapshotTable
from flightmill.sources.tables import cast_to_schema, read_csv_inferred, read_table

# Column types are consistent across all flight tables and reports.
FLIGHT_COLUMNS = schemas.build_schema(
    schemas.RAW_FLIGHT_SCHEMA,
    schemas.FLIGHT_UPDATE_SCHEMA,
    schemas.CLEAN_FLIGHT_SCHEMA,
    *schemas.REPORT_SCHEMA_BY_JOB.values(),
)


def run_sql(
    spark: SparkSession,
    sql: str,
    tables: Mapping[str, str],
    output_path: str,
    parameters: Mapping[str, Any] | None = None,
    output_format: str = "csv",
    infer_types: bool = False,
) -> DataFrame:
    """Run SQL with :name parameters over tables given as name=path, and write the result.

    Flight columns are cast to their declared types. For CSV with other columns, ``infer_types``
    enables schema inference at the cost of an extra scan.
    """
    reader = read_csv_inferred if infer_types else _read_with_known_types
    table_dfs = {name: reader(spark, path) for name, path in tables.items()}
    return write_table(
        catalog.run_sql(spark, sql, table_dfs, parameters), output_path, output_format
    )


def compare_tables(
    spark: SparkSession,
    baseline_path: str,
    candidate_path: str,
    output_path: str,
    keys: Sequence[str],
    tolerances: Mapping[str, float] | None = None,
) -> DataFrame:
    """Write the diff of two tables using per-column tolerances, and fail if they differ."""
    baseline_df = _read_with_known_types(spark, baseline_path)
    candidate_df = _read_with_known_types(spark, candidate_path)
    diff_df = write_table(
        diff_tables(baseline_df, candidate_df, keys, tolerances), output_path, "csv"
    )
    if diff_count := diff_df.count():
        raise CheckFailed(f"differences: {diff_count}; see {output_path}")
    return diff_df


def list_unused(spark: SparkSession, table_path: str, keep_versions: int = 10) -> None:
    """Print a versioned table's directories that no retained version references, for cleanup."""
    for directory in SnapshotTable(spark, table_path).unused_folders(keep_versions):
        print(directory)


def _read_with_known_types(spark: SparkSession, path: str) -> DataFrame:
    """Read a table and cast known columns to their declared types, without adding missing ones."""
    return cast_to_schema(read_table(spark, path), FLIGHT_COLUMNS)
