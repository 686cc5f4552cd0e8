"""Queries over the text files in dataset folders."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.jobs import importing, reporting
from flightmill.plans import dataset_files, reconciliation
from flightmill.queries.tables import export_dataset_folders, load, table_path
from flightmill.storage import create_temp_folder


def read_datasets_by_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed flights from all dataset folders, resolving columns by each file's header."""
    return reporting.read_dataset_folders(
        spark, export_dataset_folders(spark, data_dir)
    )


def infer_dataset_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each dataset's column types from all of its values."""
    return dataset_files.infer_schemas(load(spark, data_dir, "dataset_lines"))


def dataset_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset with its files, rows, size, scale and kind."""
    return dataset_files.catalog(load(spark, data_dir, "dataset_lines"))


def audit_dataset_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that samples are nested and replicas are exact multiples of the full dataset."""
    return dataset_files.audit_derived_datasets(load(spark, data_dir, "dataset_lines"))


def replica_report_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each replica's carrier report against the full dataset's report with scaled counts."""
    lines = load(spark, data_dir, "dataset_lines")
    flights = dataset_files.parse_flights_by_header(lines).dropna(subset="month")
    return reconciliation.diff_replica_reports(flights, lines.select("dataset"))


def import_dataset_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the datasets into a typed table and summarize the line outcomes for each file."""
    output_path = create_temp_folder(spark, "flights")
    quarantine_path = create_temp_folder(spark, "quarantine")
    lines_path = table_path(data_dir, "dataset_lines")
    return importing.import_datasets(spark, lines_path, output_path, quarantine_path)
