"""Jobs that write the carrier and airport reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from flightmill.errors import CheckFailed
from flightmill.operators.execution import materialize
from flightmill.operators.ranking import Order
from flightmill.plans import cleaning, dataset_files
from flightmill.plans.airport_report import AIRPORT_MONTH_KEYS, airport_report
from flightmill.plans.carrier_report import (
    CARRIER_AIRPORT_KEYS,
    CARRIER_ROUTE_KEYS,
    carrier_report,
    report_sort_order,
)
from flightmill.plans.reconciliation import reconcile, find_unreconciled_airports
from flightmill.schemas import CLEAN_FLIGHT_SCHEMA, DATASET_FILE_KEY, RAW_FLIGHT_SCHEMA
from flightmill.sources import archives, catalog
from flightmill.sources.sinks import sort_for_write, write_report, write_table
from flightmill.sources.tables import read_table
from flightmill.storage import join_path

PREVIEW_ROWS = 10

# An empty partition value is read back as null.
UNNAMED_DATASET = {"dataset": ""}


def report_carriers(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    by_route: bool = False,
    preview_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Write flight counts, arrival delays and cancellations per carrier and airport or route."""
    group_keys = CARRIER_ROUTE_KEYS if by_route else CARRIER_AIRPORT_KEYS
    report = carrier_report(
        read_table(spark, input_path, CLEAN_FLIGHT_SCHEMA), group_keys
    )
    return _write_and_preview(
        report, output_path, report_sort_order(group_keys), preview_rows
    )


def report_airports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    preview_rows: int = PREVIEW_ROWS,
) -> DataFrame:
    """Write delay bands and the most frequent causes per airport and month."""
    report = airport_report(read_table(spark, input_path, CLEAN_FLIGHT_SCHEMA))
    return _write_and_preview(report, output_path, AIRPORT_MONTH_KEYS, preview_rows)


def read_dataset_folders(spark: SparkSession, root: str) -> DataFrame:
    """Read typed flights from all dataset folders in ``root``, using each file's own header."""
    lines = archives.scan_lines(spark, root, DATASET_FILE_KEY)
    return dataset_files.parse_flights_by_header(lines, archives.POSITION_COLUMN)


def report_airports_per_folder(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Write the airport report for every dataset folder, tolerating unparseable values."""
    flights = read_dataset_folders(spark, input_path).filter(isnotnull("month"))
    report = airport_report(flights, ["dataset", *AIRPORT_MONTH_KEYS])
    return write_report(report, output_path, AIRPORT_MONTH_KEYS, ["dataset"]).fillna(
        UNNAMED_DATASET
    )


def report_carriers_external(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    table: str = "flightmill_datasets",
) -> DataFrame:
    """Write the headerless carrier report for every dataset folder, using external tables.

    Columns are resolved by position. All folders form one table, so they are read in a single scan.
    """
    fields = dataset_files.POSITIONAL_FIELDS
    with catalog.external_text_table(spark, table, input_path, fields) as external_df:
        raw = external_df.select(*fields, f"_metadata.{archives.FILE_PATH_COLUMN}")
        flights = dataset_files.parse_flights_by_position(
            archives.with_partition_columns(raw, input_path, DATASET_FILE_KEY)
        )
        report = carrier_report(flights, ["dataset", *CARRIER_AIRPORT_KEYS])
        sorted_report = sort_for_write(report, report_sort_order(), ["dataset"])
        saved_report = catalog.overwrite_external_table(
            sorted_report, f"{table}_report", output_path, "dataset"
        )
    return saved_report.fillna(UNNAMED_DATASET)


def raw_to_reports(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Clean raw flights, write both reports, and fail if their per-airport flight counts differ."""
    raw = read_table(spark, input_path, RAW_FLIGHT_SCHEMA)
    cleaned = write_table(
        cleaning.clean_flights(raw), join_path(output_path, "flights"), "parquet"
    )
    carriers = write_report(
        carrier_report(cleaned),
        join_path(output_path, "carrier_report"),
        report_sort_order(),
    )
    airports = write_report(
        airport_report(cleaned),
        join_path(output_path, "airport_report"),
        AIRPORT_MONTH_KEYS,
    )
    reconciliation = materialize(reconcile(cleaned, carriers, airports))
    if mismatch := find_unreconciled_airports(reconciliation).first():
        raise CheckFailed(
            f"the reports disagree on an airport's flights: {mismatch.asDict()}"
        )
    return reconciliation


def _write_and_preview(
    report: DataFrame, path: str, sort_order: Order, preview_rows: int
) -> DataFrame:
    """Write a report, then show its first rows from the saved file to avoid recomputing it."""
    saved_report = write_report(report, path, sort_order)
    if preview_rows:
        saved_report.orderBy(*sort_order).show(preview_rows, truncate=False)
    return saved_report
