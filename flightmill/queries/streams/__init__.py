"""Queries that read a table as a stream and return the stored output once the stream finishes."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.queries.tables import table_path
from flightmill.storage import create_temp_folder
from flightmill.streaming import flights, progress, reports


def stream_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flights that pass streaming validation and deduplication."""
    raw_path = table_path(data_dir, "flights_raw")
    return flights.stream_clean_flights(
        spark,
        raw_path,
        create_temp_folder(spark, "clean"),
        create_temp_folder(spark, "quarantine"),
    )


def stream_carrier_airport_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the carrier report incrementally from a stream of clean flights."""
    clean_path = table_path(data_dir, "flights_clean")
    return reports.stream_carrier_report(
        spark, clean_path, create_temp_folder(spark, "report")
    )


def stream_airport_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport report incrementally from a stream of clean flights."""
    clean_path = table_path(data_dir, "flights_clean")
    return reports.stream_airport_report(
        spark, clean_path, create_temp_folder(spark, "report")
    )


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of valid and rejected updates, by reason."""
    updates_path = table_path(data_dir, "flight_updates")
    return flights.stream_feed_quality(
        spark, updates_path, create_temp_folder(spark, "feed")
    )


def stream_latest_flight_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reported state of each flight in the update feed."""
    updates_path = table_path(data_dir, "flight_updates")
    return flights.stream_flight_states(
        spark, updates_path, create_temp_folder(spark, "states")
    )


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the progress of each run, derived from its event log."""
    log_lines_path = table_path(data_dir, "event_log_lines")
    return progress.stream_run_progress(
        spark, log_lines_path, create_temp_folder(spark, "progress")
    )
