"""Queries that load a stored table and then apply corrections, refresh it or resume a backfill."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.jobs import corrections
from flightmill.jobs.backfill import MonthlyTable, backfill
from flightmill.plans import corrections as correction_plans
from flightmill.queries.tables import load, table_path
from flightmill.storage import create_temp_folder


def merge_flight_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored clean flights after merging all corrections and late-arriving records."""
    flights_path = create_temp_folder(spark, "flights")
    corrections.store_flights(spark, table_path(data_dir, "flights_raw"), flights_path)
    updates_path = table_path(data_dir, "flight_updates")
    return corrections.merge_updates(
        spark, updates_path, flights_path, create_temp_folder(spark, "rejected")
    )


def update_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the flights that the updates would insert, delete and modify, without merging them."""
    raw = load(spark, data_dir, "flights_raw")
    updates = load(spark, data_dir, "flight_updates")
    return correction_plans.summarize_update_impact(raw, updates)


def refresh_airport_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored airport report after all corrections and flag the changed rows."""
    flights_path = create_temp_folder(spark, "flights")
    report_path = create_temp_folder(spark, "report")
    corrections.store_flights(spark, table_path(data_dir, "flights_raw"), flights_path)
    old_report = corrections.refresh_airport_report(spark, flights_path, report_path)
    corrections.merge_updates(
        spark, table_path(data_dir, "flight_updates"), flights_path
    )
    new_report = corrections.refresh_airport_report(spark, flights_path, report_path)
    return correction_plans.flag_changed_rows(old_report, new_report)


def resume_monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the control totals of a monthly backfill that is interrupted in July and resumed."""
    raw_path = table_path(data_dir, "flights_raw")
    output_path = create_temp_folder(spark, "flights")
    backfill(spark, raw_path, output_path, through_month=6)
    MonthlyTable(spark, output_path).write_month(7)
    return backfill(spark, raw_path, output_path)


def flight_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each clean flight with its validity period (SCD Type 2)."""
    raw_path = table_path(data_dir, "flights_raw")
    updates_path = table_path(data_dir, "flight_updates")
    return corrections.store_flight_history(
        spark, raw_path, updates_path, create_temp_folder(spark, "versions")
    )
