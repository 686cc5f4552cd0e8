"""Queries for the carrier and airport reports and the views derived from them."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.jobs import adhoc, reporting
from flightmill.plans import airport_report as airports
from flightmill.plans import carrier_report as carriers
from flightmill.plans.cleaning import deduplicate_valid_flights
from flightmill.queries.tables import (
    export_csv,
    export_dataset_folders,
    load,
    table_path,
)
from flightmill.storage import create_temp_folder

# Monthly share of late arrivals, per carrier and across all carriers.
LATE_SHARE_BY_CARRIER_SQL = """
    WITH monthly AS (
        SELECT op_unique_carrier AS carrier, month, count(*) AS arrivals,
               count(CASE WHEN arr_delay >= :late_minutes THEN 1 END) AS late_arrivals
        FROM flights
        WHERE arr_delay IS NOT NULL
        GROUP BY op_unique_carrier, month
    )
    SELECT *, late_arrivals / arrivals AS late_share,
           sum(late_arrivals) OVER same_month / sum(arrivals) OVER same_month AS month_late_share
    FROM monthly
    WINDOW same_month AS (PARTITION BY month)
"""


def carrier_airport_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flights, arrival delays, cancellation rate and active months by carrier and airport."""
    clean_path = export_csv(spark, data_dir, "flights_clean")
    return reporting.report_carriers(
        spark, clean_path, create_temp_folder(spark, "report")
    )


def carrier_route_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report flights, arrival delays, cancellation rate and active months by carrier and route."""
    clean_path = table_path(data_dir, "flights_clean")
    output_path = create_temp_folder(spark, "report")
    return reporting.report_carriers(
        spark, clean_path, output_path, by_route=True, preview_rows=0
    )


def airport_month_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report three departure-delay bands and the top three causes by airport and month."""
    clean_path = export_csv(spark, data_dir, "flights_clean")
    return reporting.report_airports(
        spark, clean_path, create_temp_folder(spark, "report")
    )


def airport_report_per_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the airport report for each dataset folder, resolving columns by header."""
    folders = export_dataset_folders(spark, data_dir)
    return reporting.report_airports_per_folder(
        spark, folders, create_temp_folder(spark, "reports")
    )


def external_table_carrier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the carrier report for each dataset folder, resolving columns by position."""
    folders = export_dataset_folders(spark, data_dir)
    return reporting.report_carriers_external(
        spark, folders, create_temp_folder(spark, "reports")
    )


def raw_to_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both reports from raw flights in one run and reconcile them per airport."""
    raw_path = table_path(data_dir, "flights_raw")
    return reporting.raw_to_reports(
        spark, raw_path, create_temp_folder(spark, "reports")
    )


def run_user_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each carrier's monthly share of late arrivals, as an example of user-supplied SQL."""
    tables = {"flights": table_path(data_dir, "flights_clean")}
    output_path = create_temp_folder(spark, "sql")
    return adhoc.run_sql(
        spark, LATE_SHARE_BY_CARRIER_SQL, tables, output_path, {"late_minutes": 15}
    )


def cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most frequent causes per airport and month, with their counts."""
    return airports.rank_causes(
        airports.count_causes(load(spark, data_dir, "flights_clean"))
    )


def leading_cause_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the airport-months in which each cause is the most frequent."""
    counts = airports.count_causes(load(spark, data_dir, "flights_clean"))
    return airports.count_leading_causes(counts)


def airport_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by total flights across all delay bands."""
    report = airports.airport_report(load(spark, data_dir, "flights_clean"))
    return airports.rank_airports_by_flights(report).drop("months")


def monthly_band_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the airport report into a monthly series per delay band."""
    return airports.band_series(
        airports.airport_report(load(spark, data_dir, "flights_clean"))
    )


def carrier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the carrier report to one row per carrier, busiest first."""
    return carriers.roll_up_by_carrier(
        carriers.carrier_report(load(spark, data_dir, "flights_clean"))
    )


def top_airports_per_carrier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each carrier's 25 busiest departure airports."""
    return carriers.top_airports(
        carriers.carrier_report(load(spark, data_dir, "flights_clean"))
    )


def delay_minutes_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum delay minutes by carrier, month and cause, since flight counts do not show severity."""
    return carriers.sum_delay_minutes_by_cause(
        deduplicate_valid_flights(load(spark, data_dir, "flights_raw"))
    )
