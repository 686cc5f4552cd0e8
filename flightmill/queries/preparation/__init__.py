"""Queries that clean, audit, sample and replicate flights."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.jobs import preparation
from flightmill.operators import validation
from flightmill.plans import quality
from flightmill.queries.tables import export_csv, load, table_path
from flightmill.schemas import CLEAN_FLIGHT_SCHEMA
from flightmill.sources.tables import cast_to_schema
from flightmill.storage import create_temp_folder


def prepare_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and deduplicate the raw CSV flights and write the nine-column dataset as CSV."""
    raw_path = export_csv(spark, data_dir, "flights_raw")
    return preparation.prepare(spark, raw_path, create_temp_folder(spark, "clean"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count everything that cleaning drops or modifies, and profile the remaining rows."""
    raw_path = table_path(data_dir, "flights_raw")
    return preparation.report_quality(
        spark, raw_path, create_temp_folder(spark, "quality")
    )


def quarantine_rejected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine each rejected raw flight unmodified, with the first validation rule it fails."""
    raw_path = table_path(data_dir, "flights_raw")
    return preparation.quarantine(
        spark, raw_path, create_temp_folder(spark, "quarantine")
    )


def validation_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw flights remaining after each validation rule and after deduplication."""
    return quality.build_validation_funnel(
        quality.flight_ledger(load(spark, data_dir, "flights_raw"))
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the missing values in each column of the raw flights."""
    return validation.profile_nulls(load(spark, data_dir, "flights_raw"))


def duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flights; more than one variant means that their records conflict."""
    return quality.find_duplicate_flights(load(spark, data_dir, "flights_raw"))


def nested_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw 1%, 20%, 50% and 70% samples of the clean flights, each a subset of the next."""
    clean_path = export_csv(spark, data_dir, "flights_clean", keep_order=True)
    samples = preparation.cut_samples(
        spark, clean_path, create_temp_folder(spark, "samples")
    )
    return cast_to_schema(samples, CLEAN_FLIGHT_SCHEMA)


def replicate_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2x and 5x replicas of the clean flights, broken down by copy."""
    clean_path = table_path(data_dir, "flights_clean")
    return preparation.replicate(
        spark, clean_path, create_temp_folder(spark, "replicas")
    )


def publish_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full preparation job and return the row counts of its seven published datasets."""
    raw_path = export_csv(spark, data_dir, "flights_raw")
    return preparation.publish(
        spark,
        raw_path,
        create_temp_folder(spark, "datasets"),
        create_temp_folder(spark, "quality"),
    )
