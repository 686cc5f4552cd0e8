"""Queries over the report outputs stored by previous runs."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.jobs import outputs
from flightmill.plans import stored_outputs, verification
from flightmill.queries.tables import load, table_path
from flightmill.storage import create_temp_folder


def verify_report_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the tools produced the same report for each stored batch, job and dataset."""
    lines_path = table_path(data_dir, "report_lines")
    return outputs.verify_outputs(
        spark, lines_path, create_temp_folder(spark, "verify"), must_pass=False
    )


def report_key_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report keys present in only one of two compared outputs."""
    return verification.find_key_differences(_load_aligned_outputs(spark, data_dir))


def report_cell_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells where two outputs differ by more than the rounding tolerance."""
    return verification.find_cell_differences(_load_aligned_outputs(spark, data_dir))


def first_report_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five differences of each comparison that has any."""
    return verification.first_differences(_load_aligned_outputs(spark, data_dir))


def archive_report_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all outputs and return a ten-row preview and the row count of each."""
    lines_path = table_path(data_dir, "report_lines")
    return outputs.archive_outputs(
        spark, lines_path, create_temp_folder(spark, "archive")
    )


def read_stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the complete rows of all stored outputs into typed columns."""
    return outputs.read_outputs(spark, table_path(data_dir, "report_lines"))


def audit_report_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the malformed rows, duplicate keys and sort order violations in each output."""
    return stored_outputs.audit(load(spark, data_dir, "report_lines"))


def rollup_stored_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the carriers, airports and leading causes of each stored report."""
    lines_path = table_path(data_dir, "report_lines")
    return outputs.roll_up_reports(
        spark, lines_path, create_temp_folder(spark, "overviews")
    )


def publish_current_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each configuration's latest output to a folder and compare them across tools."""
    lines_path = table_path(data_dir, "report_lines")
    runs_path = table_path(data_dir, "run_records")
    output_path = create_temp_folder(spark, "current")
    verification_path = create_temp_folder(spark, "verify")
    return outputs.publish_current_outputs(
        spark, lines_path, runs_path, output_path, verification_path, must_pass=False
    )


def _load_aligned_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load(spark, data_dir, "report_lines")
    return verification.align_outputs(lines, stored_outputs.list_outputs(lines))
