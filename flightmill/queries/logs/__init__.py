"""Queries over event logs and console logs."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.jobs import logs
from flightmill.plans import console_logs, event_logs
from flightmill.queries.tables import load, table_path
from flightmill.storage import create_temp_folder


def event_log_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each completed Spark stage with its job, timings and I/O metrics."""
    lines_path = table_path(data_dir, "event_log_lines")
    return logs.extract_spark_stages(
        spark, lines_path, create_temp_folder(spark, "stages")
    )


def event_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the duration, jobs, stages, tasks and I/O totals of each Spark run."""
    return event_logs.run_summaries(load(spark, data_dir, "event_log_lines"))


def full_scan_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stages that scan most of a run's input, to show how often a job rereads it."""
    lines = load(spark, data_dir, "event_log_lines")
    return event_logs.find_full_scans(lines, load(spark, data_dir, "run_records"))


def stage_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each Spark run's time into startup, stages, gaps between stages and shutdown."""
    return event_logs.compute_run_time_breakdown(
        load(spark, data_dir, "event_log_lines")
    )


def mapreduce_log_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each MapReduce stage with its task counts, timings, I/O metrics and status."""
    lines_path = table_path(data_dir, "run_log_lines")
    return logs.extract_mapreduce_stages(
        spark, lines_path, create_temp_folder(spark, "stages")
    )


def mapreduce_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the statement timings, stage count and I/O totals of each Hive run."""
    return console_logs.summarize_mapreduce_runs(load(spark, data_dir, "run_log_lines"))


def search_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's last 500 console lines that mention an error, excluding log noise."""
    return console_logs.search(load(spark, data_dir, "run_log_lines"), "error")


def log_tails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's last 60 console lines, including log noise."""
    return console_logs.search(
        load(spark, data_dir, "run_log_lines"), hide_noise=False, tail=60
    )


def failed_run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each failed run with the last error in its console log."""
    return console_logs.extract_failed_run_errors(
        load(spark, data_dir, "run_records"), load(spark, data_dir, "run_log_lines")
    )
