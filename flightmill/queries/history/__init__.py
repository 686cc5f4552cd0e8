"""Queries that build and browse the run history."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.jobs import history
from flightmill.plans import run_history
from flightmill.plans.benchmarks import CURRENT_DATA_SINCE
from flightmill.queries.tables import load, table_path
from flightmill.schemas import CONFIGURATION_KEY
from flightmill.storage import create_temp_folder

RUN_IDENTITY_COLUMNS = ("run_id", "batch_id", "started_at", *CONFIGURATION_KEY)


def load_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the runs from all readable record files and append the imported timings."""
    files_path = table_path(data_dir, "run_files")
    timings_path = table_path(data_dir, "imported_timings")
    return history.read_history(spark, files_path, timings_path).select(
        *RUN_IDENTITY_COLUMNS,
        "repetition",
        "status",
        "return_code",
        "wall_seconds",
        "engine_seconds",
        "input_bytes",
        "input_mib",
        "output_rows",
        "shuffle_write_bytes",
        "hdfs_read_bytes",
        "git_commit",
        "imported",
    )


def load_stage_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stages from all readable stage files into one timeline table."""
    return history.read_stages(spark, table_path(data_dir, "run_files"))


def complete_run_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's metrics, extracted from its logs where available."""
    enriched_runs = history.complete_records(
        spark,
        table_path(data_dir, "run_records"),
        table_path(data_dir, "event_log_lines"),
        table_path(data_dir, "run_log_lines"),
        create_temp_folder(spark, "records"),
    )
    return enriched_runs.select(
        "run_id",
        "tool",
        "from_logs",
        "wall_seconds",
        "engine_seconds",
        "overhead_seconds",
        "query_seconds",
        "n_jobs",
        "n_stages",
        "n_tasks",
        "input_bytes_read",
        "shuffle_read_bytes",
        "shuffle_write_bytes",
        "executor_run_seconds",
        "gc_seconds",
        "hdfs_read_bytes",
        "hdfs_write_bytes",
    )


def merge_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the copied record files into the history and return each run with its merge action."""
    files_path = table_path(data_dir, "run_files")
    records_path = table_path(data_dir, "run_records")
    return history.merge_run_files(
        spark, files_path, create_temp_folder(spark, "history"), records_path
    ).select(
        "run_id",
        "action",
        *RUN_IDENTITY_COLUMNS[1:],
        "status",
        "wall_seconds",
        "engine_seconds",
        "input_bytes",
        "git_commit",
    )


def enrich_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the dataset scale, display labels, input MiB and overhead of each run."""
    return run_history.enrich(load(spark, data_dir, "run_records")).select(
        "run_id",
        "dataset_percent",
        "dataset_label",
        "tool_label",
        "input_mib",
        "overhead_seconds",
    )


def export_selected_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export successful SQL and Hive cluster runs of the airport report at full size or larger."""
    return history.export_runs(
        spark,
        table_path(data_dir, "run_records"),
        create_temp_folder(spark, "runs"),
        envs=["yarn", "aws"],
        jobs=["job_2"],
        tools=["spark-sql", "hive"],
        datasets=["flights_cleaned", "flights_x2", "flights_x5"],
        statuses=[run_history.OK],
        since=CURRENT_DATA_SINCE,
        skip_batch_prefix=run_history.EXPERIMENT_PREFIX,
    )


def unrecorded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that have logs but no record, because they are still in progress or were lost."""
    return run_history.find_unrecorded_runs(
        load(spark, data_dir, "run_records"),
        load(spark, data_dir, "run_log_lines"),
        load(spark, data_dir, "event_log_lines"),
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each batch's successful runs, start and end time, and flag the latest batch."""
    return run_history.summarize_batches(load(spark, data_dir, "run_records"))


def latest_run_per_configuration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run of each configuration with its status."""
    return run_history.get_latest_runs(load(spark, data_dir, "run_records")).select(
        *CONFIGURATION_KEY,
        "run_id",
        "batch_id",
        "started_at",
        "status",
        "wall_seconds",
        "output_rows",
        "output_path",
        "git_commit",
    )


def runs_beside_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each successful run with the mean wall time of its configuration."""
    return run_history.with_configuration_mean(load(spark, data_dir, "run_records"))
