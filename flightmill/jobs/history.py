"""Jobs that build, merge and export the run history."""

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from flightmill.functions import naming
from flightmill.jobs.logs import RUN_KEYS
from flightmill.operators.execution import materialize
from flightmill.plans import (
    console_logs,
    event_logs,
    run_history,
    run_records,
    run_statistics,
)
from flightmill.schemas import (
    CONFIGURATION_KEY,
    IMPORTED_TIMING_SCHEMA,
    RUN_RECORD_SCHEMA,
)
from flightmill.sources.archives import read_lines, read_whole_files
from flightmill.sources.sinks import write_report, write_table
from flightmill.sources.snapshots import SnapshotTable, compute_bucket_count
from flightmill.sources.tables import read_table
from flightmill.storage import replace_folder, list_visible_names

EXPORTED_COLUMNS = (
    "run_id",
    "batch_id",
    "started_at",
    *CONFIGURATION_KEY,
    "repetition",
    "wall_seconds",
    "engine_seconds",
    "input_bytes",
)


def read_run_files(spark: SparkSession, path: str, file_name: str) -> DataFrame:
    """Read run files from a table, or read ``file_name`` from each run's directory."""
    return read_whole_files(spark, path, ["run_id", "file_name"], file_name)


def read_history(spark: SparkSession, files_path: str, timings_path: str) -> DataFrame:
    """Union the parseable run records with imported timings and add display columns."""
    records_df = run_records.parse_records(
        read_run_files(spark, files_path, run_records.RECORD_FILE)
    )
    timings_df = read_table(spark, timings_path, IMPORTED_TIMING_SCHEMA)
    return run_history.enrich(
        run_history.union_imported_timings(records_df, timings_df)
    )


def read_stages(spark: SparkSession, path: str) -> DataFrame:
    """Read the stages from all parseable stage files."""
    return run_records.parse_stages(
        read_run_files(spark, path, run_records.STAGES_FILE)
    )


def load_history(
    spark: SparkSession, input_path: str, timings_path: str, output_path: str
) -> DataFrame:
    """Load run record files and imported timings into a Parquet table, skipping corrupt files."""
    return write_table(
        read_history(spark, input_path, timings_path), output_path, "parquet"
    )


def load_stages(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Load stage files in either supported schema into a Parquet table, skipping corrupt files."""
    return write_table(read_stages(spark, input_path), output_path, "parquet")


def complete_records(
    spark: SparkSession,
    input_path: str,
    event_logs_path: str,
    console_logs_path: str,
    output_path: str,
    event_pattern: str = "*",
    console_pattern: str = "*",
) -> DataFrame:
    """Enrich run records with log metrics and write them as JSON, including null fields.

    The output path may equal the input path. Existing output stays in place until the new records
    are written, then moves to a sibling backup directory ending in ``.previous``.
    """
    enriched_df = run_records.enrich_with_log_metrics(
        read_table(spark, input_path, RUN_RECORD_SCHEMA),
        event_logs.run_summaries(
            read_lines(spark, event_logs_path, RUN_KEYS, event_pattern)
        ),
        console_logs.summarize_mapreduce_runs(
            read_lines(spark, console_logs_path, RUN_KEYS, console_pattern)
        ),
    )
    if not list_visible_names(spark, output_path):
        return write_table(enriched_df, output_path, "json")
    staging_path = f"{output_path.rstrip('/')}.{uuid.uuid4().hex}"
    write_table(enriched_df, staging_path, "json")
    replace_folder(
        spark, staging_path, output_path, previous=f"{staging_path}.previous"
    )
    return spark.read.schema(enriched_df.schema).json(output_path)


def merge_run_files(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    initial_path: str | None = None,
) -> DataFrame:
    """Upsert records from copied run files into a versioned history table.

    If the table does not exist, it is bootstrapped from ``initial_path``. It is partitioned by day
    and bucket, and only partitions with changed records are rewritten.
    """
    table = SnapshotTable(spark, table_path)
    if initial_path and not table.version():
        initial_df = read_table(spark, initial_path, RUN_RECORD_SCHEMA).select(
            *RUN_RECORD_SCHEMA.names
        )
        table.overwrite(
            initial_df,
            naming.run_partition_expr(
                compute_bucket_count(initial_df, naming.RUN_DAY_SQL)
            ),
        )
    files_df = read_run_files(spark, input_path, run_records.RECORD_FILE)
    incoming_df = materialize(run_records.parse_records(files_df))
    existing_df = table.read_parts(table.parts_of(incoming_df))
    table.merge(run_records.find_changed_records(existing_df, incoming_df), RUN_KEYS)
    return run_records.with_merge_actions(table.read(), existing_df, incoming_df)


def export_runs(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    envs: Sequence[str] | None = None,
    jobs: Sequence[str] | None = None,
    tools: Sequence[str] | None = None,
    datasets: Sequence[str] | None = None,
    batches: Sequence[str] | None = None,
    statuses: Sequence[str] | None = None,
    since: datetime | None = None,
    skip_batch_prefix: str | None = None,
) -> DataFrame:
    """Export the runs matching the given filters as CSV, newest first."""
    filtered_df = run_history.filter_runs(
        read_table(spark, input_path, RUN_RECORD_SCHEMA),
        since,
        skip_batch_prefix,
        env=envs,
        job=jobs,
        tool=tools,
        dataset=datasets,
        batch_id=batches,
        status=statuses,
    )
    sorted_df = filtered_df.select(*EXPORTED_COLUMNS).orderBy(
        desc("started_at"), desc("run_id")
    )
    return write_table(sorted_df, output_path, "csv")


def summarize_runs(
    spark: SparkSession, input_path: str, timings_path: str, output_path: str
) -> DataFrame:
    """Write runtime statistics for each configuration to a single CSV file."""
    history_df = run_history.union_imported_timings(
        read_table(spark, input_path, RUN_RECORD_SCHEMA),
        read_table(spark, timings_path, IMPORTED_TIMING_SCHEMA),
    )
    sort_columns = ["job", "tool", "dataset_percent", "dataset", "env"]
    return write_report(
        run_statistics.compute_configuration_stats(history_df),
        output_path,
        sort_columns,
    )
