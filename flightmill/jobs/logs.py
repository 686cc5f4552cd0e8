"""Jobs that process log archives.

An archive is a table of lines, or a folder with one file or subfolder per run. ``pattern`` selects
the log file among a run's files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from flightmill.operators.execution import materialize
from flightmill.plans import console_logs, event_logs
from flightmill.sources.archives import read_lines
from flightmill.sources.sinks import write_table

RUN_KEYS = ("run_id",)


def import_lines(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    levels: Sequence[str] = RUN_KEYS,
    pattern: str = "*",
) -> DataFrame:
    """Load a directory tree of text files into a Parquet table of numbered lines."""
    return write_table(
        read_lines(spark, input_path, levels, pattern), output_path, "parquet"
    )


def extract_spark_stages(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pattern: str = "*",
    folder_per_run: bool = False,
) -> DataFrame:
    """Extract completed stages from Spark event logs and write them as JSON, sorted by run."""
    stages = event_logs.parse_completed_stages(
        read_lines(spark, input_path, RUN_KEYS, pattern)
    )
    return _write_by_run(stages, output_path, ["line_no"], folder_per_run)


def extract_mapreduce_stages(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    pattern: str = "*",
    folder_per_run: bool = False,
) -> DataFrame:
    """Extract MapReduce stages from console logs and write them as JSON, sorted by run."""
    stages = console_logs.parse_mapreduce_stages(
        read_lines(spark, input_path, RUN_KEYS, pattern)
    )
    return _write_by_run(
        materialize(stages), output_path, ["start_s", "stage_id"], folder_per_run
    )


def search_logs(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    text: str | None = None,
    hide_noise: bool = True,
    tail: int = console_logs.TAIL_LINES,
    pattern: str = "*",
) -> DataFrame:
    """Write each run's last console lines containing ``text``, or its log tail if none is given."""
    lines = read_lines(spark, input_path, RUN_KEYS, pattern)
    return write_table(
        console_logs.search(lines, text, hide_noise, tail), output_path, "json"
    )


def _write_by_run(
    stages: DataFrame, path: str, sort_columns: Sequence[str], folder_per_run: bool
) -> DataFrame:
    """Write stages sorted by run and ``sort_columns``; range partitioning splits up large runs."""
    return write_table(
        stages.orderBy(*RUN_KEYS, *sort_columns),
        path,
        "json",
        RUN_KEYS if folder_per_run else (),
    )
