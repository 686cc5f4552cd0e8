"""Extract MapReduce stages, statement timings and errors from free-text console logs.

The input has one row per line: ``run_id``, ``line_no`` and ``line``. First and last values are found
by aggregating over ``line_no``, so a whole log is never sorted or held by a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    lower,
    max_by,
    min_by,
    regexp_extract,
    replace,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from flightmill.functions.arithmetic import total
from flightmill.functions.clock import seconds_between
from flightmill.functions.naming import MAPREDUCE_TOOL
from flightmill.operators.execution import with_column_once
from flightmill.operators.joins import lookup_join
from flightmill.operators.ranking import top_n_per_group
from flightmill.plans.run_history import is_successful

# Patterns for Hive's stage launch, stage progress, stage totals and statement completion lines.
# The first capture group of each stage pattern is the stage ID.
LAUNCH_LINE_PATTERN = r"Hadoop job information for (Stage-\d+): number of mappers: (\d+); number of reducers: (\d+)"
PROGRESS_LINE_PATTERN = (
    r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} (Stage-\d+) map = \d+%,\s+reduce = \d+%"
)
TOTALS_LINE_PATTERN = (
    r"(?s)\AStage-(Stage-\d+):.*?HDFS Read: (\d+) HDFS Write: (\d+).*?(SUCCESS|FAIL)"
)
STATEMENT_LINE_PATTERN = r"rows? (?:affected|selected) \((\d+[.,]\d+) seconds\)"

NOISE_MARKERS = (" INFO ", " WARN ")
NOISE_PREFIX = "SLF4J"
ERROR_KEYWORDS = ("error", "exception")
TAIL_LINES = 500


def parse_mapreduce_stages(lines: DataFrame) -> DataFrame:
    """Return one row per run and stage, using the latest launch and totals for retried stages."""
    stages = _aggregate_by_stage(_with_stage_info(lines).filter(isnotnull("facts")))
    run_start = F.min("first_progress").over(Window.partitionBy("run_id"))

    def seconds_since_start(column: str) -> Column:
        return zeroifnull(seconds_between(col("time_zero"), col(column))).cast("double")

    start_s = seconds_since_start("first_progress")
    end_s = seconds_since_start("last_progress")
    status = (
        when(col("succeeded"), "SUCCESS").when(~col("succeeded"), "FAIL").otherwise("")
    )
    return stages.withColumn("time_zero", run_start).select(
        "run_id",
        "stage_id",
        "mappers",
        "reducers",
        start_s.alias("start_s"),
        end_s.alias("end_s"),
        (end_s - start_s).alias("duration_s"),
        "hdfs_read_bytes",
        "hdfs_write_bytes",
        status.alias("status"),
    )


def summarize_mapreduce_runs(lines: DataFrame) -> DataFrame:
    """Aggregate statement timings, stage count and HDFS I/O per Hive run in a single pass."""
    hive_lines = lines.filter(col("run_id").contains(f"-{MAPREDUCE_TOOL}-"))
    seconds_text = replace(
        regexp_extract("line", STATEMENT_LINE_PATTERN, 1), lit(","), lit(".")
    )
    is_statement = isnull("facts") & col("line").contains(" seconds)")
    timed_lines = _with_stage_info(hive_lines).withColumn(
        "seconds", when(is_statement, seconds_text.try_cast("double"))
    )
    # Statement lines have no stage, so they are aggregated under a null stage_id.
    stage_totals = _aggregate_by_stage(
        timed_lines,
        F.sum("seconds").alias("engine_seconds"),
        F.max("seconds").alias("query_seconds"),
    )
    return stage_totals.groupBy("run_id").agg(
        F.sum("engine_seconds").alias("engine_seconds"),
        F.max("query_seconds").alias("query_seconds"),
        count("stage_id").alias("n_stages"),
        total("hdfs_read_bytes").alias("hdfs_read_bytes"),
        total("hdfs_write_bytes").alias("hdfs_write_bytes"),
    )


def search(
    lines: DataFrame,
    text: str | None = None,
    hide_noise: bool = True,
    tail: int = TAIL_LINES,
) -> DataFrame:
    """Return each run's last ``tail`` lines that contain ``text`` (case-insensitive), if given."""
    if hide_noise:
        lines = lines.filter(~_is_noise())
    if text:
        lines = lines.filter(_contains_any(text))
    tail_lines = top_n_per_group(lines, ["run_id"], [desc("line_no")], tail)
    return tail_lines.select("run_id", "line_no", "line")


def extract_failed_run_errors(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each failed run with its error line count and last error line."""
    is_error = ~_is_noise() & _contains_any(*ERROR_KEYWORDS)
    error = when(is_error, struct("line_no", "line")).alias("error")
    failed_runs = runs.filter(~is_successful())
    error_summary = (
        lookup_join(lines, failed_runs.select("run_id"), ["run_id"], "left_semi")
        .select("run_id", error)
        .groupBy("run_id")
        .agg(count("error").alias("errors"), F.max("error")["line"].alias("last_error"))
    )
    return failed_runs.join(error_summary, "run_id", "left").select(
        "run_id",
        "tool",
        "return_code",
        isnotnull("errors").alias("has_log"),
        zeroifnull("errors").alias("error_lines"),
        "last_error",
    )


def _is_noise() -> Column:
    condition = col("line").startswith(NOISE_PREFIX)
    for marker in NOISE_MARKERS:
        condition |= col("line").contains(marker)
    return condition


def _contains_any(*keywords: str) -> Column:
    condition = lit(False)
    for keyword in keywords:
        condition |= lower("line").contains(lower(lit(keyword)))
    return condition


def _with_stage_info(lines: DataFrame) -> DataFrame:
    """Add a ``facts`` struct of line type (``shape``) and ``stage_id``; null for non-stage lines."""
    line = col("line")

    def build_info(line_type: str, pattern: str) -> Column:
        stage_id = regexp_extract(line, pattern, 1)
        return struct(lit(line_type).alias("shape"), stage_id.alias("stage_id"))

    first_match = (
        when(line.rlike(LAUNCH_LINE_PATTERN), build_info("launch", LAUNCH_LINE_PATTERN))
        .when(
            line.rlike(PROGRESS_LINE_PATTERN) & isnotnull(_parse_progress_timestamp()),
            build_info("progress", PROGRESS_LINE_PATTERN),
        )
        .when(
            line.rlike(TOTALS_LINE_PATTERN), build_info("totals", TOTALS_LINE_PATTERN)
        )
    )
    return with_column_once(lines, "facts", when(line.contains("Stage-"), first_match))


def _parse_progress_timestamp() -> Column:
    """Parse a progress line's leading timestamp, returning null if it is missing or invalid."""
    timestamp_text = replace(substring_index("line", " ", 2), lit(","), lit("."))
    return timestamp_text.try_cast("timestamp_ntz")


def _aggregate_by_stage(lines: DataFrame, *extra_aggs: Column) -> DataFrame:
    def when_type(line_type: str, value: Column) -> Column:
        return when(col("facts.shape") == line_type, value)

    def last_value(line_type: str, value: Column) -> Column:
        return max_by(when_type(line_type, value), when_type(line_type, col("line_no")))

    def extract_int(pattern: str, group: int) -> Column:
        return regexp_extract("line", pattern, group).try_cast("bigint")

    first_progress = min_by(
        when_type("progress", _parse_progress_timestamp()),
        when_type("progress", col("line_no")),
    )
    return lines.groupBy("run_id", "facts.stage_id").agg(
        last_value("launch", extract_int(LAUNCH_LINE_PATTERN, 2)).alias("mappers"),
        last_value("launch", extract_int(LAUNCH_LINE_PATTERN, 3)).alias("reducers"),
        first_progress.alias("first_progress"),
        last_value("progress", _parse_progress_timestamp()).alias("last_progress"),
        zeroifnull(last_value("totals", extract_int(TOTALS_LINE_PATTERN, 2))).alias(
            "hdfs_read_bytes"
        ),
        zeroifnull(last_value("totals", extract_int(TOTALS_LINE_PATTERN, 3))).alias(
            "hdfs_write_bytes"
        ),
        last_value(
            "totals", regexp_extract("line", TOTALS_LINE_PATTERN, 4) == "SUCCESS"
        ).alias("succeeded"),
        *extra_aggs,
    )
