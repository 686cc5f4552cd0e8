"""Extract stage metrics, run totals and progress from an archive of Spark event logs.

The input has one row per line: ``run_id``, ``line_no`` and ``line``. Lines that are not complete
JSON objects are skipped, and no log has to fit in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from flightmill.functions.arithmetic import total
from flightmill.functions.parsing import parse_decimal, parse_whole_number
from flightmill.operators.documents import string_fields_schema, with_parsed_json
from flightmill.operators.execution import materialize
from flightmill.operators.joins import broadcast_if_small, lookup_join
from flightmill.operators.sequences import OrderedGroups
from flightmill.schemas import BIGINT

APPLICATION_START = "SparkListenerApplicationStart"
APPLICATION_END = "SparkListenerApplicationEnd"
JOB_START = "SparkListenerJobStart"
JOB_END = "SparkListenerJobEnd"
STAGE_COMPLETED = "SparkListenerStageCompleted"
TASK_END = "SparkListenerTaskEnd"

EVENT_SCHEMA = string_fields_schema(
    ["Event", "Timestamp", "Job ID", "Stage IDs", "Stage Info"]
)
STAGE_INFO_SCHEMA = string_fields_schema(
    ["Stage ID", "Stage Name", "Number of Tasks", "Submission Time", "Completion Time"]
).add("Accumulables", ArrayType(string_fields_schema(["Name", "Value"])))

# Each stage metric is the sum of the listed Spark task counters.
COUNTER_PREFIX = "internal.metrics."
STAGE_METRICS = {
    "input_bytes": ["input.bytesRead"],
    "input_records": ["input.recordsRead"],
    "output_bytes": ["output.bytesWritten"],
    "shuffle_write_bytes": ["shuffle.write.bytesWritten"],
    "shuffle_write_records": ["shuffle.write.recordsWritten"],
    "shuffle_read_bytes": [
        "shuffle.read.localBytesRead",
        "shuffle.read.remoteBytesRead",
    ],
    "executor_run_ms": ["executorRunTime"],
    "gc_ms": ["jvmGCTime"],
}

FULL_SCAN_THRESHOLD = 0.5


def may_match_event_types(event_types: Sequence[str]) -> Column:
    """Build a cheap substring pre-filter that avoids parsing most events of other types.

    Lines containing a Unicode escape also pass, since the event type itself could be escaped.
    """
    condition = col("line").contains("\\u")
    for event_type in event_types:
        condition = col("line").contains(event_type) | condition
    return condition


def parse_events(
    lines: DataFrame, event_types: Sequence[str] | None = None
) -> DataFrame:
    """Add the parsed ``event``, its ``kind``, ``timestamp`` and ``job_id`` to every line.

    These columns are null for malformed lines, and may be null for events not in ``event_types``.
    """
    json_text = (
        col("line")
        if event_types is None
        else when(may_match_event_types(event_types), col("line"))
    )
    event = col("event")
    return with_parsed_json(lines, "event", json_text, EVENT_SCHEMA).withColumns(
        {
            "kind": event["Event"],
            "timestamp": parse_whole_number(event["Timestamp"], BIGINT),
            "job_id": parse_whole_number(event["Job ID"], BIGINT),
        }
    )


def parse_completed_stages(lines: DataFrame) -> DataFrame:
    """Return one row per completed stage, including retries, with its job, timings and metrics.

    Times are seconds since application start, falling back to the first stage submission.
    """
    events = _parse_stage_events(lines)
    stage_to_job = (
        events.withColumn("listed", explode("listed_stages"))
        .groupBy("run_id", parse_whole_number(col("listed"), BIGINT).alias("stage_id"))
        .agg(min_by("job_id", "line_no").alias("job_id"))
        .dropna(subset="stage_id")
    )
    stages = events.filter(col("kind") == STAGE_COMPLETED).drop("job_id")
    stages_with_jobs = lookup_join(stages, stage_to_job, ["run_id", "stage_id"])
    return _with_relative_times(
        lookup_join(stages_with_jobs, _get_run_start_times(events), ["run_id"])
    ).select(
        "run_id",
        "line_no",
        "stage_id",
        "job_id",
        "name",
        "tasks",
        "start_s",
        "end_s",
        "duration_s",
        *STAGE_METRICS,
    )


def run_summaries(lines: DataFrame) -> DataFrame:
    """Compute each run's duration and metric totals in a single pass over the lines."""
    event_types = [
        APPLICATION_START,
        APPLICATION_END,
        JOB_START,
        JOB_END,
        STAGE_COMPLETED,
    ]
    elapsed_ms = _last_timestamp(APPLICATION_END) - _last_timestamp(APPLICATION_START)
    job_id = when(col("kind").isin(JOB_START, JOB_END), col("job_id"))
    return (
        _with_stage_columns(parse_events(lines, event_types))
        .groupBy("run_id")
        .agg(
            (elapsed_ms / 1000).alias("engine_seconds"),
            count_distinct(job_id).alias("n_jobs"),
            count_if(col("kind") == STAGE_COMPLETED).alias("n_stages"),
            total("tasks").alias("n_tasks"),
            total("input_bytes").alias("input_bytes_read"),
            total("shuffle_read_bytes").alias("shuffle_read_bytes"),
            total("shuffle_write_bytes").alias("shuffle_write_bytes"),
            (total("executor_run_ms") / 1000).alias("executor_run_seconds"),
            (total("gc_ms") / 1000).alias("gc_seconds"),
        )
    )


def find_full_scans(
    lines: DataFrame, runs: DataFrame, fraction: float = FULL_SCAN_THRESHOLD
) -> DataFrame:
    """Return the stages that read more than ``fraction`` of their run's input, numbered per run."""
    events = _parse_stage_events(lines)
    thresholds = runs.select(
        "run_id", (col("input_bytes") * fraction).alias("limit")
    ).dropna()
    stages = events.filter(col("kind") == STAGE_COMPLETED)
    detail_columns = ["line_no", "stage_id", "start_s", "duration_s", "input_bytes"]
    full_scans = (
        _with_relative_times(
            lookup_join(
                stages,
                _get_run_start_times(events).join(thresholds, "run_id"),
                ["run_id"],
                "inner",
            )
        )
        .filter(col("input_bytes") > col("limit"))
        .select("run_id", *detail_columns)
    )
    return (
        OrderedGroups.of(full_scans, ["run_id"], ["start_s", "line_no"])
        .with_group_size("scans")
        .with_position("scan_no")
        .to_frame()
        .select("run_id", col("scan_no").cast("int"), "scans", *detail_columns)
    )


def compute_run_time_breakdown(lines: DataFrame) -> DataFrame:
    """Break each run's duration down into startup, stage execution, idle time and shutdown.

    The four parts sum to ``engine_seconds``. If the application start or end event is missing,
    ``engine_seconds`` is null and time is measured from the first stage or up to the last. A run
    without stages counts entirely as startup. Stages need both a submission and a completion time
    and are clipped to the application's lifetime; overlapping time is counted once. A sweep line
    over start and end times avoids pairwise stage comparisons.
    """
    event_types = [APPLICATION_START, APPLICATION_END, STAGE_COMPLETED]
    parsed = _with_stage_columns(
        parse_events(lines.filter(may_match_event_types(event_types)))
    )
    events = materialize(
        parsed.select(
            "run_id", "line_no", "kind", "timestamp", "submitted", "completed"
        )
    )
    run_bounds = materialize(
        events.unionByName(lines.select("run_id"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            _last_timestamp(APPLICATION_START).alias("started"),
            _last_timestamp(APPLICATION_END).alias("ended"),
        )
    )
    start = greatest("submitted", "started")
    end = least("completed", "ended")
    endpoints = array(
        struct(start.alias("at"), lit(1).alias("change")),
        struct(end.alias("at"), lit(-1).alias("change")),
    )
    concurrency_deltas = (
        events.dropna(subset=["submitted", "completed"])
        .join(broadcast_if_small(run_bounds), "run_id")
        .filter(start < end)
        .select("run_id", inline(endpoints))
        .groupBy("run_id", "at")
        .agg(F.sum("change").alias("change"))
    )
    elapsed_ms = col("at") - col("since")
    running_stages = col("running")
    stage_activity = (
        OrderedGroups.of(concurrency_deltas, ["run_id"], ["at"])
        .with_total_before("running", col("change"))
        .with_last_before("since", col("at"))
        .to_frame()
        .groupBy("run_id")
        .agg(
            F.min("at").alias("first"),
            F.max("at").alias("last"),
            F.sum(when(running_stages > 0, elapsed_ms)).alias("busy"),
            F.sum(when(running_stages == 0, elapsed_ms)).alias("idle"),
            F.max(running_stages).alias("peak"),
        )
    )
    run_start = col("started")
    run_end = col("ended")
    durations_ms = {
        "startup_s": coalesce("first", run_end) - run_start,
        "busy_s": col("busy"),
        "idle_s": col("idle"),
        "shutdown_s": run_end - col("last"),
    }
    return run_bounds.join(stage_activity, "run_id", "left").select(
        "run_id",
        ((run_end - run_start) / 1000).alias("engine_seconds"),
        *(
            (zeroifnull(value) / 1000).alias(name)
            for name, value in durations_ms.items()
        ),
        zeroifnull("peak").alias("peak_stages"),
    )


def _parse_stage_events(lines: DataFrame) -> DataFrame:
    """Parse application start, job start and stage completion events once and materialize them."""
    event_types = [APPLICATION_START, JOB_START, STAGE_COMPLETED]
    stage_ids = from_json(
        _when_event_type(JOB_START, col("event")["Stage IDs"]), "array<string>"
    )
    parsed = _with_stage_columns(
        parse_events(lines.filter(may_match_event_types(event_types)))
    )
    return materialize(
        parsed.withColumn("listed_stages", stage_ids).drop("line", "event")
    )


def _get_run_start_times(events: DataFrame) -> DataFrame:
    run_start = coalesce(_last_timestamp(APPLICATION_START), F.min("submitted"), lit(0))
    return events.groupBy("run_id").agg(run_start.alias("time_zero"))


def _with_relative_times(stages: DataFrame) -> DataFrame:
    start_s = coalesce((col("submitted") - col("time_zero")) / 1000, lit(0.0))
    end_s = coalesce((col("completed") - col("time_zero")) / 1000, start_s)
    return stages.withColumns(
        {"start_s": start_s, "end_s": end_s, "duration_s": end_s - start_s}
    )


def _when_event_type(event_type: str, value: Column) -> Column:
    return when(col("kind") == event_type, value)


def _last_timestamp(event_type: str) -> Column:
    return max_by("timestamp", _when_event_type(event_type, col("line_no")))


def _with_stage_columns(events: DataFrame) -> DataFrame:
    """Add the details and metrics of completed stages. Counts and metrics are 0 on other lines."""
    stage_info = from_json(
        _when_event_type(STAGE_COMPLETED, col("event")["Stage Info"]), STAGE_INFO_SCHEMA
    )
    stage = col("stage")
    columns = {
        "stage_id": parse_whole_number(stage["Stage ID"], BIGINT),
        "name": coalesce(stage["Stage Name"], lit("")),
        "tasks": zeroifnull(parse_whole_number(stage["Number of Tasks"], BIGINT)),
        "submitted": parse_whole_number(stage["Submission Time"], BIGINT),
        "completed": parse_whole_number(stage["Completion Time"], BIGINT),
        **{
            metric: _sum_counters(stage["Accumulables"], counters)
            for metric, counters in STAGE_METRICS.items()
        },
    }
    return events.withColumn("stage", stage_info).withColumns(columns).drop("stage")


def _sum_counters(accumulables: Column, counters: Sequence[str]) -> Column:
    names = [COUNTER_PREFIX + counter for counter in counters]
    counter_sum = aggregate(
        F.filter(accumulables, lambda counter: counter["Name"].isin(names)),
        lit(0.0),
        lambda acc, counter: acc + coalesce(parse_decimal(counter["Value"]), lit(0.0)),
    )
    return coalesce(counter_sum, lit(0.0))
