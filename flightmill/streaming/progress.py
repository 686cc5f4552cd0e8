"""Track run progress by streaming Spark event logs as they are written."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, explode, isnotnull, isnull, lit

from flightmill.functions.naming import run_partition_expr
from flightmill.plans import event_logs
from flightmill.plans.event_logs import JOB_END, JOB_START
from flightmill.schemas import LOG_LINE_SCHEMA
from flightmill.streaming.repeats import deduplicate_stream
from flightmill.streaming.running import (
    BUCKETS_PER_DAY,
    FileStreamSource,
    build_upsert_writer,
)


def compute_run_progress(lines_df: DataFrame) -> DataFrame:
    """Compute progress metrics per run from a streaming or batch DataFrame of event log lines.

    A job is open if it was seen and has not ended, so the number of open jobs is the difference of
    two distinct counts. Deduplicating events per job limits each run's aggregation state to a few
    counters instead of a set of job IDs.
    """
    event_type = col("kind")
    job_event_types = [JOB_START, JOB_END]
    job_markers_df = (
        event_logs.parse_events(
            lines_df.filter(event_logs.may_match_event_types(job_event_types))
        )
        .filter(event_type.isin(job_event_types) & isnotnull("job_id"))
        .select(
            "run_id", "job_id", explode(array(event_type, lit("seen"))).alias("mark")
        )
    )
    events_df = event_logs.parse_events(lines_df).select(
        "run_id", "kind", (isnull("event") & (col("line") != "")).alias("is_bad")
    )
    marker = col("mark")
    return (
        events_df.unionByName(
            deduplicate_stream(job_markers_df, job_markers_df.columns),
            allowMissingColumns=True,
        )
        .groupBy("run_id")
        .agg(
            count_if(marker == JOB_START).alias("jobs_started"),
            (count_if(marker == "seen") - count_if(marker == JOB_END)).alias(
                "jobs_open"
            ),
            count_if(event_type == event_logs.STAGE_COMPLETED).alias("stages_done"),
            count_if(event_type == event_logs.TASK_END).alias("tasks_done"),
            count_if("is_bad").alias("bad_lines"),
            (count_if(event_type == event_logs.APPLICATION_END) > 0).alias("finished"),
        )
    )


def stream_run_progress(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    arrivals: FileStreamSource = FileStreamSource(),
    buckets: int = BUCKETS_PER_DAY,
) -> DataFrame:
    """Upsert each run's progress metrics into a table as event log lines arrive."""
    table = arrivals.table(spark, table_path)
    progress_df = compute_run_progress(
        arrivals.read(spark, input_path, LOG_LINE_SCHEMA)
    )
    writer = build_upsert_writer(
        progress_df, table, ["run_id"], run_partition_expr(buckets)
    )
    arrivals.run(spark, writer, large_state=True)
    return table.read()
