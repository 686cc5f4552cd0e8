"""Run history queries: filters, summary metrics, batch summaries and individual runs."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from flightmill.functions import naming
from flightmill.functions.arithmetic import bytes_to_mib, round_half_up, total
from flightmill.functions.clock import add_seconds, timestamp_ntz_literal
from flightmill.functions.coding import decode
from flightmill.operators.execution import materialize
from flightmill.operators.joins import broadcast_if_small, lookup_join
from flightmill.operators.ranking import first_per_key
from flightmill.schemas import CONFIGURATION_KEY

OK = "ok"

# The batch ID assigned to imported timings, and the name prefix for experiments.
IMPORTED_BATCH = "aws-emr"
EXPERIMENT_PREFIX = "esperimento"


def is_successful() -> Column:
    """Return a null-safe predicate that is true for successful runs."""
    return col("status").eqNullSafe(OK)


def recency_sort_key() -> Column:
    """Return a sort key that orders runs by start time, with the run ID as tiebreaker."""
    return struct("started_at", "run_id")


def overhead_seconds() -> Column:
    """Return the wall time spent outside the engine, on start-up and submission."""
    return col("wall_seconds") - col("engine_seconds")


def filter_runs(
    runs: DataFrame,
    since: datetime | None = None,
    skip_batch_prefix: str | None = None,
    **allowed_values: Sequence[str] | None,
) -> DataFrame:
    """Return runs matching all given filters; ``allowed_values`` maps columns to accepted values."""
    for column, values in allowed_values.items():
        if values is not None:
            runs = runs.filter(col(column).isin(list(values)))
    if since is not None:
        runs = runs.filter(col("started_at") >= timestamp_ntz_literal(since))
    if skip_batch_prefix:
        runs = runs.filter(~col("batch_id").startswith(skip_batch_prefix))
    return runs


def union_imported_timings(runs: DataFrame, timings: DataFrame) -> DataFrame:
    """Append manually recorded timings to ``runs`` as successful runs flagged ``imported``."""
    imported = timings.withColumns(
        {
            "run_id": concat_ws("-", lit(IMPORTED_BATCH), "tool", "job", "dataset"),
            "batch_id": lit(IMPORTED_BATCH),
            "status": lit(OK),
            "repetition": lit(1),
            "imported": lit(True),
        }
    )
    return runs.withColumn("imported", lit(False)).unionByName(
        imported, allowMissingColumns=True
    )


def enrich(runs: DataFrame) -> DataFrame:
    """Add the dataset scale, display labels, input size in MiB and overhead."""
    return runs.withColumns(
        {
            "dataset_percent": naming.dataset_percent(col("dataset")),
            "dataset_label": naming.dataset_label(col("dataset")),
            "tool_label": decode(col("tool"), naming.TOOL_LABELS),
            "input_mib": bytes_to_mib(col("input_bytes")),
            "overhead_seconds": round_half_up(overhead_seconds(), 3),
        }
    )


def totals(history: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`union_imported_timings` into one row of summary metrics."""
    is_recorded = ~col("imported")

    def when_successful(value: Column) -> Column:
        return when(is_successful(), value)

    return history.agg(
        count("*").alias("runs"),
        count_if(is_recorded).alias("recorded_runs"),
        count_if(~is_successful()).alias("failed_runs"),
        avg(when(is_recorded, is_successful().cast("int"))).alias("success_rate"),
        F.max("started_at").alias("latest_start"),
        (total(when_successful(col("wall_seconds"))) / 60).alias("wall_minutes"),
        total(when_successful(col("input_bytes"))).alias("input_bytes"),
        count_distinct(when_successful(struct(*CONFIGURATION_KEY))).alias(
            "configurations"
        ),
    )


def summarize_batches(runs: DataFrame) -> DataFrame:
    """Return each batch's run counts, start time and the end time of its latest run.

    The batch containing the latest run overall is flagged ``newest``.
    """
    latest_run = F.max(struct(recency_sort_key().alias("recency"), "wall_seconds"))
    batches = runs.groupBy("batch_id").agg(
        count("*").alias("runs"),
        count_if(is_successful()).alias("ok_runs"),
        F.min("started_at").alias("first_start"),
        latest_run["recency"]["run_id"].alias("last_run_id"),
        add_seconds(
            latest_run["recency"]["started_at"], latest_run["wall_seconds"]
        ).alias("finished_at"),
    )
    # Safe to broadcast: a global aggregate has exactly one row.
    latest_batch = runs.agg(max_by("batch_id", recency_sort_key()).alias("batch_id"))
    flagged = broadcast(latest_batch.withColumn("newest", lit(True)))
    return batches.join(flagged, "batch_id", "left").fillna({"newest": False})


def get_latest_runs(
    runs: DataFrame, keys: Sequence[str] = CONFIGURATION_KEY
) -> DataFrame:
    """Return the latest run per key regardless of status, or overall if ``keys`` is empty."""
    return first_per_key(runs, keys, [desc("started_at"), desc("run_id")])


def with_configuration_mean(runs: DataFrame) -> DataFrame:
    """Return successful runs with their configuration's run count and mean wall time.

    Configurations with only one successful run are dropped. The means are joined back instead of
    computed over a window to avoid shuffling the runs.
    """
    successful_runs = runs.filter(is_successful()).select(
        "run_id", *CONFIGURATION_KEY, "started_at", "wall_seconds"
    )
    means = successful_runs.groupBy(*CONFIGURATION_KEY).agg(
        count("*").alias("runs"), avg("wall_seconds").alias("wall_mean")
    )
    return lookup_join(
        successful_runs, means.filter(col("runs") > 1), CONFIGURATION_KEY, "inner"
    )


def find_unrecorded_runs(
    runs: DataFrame, console_lines: DataFrame, event_lines: DataFrame
) -> DataFrame:
    """Find runs that have logs but no record, with their parsed ID fields and last console line.

    The runs are first identified by an anti-join on ID, so only their log lines are aggregated.
    """
    logged_ids = (
        console_lines.select("run_id").union(event_lines.select("run_id")).distinct()
    )
    unrecorded_ids = materialize(logged_ids.join(runs, "run_id", "left_anti"))
    log_summaries = (
        console_lines.join(broadcast_if_small(unrecorded_ids), "run_id", "left_semi")
        .groupBy("run_id")
        .agg(
            count("*").alias("log_lines"), max_by("line", "line_no").alias("last_line")
        )
    )
    id_fields = naming.parse_run_id(col("run_id"))
    return (
        unrecorded_ids.join(log_summaries, "run_id", "left")
        .withColumns({**id_fields, "log_lines": zeroifnull("log_lines")})
        .select("run_id", *id_fields, "log_lines", "last_line")
    )
