"""The published benchmark: run eligibility, mean metrics and derived comparison tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    min_by,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from flightmill.functions import naming
from flightmill.functions.arithmetic import percent_change, time_ratio
from flightmill.operators.joins import lookup_join
from flightmill.operators.ranking import first_per_key
from flightmill.plans import run_history
from flightmill.plans.run_history import overhead_seconds, recency_sort_key
from flightmill.plans.run_statistics import WORKLOAD_KEYS
from flightmill.schemas import CONFIGURATION_KEY

# Runs before this date used an older version of the prepared data.
CURRENT_DATA_SINCE = datetime(2025, 3, 1)
MEASURED_ENVIRONMENTS = ("local", "yarn")
PUBLISHED_DATASETS = (
    "flights_1",
    "flights_20",
    "flights_50",
    "flights_70",
    "flights_cleaned",
    "flights_x2",
    "flights_x5",
)
LAYOUT_EXPERIMENT = "esperimento-dest"

METRIC_COLUMNS = (
    "input_bytes",
    "output_rows",
    "n_jobs",
    "n_stages",
    "n_tasks",
    "shuffle_read_bytes",
    "shuffle_write_bytes",
    "input_bytes_read",
    "hdfs_read_bytes",
    "hdfs_write_bytes",
    "executor_run_seconds",
    "gc_seconds",
)


def filter_eligible_runs(
    runs: DataFrame, since: datetime = CURRENT_DATA_SINCE
) -> DataFrame:
    """Return successful runs on the current published datasets, excluding experiments."""
    return run_history.filter_runs(
        runs,
        since,
        run_history.EXPERIMENT_PREFIX,
        status=[run_history.OK],
        env=MEASURED_ENVIRONMENTS,
        dataset=PUBLISHED_DATASETS,
    )


def get_latest_batch_runs(runs: DataFrame) -> DataFrame:
    """Return the runs in the same batch as the latest run of their configuration."""
    batch_keys = [*CONFIGURATION_KEY, "batch_id"]
    return lookup_join(
        runs,
        run_history.get_latest_runs(runs).select(*batch_keys),
        batch_keys,
        "left_semi",
    )


def aggregate_results(
    eligible_runs: DataFrame, imported_timings: DataFrame
) -> DataFrame:
    """Compute mean metrics for each configuration's latest batch and for its imported timings.

    Averaging every batch before selecting the latest needs only one scan and no join.
    """
    result_keys = [*CONFIGURATION_KEY, "imported"]
    avg_wall_time = avg("wall_seconds")
    avg_overhead = avg(overhead_seconds())
    batch_metrics = (
        run_history.union_imported_timings(eligible_runs, imported_timings)
        .groupBy(*result_keys, "batch_id")
        .agg(
            F.max(recency_sort_key()).alias("recency"),
            count("*").alias("repetitions"),
            avg_wall_time.alias("wall_seconds"),
            avg("engine_seconds").alias("engine_seconds"),
            avg_overhead.alias("overhead_seconds"),
            try_divide(100 * avg_overhead, avg_wall_time).alias("overhead_percent"),
            *(avg(name).alias(name) for name in METRIC_COLUMNS),
        )
    )
    return first_per_key(batch_metrics, result_keys, [desc("recency")]).drop(
        "batch_id", "recency"
    )


def pivot_timings_by_dataset(
    results: DataFrame, datasets: Sequence[str] = PUBLISHED_DATASETS
) -> DataFrame:
    """Pivot the wall times from :func:`aggregate_results` into one column per dataset."""
    return _pivot_wall_times(results, ["env", "job", "tool"], "dataset", datasets)


def compute_environment_ratios(
    results: DataFrame, dataset: str = naming.FULL_DATASET
) -> DataFrame:
    """Return each environment's wall time on ``dataset`` and its ratio to the local wall time."""
    local_env, *remote_envs = naming.ENVIRONMENTS
    dataset_results = results.filter(col("dataset") == dataset)
    return _pivot_wall_times(
        dataset_results, ["job", "tool"], "env", naming.ENVIRONMENTS
    ).select(
        "job",
        "tool",
        *(col(env).alias(f"{env}_seconds") for env in naming.ENVIRONMENTS),
        *(
            time_ratio(col(env), col(local_env)).alias(f"{env}_ratio")
            for env in remote_envs
        ),
    )


def compute_scaling_ratios(results: DataFrame) -> DataFrame:
    """Compute wall time ratios of the full dataset to the 1% sample, and the 5x replica to full."""
    sample_time, full_time, replica_time = map(
        col, ("flights_1", naming.FULL_DATASET, "flights_x5")
    )
    return pivot_timings_by_dataset(results).select(
        *WORKLOAD_KEYS,
        time_ratio(full_time, sample_time).alias("sample_to_full"),
        time_ratio(replica_time, full_time).alias("full_to_x5"),
    )


def compare_layouts(runs: DataFrame, batch_id: str = LAYOUT_EXPERIMENT) -> DataFrame:
    """Compare input size and run time with and without ``dest``, where a batch ran both layouts."""
    is_narrow = naming.has_narrow_schema(col("dataset"))
    variant_stats = (
        run_history.filter_runs(runs, batch_id=[batch_id], status=[run_history.OK])
        .groupBy(
            naming.base_dataset(col("dataset")).alias("base_dataset"), "job", "tool"
        )
        .agg(
            *_variant_aggregates("full", ~is_narrow),
            *_variant_aggregates("narrow", is_narrow),
        )
    )
    dataset_window = Window.partitionBy("base_dataset")
    full_size, narrow_size = (
        F.max(f"{variant}_newest").over(dataset_window)["input_bytes"]
        for variant in ("full", "narrow")
    )
    wall_change = percent_change(col("full_wall_mean"), col("narrow_wall_mean"))
    engine_change = percent_change(col("full_engine_mean"), col("narrow_engine_mean"))
    return (
        variant_stats.withColumn("size_change", percent_change(full_size, narrow_size))
        .filter((col("full_runs") > 0) & (col("narrow_runs") > 0))
        .select(
            "base_dataset",
            "job",
            "tool",
            "full_runs",
            "narrow_runs",
            "full_wall_mean",
            "full_wall_std",
            "narrow_wall_mean",
            "narrow_wall_std",
            wall_change.alias("wall_change"),
            engine_change.alias("engine_change"),
            "size_change",
            avg(wall_change).over(dataset_window).alias("dataset_mean_change"),
            F.min(wall_change).over(dataset_window).alias("dataset_min_change"),
            F.max(wall_change).over(dataset_window).alias("dataset_max_change"),
        )
    )


def _pivot_wall_times(
    results: DataFrame, keys: Sequence[str], pivot_column: str, values: Sequence[str]
) -> DataFrame:
    """Pivot wall times on ``pivot_column``, preferring measured times over imported ones."""
    wall_times = (
        min_by("wall_seconds", when(col(pivot_column) == value, col("imported"))).alias(
            value
        )
        for value in values
    )
    return results.groupBy(*keys).agg(*wall_times)


def _variant_aggregates(variant: str, is_variant: Column) -> list[Column]:
    wall_time = when(is_variant, col("wall_seconds"))
    recency_and_size = when(
        is_variant & isnotnull("input_bytes"), struct(recency_sort_key(), "input_bytes")
    )
    return [
        count_if(is_variant).alias(f"{variant}_runs"),
        avg(wall_time).alias(f"{variant}_wall_mean"),
        stddev_samp(wall_time).alias(f"{variant}_wall_std"),
        avg(when(is_variant, col("engine_seconds"))).alias(f"{variant}_engine_mean"),
        F.max(recency_and_size).alias(f"{variant}_newest"),
    ]
