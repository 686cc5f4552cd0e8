"""Per-configuration statistics of successful runs: variability, I/O, drift and cost models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lit,
    regr_intercept,
    regr_slope,
    regr_sxy,
    regr_syy,
    stddev_samp,
    try_divide,
    when,
)

from flightmill.functions import naming
from flightmill.functions.arithmetic import bytes_to_mib, percent_change
from flightmill.plans.run_history import overhead_seconds, is_successful
from flightmill.schemas import CONFIGURATION_KEY

# Columns that identify a workload independently of its dataset.
WORKLOAD_KEYS = ("env", "tool", "job")

FORECAST_MIB = 10_240


def compute_configuration_stats(runs: DataFrame) -> DataFrame:
    """Compute wall time, engine time, overhead and throughput statistics per configuration."""
    input_mib = avg(bytes_to_mib(col("input_bytes")))
    return (
        runs.filter(is_successful())
        .groupBy(*CONFIGURATION_KEY)
        .agg(
            naming.dataset_percent(col("dataset")).alias("dataset_percent"),
            count("*").alias("runs"),
            avg("wall_seconds").alias("wall_mean"),
            coalesce(stddev_samp("wall_seconds"), lit(0.0)).alias("wall_std"),
            F.min("wall_seconds").alias("wall_min"),
            F.max("wall_seconds").alias("wall_max"),
            avg("engine_seconds").alias("engine_mean"),
            avg(overhead_seconds()).alias("overhead_mean"),
            input_mib.alias("input_mib"),
            try_divide(input_mib, avg("wall_seconds")).alias("throughput_mib_s"),
        )
    )


def filter_to_largest_dataset(stats: DataFrame) -> DataFrame:
    """Filter :func:`compute_configuration_stats` output to the largest dataset per env and job."""
    max_percent = F.max("dataset_percent").over(Window.partitionBy("env", "job"))
    return (
        stats.withColumn("largest", max_percent)
        .filter(col("dataset_percent") == col("largest"))
        .select(*CONFIGURATION_KEY, "dataset_percent", "runs", "wall_mean", "wall_std")
    )


def compute_io_volume(runs: DataFrame) -> DataFrame:
    """Compute mean I/O per input size: HDFS reads for MapReduce, shuffle writes for Spark."""
    io_bytes = when(
        col("tool") == naming.MAPREDUCE_TOOL, col("hdfs_read_bytes")
    ).otherwise(col("shuffle_write_bytes"))
    return (
        runs.filter(is_successful() & io_bytes.isNotNull() & isnotnull("input_bytes"))
        .groupBy(*WORKLOAD_KEYS, "input_bytes")
        .agg(
            count("*").alias("runs"),
            bytes_to_mib(col("input_bytes")).alias("input_mib"),
            avg(bytes_to_mib(io_bytes)).alias("moved_mib"),
        )
    )


def compare_consecutive_commits(runs: DataFrame) -> DataFrame:
    """Compare each commit's mean wall time with the previous commit's; positive means slower."""
    commits = (
        runs.filter(is_successful() & isnotnull("git_commit"))
        .groupBy(*CONFIGURATION_KEY, "git_commit")
        .agg(
            count("*").alias("runs"),
            F.min("started_at").alias("first_start"),
            avg("wall_seconds").alias("wall_mean"),
        )
    )
    commit_window = Window.partitionBy(*CONFIGURATION_KEY).orderBy(
        "first_start", "git_commit"
    )
    return commits.withColumns(
        {
            "previous_commit": lag("git_commit").over(commit_window),
            "change_percent": percent_change(
                lag("wall_mean").over(commit_window), col("wall_mean")
            ),
        }
    )


def run_time_model(runs: DataFrame, forecast_mib: float = FORECAST_MIB) -> DataFrame:
    """Fit a least-squares regression of wall time on input size per workload in one aggregation."""
    seconds = col("wall_seconds")
    size = bytes_to_mib(col("input_bytes"))
    intercept = regr_intercept(seconds, size)
    slope = regr_slope(seconds, size)
    r_squared = try_divide(slope * regr_sxy(seconds, size), regr_syy(seconds, size))
    return (
        runs.filter(is_successful() & size.isNotNull())
        .groupBy(*WORKLOAD_KEYS)
        .agg(
            count("*").alias("runs"),
            intercept.alias("fixed_seconds"),
            slope.alias("seconds_per_mib"),
            when(F.min(seconds) < F.max(seconds), r_squared).alias("r_squared"),
            (intercept + slope * forecast_mib).alias("forecast_seconds"),
            (F.min("input_bytes") < F.max("input_bytes")).alias("sizes_differ"),
        )
        .filter("sizes_differ")
        .drop("sizes_differ")
    )
