"""Queries that compare run times across tools, sizes, environments and code versions."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.jobs import figures, history
from flightmill.plans import benchmarks, run_history, run_statistics
from flightmill.queries.tables import load, table_path
from flightmill.storage import create_temp_folder


def benchmark_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published timings: latest-batch means per configuration, plus imported timings."""
    timings = load(spark, data_dir, "imported_timings")
    return benchmarks.aggregate_results(_load_eligible_runs(spark, data_dir), timings)


def benchmark_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the individual runs used to compute the published timings."""
    return benchmarks.get_latest_batch_runs(_load_eligible_runs(spark, data_dir))


def timing_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the published wall times to one column per dataset."""
    return benchmarks.pivot_timings_by_dataset(benchmark_results(spark, data_dir))


def environment_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cluster and cloud wall times relative to local runs on the full dataset."""
    return benchmarks.compute_environment_ratios(benchmark_results(spark, data_dir))


def scaling_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how wall time scales from the 1% sample to the full dataset and the 5x replica."""
    return benchmarks.compute_scaling_ratios(benchmark_results(spark, data_dir))


def compare_layout_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare input size and run time with and without the ``dest`` column."""
    return benchmarks.compare_layouts(load(spark, data_dir, "run_records"))


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize wall time, engine time, overhead and throughput per configuration."""
    runs_path = table_path(data_dir, "run_records")
    timings_path = table_path(data_dir, "imported_timings")
    return history.summarize_runs(
        spark, runs_path, timings_path, create_temp_folder(spark, "stats")
    )


def largest_dataset_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tool's timings on the largest dataset processed per environment and job."""
    stats = run_statistics.compute_configuration_stats(
        _load_full_history(spark, data_dir)
    )
    return run_statistics.filter_to_largest_dataset(stats)


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run history totals: runs, failures, time spent and data processed."""
    return run_history.totals(_load_full_history(spark, data_dir))


def io_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tool's I/O volume relative to its input size."""
    return run_statistics.compute_io_volume(load(spark, data_dir, "run_records"))


def commit_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each commit's mean wall time with that of the previous commit."""
    return run_statistics.compare_consecutive_commits(
        load(spark, data_dir, "run_records")
    )


def fit_run_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each workload's fixed cost and cost per MiB, and predict its run time for 10 GiB."""
    return run_statistics.run_time_model(load(spark, data_dir, "run_records"))


def publish_benchmark_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish data quality, dataset sizes, timings, their ratios and the latest run as a table."""
    return figures.publish_figures(
        spark,
        quality_path=create_temp_folder(spark, "quality"),
        datasets_path=table_path(data_dir, "dataset_lines"),
        runs_path=table_path(data_dir, "run_records"),
        timings_path=table_path(data_dir, "imported_timings"),
        output_path=create_temp_folder(spark, "figures"),
        raw_path=table_path(data_dir, "flights_raw"),
        created_at=benchmarks.CURRENT_DATA_SINCE,
    )


def _load_eligible_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return benchmarks.filter_eligible_runs(load(spark, data_dir, "run_records"))


def _load_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_history.union_imported_timings(
        load(spark, data_dir, "run_records"), load(spark, data_dir, "imported_timings")
    )
