"""Job that publishes the metrics for the benchmark report."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmill.errors import CheckFailed
from flightmill.jobs.preparation import report_quality
from flightmill.operators.execution import materialize
from flightmill.plans import benchmarks, dataset_files, quality
from flightmill.plans.overviews import build_benchmark_metrics
from flightmill.schemas import (
    DATASET_FILE_KEY,
    IMPORTED_TIMING_SCHEMA,
    RUN_RECORD_SCHEMA,
)
from flightmill.sources.archives import read_lines
from flightmill.sources.sinks import write_report
from flightmill.sources.tables import read_table
from flightmill.storage import join_path


def publish_figures(
    spark: SparkSession,
    quality_path: str,
    datasets_path: str,
    runs_path: str,
    timings_path: str,
    output_path: str,
    raw_path: str | None = None,
    created_at: datetime | None = None,
) -> DataFrame:
    """Write data quality, dataset sizes, timings, timing ratios and the latest run as one table.

    Runs that predate the stored quality report are excluded because they read different data.
    If ``raw_path`` is set, that report is regenerated first, dated ``created_at`` (default: now).
    """
    if raw_path:
        report_quality(spark, raw_path, quality_path, created_at)
    quality_df = spark.read.schema(quality.DOCUMENT_METRICS_SCHEMA).json(quality_path)
    prepared_at = quality_df.agg(F.max("created_at")).first()[0]
    if prepared_at is None:
        raise CheckFailed(
            f"{quality_path} holds no quality report with a creation time"
        )

    runs_df = read_table(spark, runs_path, RUN_RECORD_SCHEMA)
    timings_df = read_table(spark, timings_path, IMPORTED_TIMING_SCHEMA)
    eligible_df = benchmarks.filter_eligible_runs(runs_df, prepared_at)
    results_df = materialize(benchmarks.aggregate_results(eligible_df, timings_df))
    matrix_path = join_path(output_path, "timing_matrix")
    write_report(
        benchmarks.pivot_timings_by_dataset(results_df),
        matrix_path,
        ["env", "job", "tool"],
    )

    catalog_df = dataset_files.catalog(
        read_lines(spark, datasets_path, DATASET_FILE_KEY)
    )
    metrics_df = build_benchmark_metrics(
        quality.unpivot_quality_document(quality_df), catalog_df, results_df, runs_df
    )
    return write_report(
        metrics_df, join_path(output_path, "figures"), metrics_df.columns
    )
