"""Overviews derived solely from existing reports, and a consolidated benchmark metrics table."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from flightmill.operators.ranking import first_per_key
from flightmill.plans import benchmarks
from flightmill.plans.airport_report import (
    rank_airports_by_flights,
    rank_leading_causes,
)
from flightmill.plans.carrier_report import roll_up_by_carrier
from flightmill.plans.run_history import get_latest_runs
from flightmill.plans.run_statistics import WORKLOAD_KEYS
from flightmill.schemas import CONFIGURATION_KEY


def build_report_overviews(
    carriers: DataFrame, airports: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Summarize carrier reports by carrier, and airport reports by airport and leading cause.

    ``report_rows`` is the number of rows aggregated into each ``item`` of a ``section``.
    """

    def build_section(
        name: str, df: DataFrame, item_column: str, count_column: str
    ) -> DataFrame:
        renamed = df.withColumnsRenamed(
            {item_column: "item", count_column: "report_rows"}
        )
        return renamed.withColumn("section", lit(name))

    sections = [
        build_section(
            "carrier", roll_up_by_carrier(carriers, group_keys), "carrier", "airports"
        ),
        build_section(
            "airport",
            rank_airports_by_flights(airports, group_keys),
            "origin",
            "months",
        ),
        build_section(
            "cause",
            rank_leading_causes(airports, group_keys),
            "cause",
            "airport_months",
        ),
    ]
    measures = ["report_rows", "flights", "avg_arr_delay", "cancellation_rate"]
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), sections
    )
    return combined.select(*group_keys, "section", "item", "position", *measures)


def build_benchmark_metrics(
    quality_metrics: DataFrame, catalog: DataFrame, results: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return all benchmark report metrics, keyed by ``source``, ``subject`` and ``figure``.

    Measured timings take precedence over imported ones, and metrics without a value are dropped.
    """
    timings = first_per_key(results, CONFIGURATION_KEY, ["imported"])
    mean_columns = [name for name, dtype in results.dtypes if dtype == "double"]
    environment_ratios = benchmarks.compute_environment_ratios(results)
    scaling_ratios = benchmarks.compute_scaling_ratios(results)
    sources = [
        quality_metrics.select(lit("quality_report"), "section", "item", "value"),
        _unpivot_metrics(
            "dataset_catalog",
            catalog,
            ["dataset"],
            ["row_count", "size_mib", "percent"],
        ),
        _unpivot_metrics(
            "benchmark_results",
            timings,
            CONFIGURATION_KEY,
            ["repetitions", *mean_columns],
        ),
        _unpivot_metrics(
            "environment_ratios",
            environment_ratios,
            ["job", "tool"],
            ["yarn_ratio", "aws_ratio"],
        ),
        _unpivot_metrics(
            "scaling_ratios",
            scaling_ratios,
            WORKLOAD_KEYS,
            ["sample_to_full", "full_to_x5"],
        ),
        _unpivot_metrics(
            "newest_run",
            get_latest_runs(runs, []),
            ["run_id"],
            ["wall_seconds", "return_code"],
        ),
    ]
    metrics = reduce(DataFrame.union, sources).toDF(
        "source", "subject", "figure", "value"
    )
    return metrics.dropna(subset="value")


def _unpivot_metrics(
    source: str,
    df: DataFrame,
    subject_columns: Sequence[str],
    metric_names: Sequence[str],
) -> DataFrame:
    id_columns = [
        lit(source).alias("source"),
        concat_ws(":", *subject_columns).alias("subject"),
    ]
    value_columns = [col(name).cast("double").alias(name) for name in metric_names]
    return df.select(*id_columns, *value_columns).unpivot(
        ["source", "subject"], None, "figure", "value"
    )
