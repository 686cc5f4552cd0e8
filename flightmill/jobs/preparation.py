"""Dataset preparation jobs: cleaning, data quality reporting, sampling and replication."""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from flightmill.functions import naming
from flightmill.operators import sampling
from flightmill.operators.execution import materialize, ensure_parallelism
from flightmill.operators.validation import filter_valid
from flightmill.plans import cleaning, quality
from flightmill.schemas import RAW_FLIGHT_SCHEMA
from flightmill.sources.sinks import write_table
from flightmill.sources.tables import cast_columns_to_string, read_table
from flightmill.storage import join_path

SAMPLE_FRACTIONS = (0.01, 0.2, 0.5, 0.7)
SAMPLE_SEED = 42
REPLICA_FACTORS = (2, 5)


def prepare(
    spark: SparkSession, input_path: str, output_path: str, keep_dest: bool = True
) -> DataFrame:
    """Clean raw flights and write a CSV dataset with nine columns, or eight without dest."""
    raw = read_table(spark, input_path, RAW_FLIGHT_SCHEMA)
    return write_table(cleaning.clean_flights(raw, keep_dest), output_path, "csv")


def report_quality(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    created_at: datetime | None = None,
) -> DataFrame:
    """Write a JSON data quality report covering everything that cleaning drops or modifies."""
    raw = read_table(spark, input_path, RAW_FLIGHT_SCHEMA)
    audit_df = quality.flight_ledger(raw)
    return _write_quality_report(
        audit_df, len(raw.columns), input_path, output_path, created_at
    )


def quarantine(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Write raw flights that fail validation to a Parquet table, with their rejection reasons."""
    raw = read_table(spark, input_path, RAW_FLIGHT_SCHEMA)
    return write_table(cleaning.get_rejected_flights(raw), output_path, "parquet")


def cut_samples(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    fractions: Sequence[float] = SAMPLE_FRACTIONS,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Write nested samples of a dataset as CSV folders named flights_<percent>."""
    percents = _to_integer_percents(fractions)
    largest_sample = _draw_largest_sample(read_table(spark, input_path), seed, percents)
    _write_samples(largest_sample, output_path, percents)
    return sampling.nested_samples(largest_sample, percents)


def replicate(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    factors: Sequence[int] = REPLICA_FACTORS,
) -> DataFrame:
    """Replicate a dataset by each factor and write CSV folders named flights_x<factor>."""
    replicas = _build_replicas(
        ensure_parallelism(read_table(spark, input_path)), factors
    )
    _write_replicas(replicas, output_path)
    labeled = (
        df.select(lit(name).alias("dataset"), "*") for name, df in replicas.items()
    )
    return reduce(DataFrame.unionByName, labeled)


def publish(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quality_path: str,
    fractions: Sequence[float] = SAMPLE_FRACTIONS,
    factors: Sequence[int] = REPLICA_FACTORS,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Clean raw flights and publish the quality report, the full dataset, its samples and replicas.

    The raw flights are read once. Every step overwrites its output folder, so an interrupted job
    is safe to rerun. A failure in any step aborts the job.
    """
    percents = _to_integer_percents(fractions)
    raw = read_table(spark, input_path, RAW_FLIGHT_SCHEMA)
    audit_df = materialize(quality.flight_ledger(raw))
    _write_quality_report(audit_df, len(raw.columns), input_path, quality_path)

    cleaned = cast_columns_to_string(cleaning.to_clean_layout(filter_valid(audit_df)))
    full_dataset = write_table(
        cleaned, join_path(output_path, naming.FULL_DATASET), "csv"
    )
    datasets = {
        naming.FULL_DATASET: full_dataset,
        **_write_samples(
            _draw_largest_sample(full_dataset, seed, percents), output_path, percents
        ),
        **_write_replicas(_build_replicas(cleaned, factors), output_path),
    }
    row_counts = (
        df.agg(lit(name).alias("dataset"), count("*").alias("row_count"))
        for name, df in datasets.items()
    )
    return reduce(DataFrame.unionByName, row_counts).select(
        "dataset",
        naming.dataset_kind(col("dataset")).alias("kind"),
        naming.dataset_percent(col("dataset")).alias("percent"),
        "row_count",
    )


def _write_quality_report(
    audit_df: DataFrame,
    raw_column_count: int,
    source_path: str,
    output_path: str,
    created_at: datetime | None = None,
) -> DataFrame:
    summary = materialize(quality.build_quality_summary(audit_df, raw_column_count))
    write_table(
        quality.build_quality_document(summary, source_path, created_at),
        output_path,
        "json",
    )
    return quality.unpivot_quality_summary(summary)


def _draw_largest_sample(
    df: DataFrame, seed: int, percents: Sequence[int]
) -> DataFrame:
    """Return the largest sample cast to strings, with the random draw column for subsampling."""
    with_draws = sampling.with_random_draw(
        cast_columns_to_string(df), seed, sampling.file_split_key()
    )
    return materialize(
        with_draws.filter(col(sampling.RANDOM_DRAW_COLUMN) < max(percents) / 100)
    )


def _to_integer_percents(fractions: Sequence[float]) -> list[int]:
    percents = sorted({round(100 * fraction, 6) for fraction in fractions})
    if not all(0 < percent <= 100 and percent == int(percent) for percent in percents):
        raise ValueError(
            f"fractions must be whole percents from 0.01 to 1, not {list(fractions)}"
        )
    return [int(percent) for percent in percents]


def _write_samples(
    largest_sample: DataFrame, root: str, percents: Sequence[int]
) -> dict[str, DataFrame]:
    percent_by_name = {
        f"{naming.SAMPLE_PREFIX}{percent}": percent for percent in percents
    }
    return {
        name: write_table(
            sampling.sample(largest_sample, percent), join_path(root, name), "csv"
        )
        for name, percent in percent_by_name.items()
    }


def _build_replicas(df: DataFrame, factors: Sequence[int]) -> dict[str, DataFrame]:
    return {f"{naming.REPLICA_PREFIX}{n}": sampling.replicate(df, n) for n in factors}


def _write_replicas(
    replicas: Mapping[str, DataFrame], root: str
) -> dict[str, DataFrame]:
    return {
        name: write_table(df.drop("copy_no"), join_path(root, name), "csv")
        for name, df in replicas.items()
    }
