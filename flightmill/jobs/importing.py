"""Import CSV dataset folders into a typed table once, so that reports need not parse text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, lit, when

from flightmill.errors import CheckFailed
from flightmill.operators.execution import materialize
from flightmill.plans.dataset_files import (
    MALFORMED_OUTCOMES,
    LOADED_OUTCOME,
    SKIPPED_OUTCOMES,
    count_outcomes,
    classify_lines,
)
from flightmill.schemas import CLEAN_FLIGHT_SCHEMA, DATASET_FILE_KEY
from flightmill.sources.archives import read_lines
from flightmill.sources.sinks import replace_folders


def import_datasets(
    spark: SparkSession, input_path: str, table_path: str, quarantine_path: str
) -> DataFrame:
    """Load dataset folders into a Parquet table partitioned by dataset; quarantine malformed lines.

    Each file is parsed using its own header. In both outputs, only the partitions of the input
    datasets are overwritten. The job fails unless the row counts written to the two outputs
    reconcile with the data lines read.
    """
    classified = materialize(
        classify_lines(read_lines(spark, input_path, DATASET_FILE_KEY))
    )
    outcome = col("outcome")
    dataset = col("dataset")
    conditions = (
        lit(True),
        outcome == LOADED_OUTCOME,
        outcome.isin(*MALFORMED_OUTCOMES),
    )
    dataset_names = classified.agg(
        *(collect_set(when(condition, dataset)) for condition in conditions)
    ).first()
    input_datasets, loaded_datasets, malformed_datasets = map(set, dataset_names)

    flights = classified.filter(outcome == LOADED_OUTCOME).select(
        *DATASET_FILE_KEY, "line_no", *CLEAN_FLIGHT_SCHEMA.names
    )
    malformed = classified.filter(outcome.isin(*MALFORMED_OUTCOMES)).drop(
        *CLEAN_FLIGHT_SCHEMA.names
    )
    loaded = replace_folders(
        flights, table_path, "dataset", input_datasets - loaded_datasets
    )
    quarantined = replace_folders(
        malformed, quarantine_path, "dataset", input_datasets - malformed_datasets
    )

    processed = (
        loaded.withColumn("outcome", lit(LOADED_OUTCOME))
        .unionByName(quarantined, allowMissingColumns=True)
        .filter(dataset.isin(list(input_datasets)))
        .unionByName(classified.filter(outcome.isin(*SKIPPED_OUTCOMES)))
    )
    outcome_counts = materialize(count_outcomes(processed))
    negated_input_counts = classified.groupBy(*DATASET_FILE_KEY, "outcome").agg(
        (-count("*")).alias("lines")
    )
    count_diffs = (
        outcome_counts.select(*negated_input_counts.columns)
        .union(negated_input_counts)
        .groupBy(*DATASET_FILE_KEY, "outcome")
        .sum()
    )
    if mismatch := count_diffs.filter(col("sum(lines)") != 0).first():
        raise CheckFailed(
            f"the rows stored do not add up to the lines read: {mismatch.asDict()}"
        )
    return outcome_counts
