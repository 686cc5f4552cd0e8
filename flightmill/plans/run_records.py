"""Build the run history from each run's output files and logs.

A run files DataFrame has one row per file: ``run_id``, ``file_name`` and ``content``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, forall, isnotnull, lit, posexplode, struct, when
from pyspark.sql.types import ArrayType, DataType, StructType

from flightmill.functions.arithmetic import round_half_up
from flightmill.functions.naming import MAPREDUCE_TOOL
from flightmill.operators.columns import with_parsed_columns
from flightmill.operators.documents import (
    parse_value,
    value_fields_schema,
    with_parsed_json,
)
from flightmill.operators.joins import null_safe_join, lookup_join
from flightmill.plans.run_history import overhead_seconds
from flightmill.schemas import RUN_RECORD_SCHEMA, STORED_STAGE_SCHEMA, TIMESTAMP

RECORD_FILE = "record.json"
STAGES_FILE = "stages.json"

# Record files store ``started_at`` as ``timestamp``; the run ID comes from the directory name.
RECORD_FILE_SCHEMA = StructType(
    [field for field in RUN_RECORD_SCHEMA if field.name not in ("run_id", "started_at")]
).add("timestamp", TIMESTAMP)


def parse_records(files: DataFrame) -> DataFrame:
    """Parse a run record from each record file that contains a single complete JSON object."""
    documents = _parse_documents(
        files, RECORD_FILE, value_fields_schema(RECORD_FILE_SCHEMA.names)
    )
    records = with_parsed_columns(
        documents, RECORD_FILE_SCHEMA, col("document").getField, parse_value
    )
    return records.withColumnRenamed("timestamp", "started_at").select(
        *RUN_RECORD_SCHEMA.names
    )


def parse_stages(files: DataFrame) -> DataFrame:
    """Parse stages in either format from stage files holding one complete JSON array of objects."""
    stages = (
        _parse_documents(
            files,
            STAGES_FILE,
            ArrayType(value_fields_schema(STORED_STAGE_SCHEMA.names)),
        )
        .filter(forall("document", isnotnull))
        .select("run_id", posexplode("document").alias("place", "stage"))
    )
    return with_parsed_columns(
        stages, STORED_STAGE_SCHEMA, col("stage").getField, parse_value
    ).select("run_id", (col("place") + 1).alias("position"), *STORED_STAGE_SCHEMA.names)


def find_changed_records(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the ``incoming`` records that are new or differ from those in ``existing``."""
    return null_safe_join(incoming, existing, RUN_RECORD_SCHEMA.names, "left_anti")


def with_merge_actions(
    merged: DataFrame, existing: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Label each run in ``merged`` with its merge action: ``kept``, ``added`` or ``replaced``."""
    existing_ids = existing.select("run_id", lit("replaced").alias("action"))
    actions = (
        incoming.select("run_id")
        .join(existing_ids, "run_id", "left")
        .fillna({"action": "added"})
    )
    return lookup_join(merged, actions, ["run_id"]).fillna({"action": "kept"})


def enrich_with_log_metrics(
    runs: DataFrame, spark_summaries: DataFrame, mapreduce_summaries: DataFrame
) -> DataFrame:
    """Update run records with metrics from their tool's log summary and compute their overhead.

    Log metrics overwrite stored values even when the log metric is null. ``from_logs`` flags the
    runs that had a matching log.
    """
    is_mapreduce = col("tool") == MAPREDUCE_TOOL
    sources = (
        (spark_summaries, ~is_mapreduce),
        (mapreduce_summaries.withColumn("n_jobs", col("n_stages")), is_mapreduce),
    )
    records = runs.select(*RUN_RECORD_SCHEMA.names, lit(False).alias("from_logs"))
    for summaries, matches_tool in sources:
        metric_names = summaries.drop("run_id").columns
        has_log = matches_tool & isnotnull("log")
        updates = {
            name: when(has_log, col("log")[name]).otherwise(col(name))
            for name in metric_names
        }
        log_metrics = summaries.select("run_id", struct(*metric_names).alias("log"))
        records = (
            records.join(log_metrics, "run_id", "left")
            .withColumns({**updates, "from_logs": col("from_logs") | has_log})
            .drop("log")
        )
    rounded = records.withColumn(
        "engine_seconds", round_half_up(col("engine_seconds"), 3)
    )
    return rounded.withColumn("overhead_seconds", round_half_up(overhead_seconds(), 3))


def _parse_documents(files: DataFrame, file_name: str, schema: DataType) -> DataFrame:
    """Parse files named ``file_name`` into a ``document`` column, dropping any that fail to parse."""
    matching_files = files.filter(col("file_name") == file_name)
    return with_parsed_json(matching_files, "document", col("content"), schema).filter(
        isnotnull("document")
    )
