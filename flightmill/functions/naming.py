"""Column expressions that extract metadata from dataset names and run IDs."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    floor,
    lit,
    regexp_extract,
    regexp_replace,
    substr,
    try_multiply,
    when,
)

from flightmill.functions.coding import first_matching_label

# Dataset directory names: the full dataset, samples by percentage and replicas by factor, each
# with an optional suffix for the eight-column schema.
FULL_DATASET = "flights_cleaned"
SAMPLE_PREFIX = "flights_"
REPLICA_PREFIX = "flights_x"
NARROW_SUFFIX = "-8c"

# Display labels for the eight-column schema and the tools.
NARROW_LABEL = " senza dest"
TOOL_LABELS = {"spark-core": "Spark Core", "spark-sql": "Spark SQL", "hive": "Hive"}

ENVIRONMENTS = ("local", "yarn", "aws")
MAPREDUCE_TOOL = "hive"

# Run ID format: timestamp-env-tool-job-dataset-rN.
RUN_ID_PATTERN = (
    rf"(?s)\A([0-9]{{8}}-[0-9]{{6}})-({'|'.join(ENVIRONMENTS)})-({'|'.join(TOOL_LABELS)})"
    r"-(job_[0-9])-(.+)-r([0-9]+)\z"
)
RUN_DAY_SQL = "if(run_id RLIKE '^[0-9]{8}-', int(left(run_id, 8)), 0)"


def run_partition_expr(num_buckets: int) -> str:
    """Return a SQL expression partitioning runs by day and hash bucket. Free-form IDs use day 0."""
    return f"{RUN_DAY_SQL} * {num_buckets}L + pmod(xxhash64(run_id), {num_buckets})"


def has_narrow_schema(dataset: Column) -> Column:
    """Check whether a dataset name indicates the eight-column schema."""
    return dataset.endswith(NARROW_SUFFIX)


def base_dataset(dataset: Column) -> Column:
    """Strip the schema suffix from a dataset name."""
    return regexp_replace(dataset, rf"{NARROW_SUFFIX}\z", "")


def sample_percent(dataset: Column) -> Column:
    """Return N for a dataset named exactly ``flights_N``, otherwise null."""
    return _parse_numeric_suffix(dataset, SAMPLE_PREFIX)


def replica_factor(dataset: Column) -> Column:
    """Return N for a dataset named exactly ``flights_xN``, otherwise null."""
    return _parse_numeric_suffix(dataset, REPLICA_PREFIX)


def dataset_percent(dataset: Column) -> Column:
    """Return a dataset's size as a percentage of the full dataset, or null for an unknown name."""
    return coalesce(*_percent_by_kind(dataset).values()).try_cast("int")


def dataset_kind(dataset: Column) -> Column:
    """Classify a dataset as ``full``, ``sample`` or ``replica``. Unknown names return null."""
    percents = _percent_by_kind(dataset)
    return first_matching_label(
        {kind: percent.isNotNull() for kind, percent in percents.items()}
    )


def dataset_label(dataset: Column) -> Column:
    """Return a chart label such as ``20%`` or ``5×``. Unknown names are returned as is."""
    percent = dataset_percent(dataset)
    size = when(percent > 100, concat(floor(percent / 100), lit("×"))).otherwise(
        concat(percent, lit("%"))
    )
    schema_label = when(has_narrow_schema(dataset), NARROW_LABEL).otherwise("")
    return coalesce(concat(size, schema_label), dataset)


def parse_run_id(run_id: Column) -> dict[str, Column]:
    """Parse a run ID into its six fields, all of which are null for a free-form ID."""
    timestamp, env, tool, job, dataset, repetition = (
        when(
            run_id.rlike(RUN_ID_PATTERN), regexp_extract(run_id, RUN_ID_PATTERN, group)
        )
        for group in range(1, 7)
    )
    iso_timestamp = regexp_replace(
        timestamp, r"(....)(..)(..)-(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    return {
        "started_at": iso_timestamp.try_cast("timestamp_ntz"),
        "env": env,
        "tool": tool,
        "job": job,
        "dataset": dataset,
        "repetition": repetition.try_cast("int"),
    }


def _parse_numeric_suffix(name: Column, prefix: str) -> Column:
    digits = substr(name, lit(len(prefix) + 1))
    return when(name.rlike(rf"\A{prefix}[0-9]+\z"), digits.try_cast("bigint"))


def _percent_by_kind(dataset: Column) -> dict[str, Column]:
    base_name = base_dataset(dataset)
    return {
        "full": when(base_name == FULL_DATASET, 100),
        "sample": sample_percent(base_name),
        "replica": try_multiply(replica_factor(base_name), lit(100)),
    }
