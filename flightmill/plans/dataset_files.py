"""Parse, profile and audit dataset directories read as lines of text.

Inputs have the columns ``dataset``, ``file_name`` and ``line``, plus a column that orders the lines
within a file. Headers may differ between files, and any line may be malformed.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    desc,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    octet_length,
    posexplode,
    size,
    struct,
    when,
)

from flightmill.functions import naming
from flightmill.functions.arithmetic import bytes_to_mib, round_half_up, total
from flightmill.functions.coding import first_matching_label
from flightmill.functions.parsing import (
    INTEGER,
    is_decimal,
    null_if_empty,
    split_fields,
)
from flightmill.operators.columns import with_parsed_columns
from flightmill.operators.execution import materialize, with_column_once
from flightmill.operators.joins import broadcast_if_small, lookup_join
from flightmill.schemas import (
    CLEAN_FLIGHT_SCHEMA,
    DATASET_FILE_KEY,
    NARROW_CLEAN_FLIGHT_SCHEMA,
)

# Types from the narrowest to the widest; each can hold all values of those before it.
INFERRED_TYPES = ("int", "bigint", "double", "string")

# Possible import outcomes for a line, in order of precedence.
SKIPPED_OUTCOMES = ("empty", "header")
MALFORMED_OUTCOMES = ("field_count", "unreadable_number", "missing_key")
LOADED_OUTCOME = "loaded"
NUMERIC_COLUMNS = ("month", "dep_delay", "arr_delay", "cancelled")
REQUIRED_COLUMNS = ("month", "origin", "cancelled")

POSITIONAL_FIELDS = tuple(
    f"field_{position}" for position in range(1, len(CLEAN_FLIGHT_SCHEMA) + 1)
)


def with_headers(
    lines: DataFrame, order_col: str = "line_no", **header_columns: Column
) -> DataFrame:
    """Add the file's ``header`` and an ``is_data`` flag to each line.

    ``header_columns`` are additional columns, computed from the header once per file.
    """
    headers = lines.groupBy(*DATASET_FILE_KEY).agg(
        min_by("line", order_col).alias("header")
    )
    joined = lookup_join(
        lines.drop(order_col), headers.withColumns(header_columns), DATASET_FILE_KEY
    )
    return joined.withColumn(
        "is_data", (col("line") != "") & (col("line") != col("header"))
    )


def parse_flights_by_header(lines: DataFrame, order_col: str = "line_no") -> DataFrame:
    """Parse lines into typed flights, resolving column positions from each file's header."""
    data_lines = _with_column_positions(lines, order_col).filter("is_data")
    tokenized = with_column_once(data_lines, "fields", split_fields(col("line")))
    return _cast_flight_columns(tokenized, DATASET_FILE_KEY, _raw_fields_by_header())


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse each numbered line as a flight and add its ``outcome``: skipped, malformed or loaded."""
    with_positions = _with_column_positions(
        lines.withColumn("order", col("line_no")), "order"
    )
    tokenized = with_column_once(with_positions, "fields", split_fields(col("line")))
    raw_fields = {
        name: null_if_empty(field) for name, field in _raw_fields_by_header().items()
    }
    parse_failures = (
        isnotnull(raw_fields[name]) & isnull(name) for name in NUMERIC_COLUMNS
    )
    conditions = (
        col("line") == "",
        col("line") == col("header"),
        size("fields") != col("width"),
        reduce(or_, parse_failures),
        reduce(or_, map(isnull, REQUIRED_COLUMNS)),
    )
    outcome = coalesce(
        first_matching_label(
            dict(zip((*SKIPPED_OUTCOMES, *MALFORMED_OUTCOMES), conditions))
        ),
        lit(LOADED_OUTCOME),
    )
    return with_parsed_columns(tokenized, CLEAN_FLIGHT_SCHEMA, raw_fields.get).select(
        *DATASET_FILE_KEY,
        "line_no",
        outcome.alias("outcome"),
        when(outcome != LOADED_OUTCOME, col("line")).alias("line"),
        *CLEAN_FLIGHT_SCHEMA.names,
    )


def count_outcomes(classified_lines: DataFrame) -> DataFrame:
    """Count lines per file and outcome, with control totals for the loaded lines."""
    is_loaded = col("outcome") == LOADED_OUTCOME
    return classified_lines.groupBy(*DATASET_FILE_KEY, "outcome").agg(
        count("*").alias("lines"),
        F.min("line_no").alias("first_line_no"),
        when(is_loaded, total("dep_delay")).alias("dep_delay_sum"),
        when(is_loaded, total("arr_delay")).alias("arr_delay_sum"),
    )


def parse_flights_by_position(df: DataFrame) -> DataFrame:
    """Parse ``POSITIONAL_FIELDS`` into typed flights, choosing the schema by ``dataset`` name.

    Rows without a parseable month are dropped, which also removes header rows.
    """
    wide_fields = dict(zip(CLEAN_FLIGHT_SCHEMA.names, map(col, POSITIONAL_FIELDS)))
    narrow_fields = dict(
        zip(NARROW_CLEAN_FLIGHT_SCHEMA.names, map(col, POSITIONAL_FIELDS))
    )
    is_narrow = naming.has_narrow_schema(col("dataset"))
    raw_fields = {
        name: when(is_narrow, narrow_fields.get(name)).otherwise(wide_fields[name])
        for name in wide_fields
    }
    return _cast_flight_columns(df, ["dataset"], raw_fields).filter(isnotnull("month"))


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column in each dataset."""
    # Keep header and empty lines, with null fields, so that columns without values are still listed.
    fields = when(col("is_data"), split_fields(col("line")))
    lines_with_headers = with_headers(lines, names=split_fields(col("header")))
    tokenized = lines_with_headers.select("dataset", "names", fields.alias("fields"))
    values = tokenized.select(
        "*", posexplode("names").alias("place", "column_name")
    ).withColumn("value", null_if_empty(get("fields", "place")))
    max_type_rank = coalesce(
        F.max(_type_rank(col("value"))), lit(INFERRED_TYPES.index("string"))
    )
    return values.groupBy("dataset", "column_name").agg(
        get(lit(list(INFERRED_TYPES)), max_type_rank).alias("inferred_type"),
        count("value").alias("value_count"),
    )


def catalog(lines: DataFrame) -> DataFrame:
    """Return the file count, row count, size, scale and kind of each dataset."""
    file_stats = lines.groupBy(*DATASET_FILE_KEY).agg(
        (count("*") - 1).alias("row_count"),
        F.sum(octet_length("line") + 1).alias("size_bytes"),
    )
    return file_stats.groupBy("dataset").agg(
        count("*").alias("files"),
        F.sum("row_count").alias("row_count"),
        F.sum("size_bytes").alias("size_bytes"),
        round_half_up(bytes_to_mib(F.sum("size_bytes")), 1).alias("size_mib"),
        naming.dataset_percent(col("dataset")).alias("percent"),
        naming.dataset_kind(col("dataset")).alias("kind"),
    )


def audit_derived_datasets(lines: DataFrame) -> DataFrame:
    """Check that each sample is a subset of its parent and each replica is an exact multiple of it.

    Each line has a positive weight in its own dataset and a negative weight in that dataset's
    children. One aggregation by dataset and line text then covers every comparison, and duplicate
    lines are combined before the shuffle.
    """
    lineage = materialize(_build_dataset_lineage(lines.select("dataset").distinct()))
    child_weight = struct(col("dataset").alias("source"), lit(1).alias("weight"))
    parent_weight = struct(
        col("parent").alias("source"), (-col("factor")).alias("weight")
    )
    weights = lineage.select("dataset", inline(array(child_weight, parent_weight)))

    data_lines = (
        with_headers(lines)
        .filter("is_data")
        .select(col("dataset").alias("source"), "line")
    )
    surplus = col("surplus")
    counts = (
        data_lines.join(broadcast_if_small(weights), "source")
        .groupBy("dataset", "line")
        .agg(
            count_if(col("weight") > 0).alias("held"), F.sum("weight").alias("surplus")
        )
        .groupBy("dataset")
        .agg(
            F.sum("held").alias("row_count"),
            total(when(surplus > 0, surplus)).alias("extra_lines"),
            total(when(surplus < 0, -surplus)).alias("lacking"),
        )
    )
    missing_count = when(col("is_replica"), col("lacking")).otherwise(0)
    return (
        lineage.join(counts, "dataset", "left")
        .fillna(0)
        .select(
            "dataset",
            "parent",
            "row_count",
            "extra_lines",
            missing_count.alias("missing_lines"),
        )
        .withColumn("passed", (col("extra_lines") == 0) & (col("missing_lines") == 0))
    )


def _with_column_positions(lines: DataFrame, order_col: str) -> DataFrame:
    """Apply :func:`with_headers`, adding the header's ``width`` and each flight column's index."""
    header_names = split_fields(col("header"))
    positions = {
        f"{name}_place": array_position(header_names, name).cast("int") - 1
        for name in CLEAN_FLIGHT_SCHEMA.names
    }
    return with_headers(lines, order_col, width=size(header_names), **positions)


def _raw_fields_by_header() -> dict[str, Column]:
    return {name: get("fields", f"{name}_place") for name in CLEAN_FLIGHT_SCHEMA.names}


def _build_dataset_lineage(datasets: DataFrame) -> DataFrame:
    """Return each sample and replica with its ``parent`` dataset and replication ``factor``."""
    parsed = datasets.withColumns(
        {
            "percent": naming.sample_percent(col("dataset")),
            "factor": naming.replica_factor(col("dataset")),
        }
    )
    derived_datasets = parsed.filter(coalesce("percent", "factor").isNotNull())
    is_replica = isnotnull("factor")
    larger_samples_window = (
        Window.partitionBy(is_replica)
        .orderBy(desc("percent"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    parent_sample = F.min(struct("percent", "dataset")).over(larger_samples_window)[
        "dataset"
    ]
    return derived_datasets.select(
        "dataset",
        coalesce(when(~is_replica, parent_sample), lit(naming.FULL_DATASET)).alias(
            "parent"
        ),
        coalesce("factor", lit(1)).alias("factor"),
        is_replica.alias("is_replica"),
    )


def _cast_flight_columns(
    df: DataFrame, keys: Sequence[str], raw_fields: Mapping[str, Column]
) -> DataFrame:
    typed = with_parsed_columns(
        df, CLEAN_FLIGHT_SCHEMA, lambda name: null_if_empty(raw_fields[name])
    )
    return typed.select(*keys, *CLEAN_FLIGHT_SCHEMA.names)


def _type_rank(value: Column) -> Column:
    """Return the index in ``INFERRED_TYPES`` of the narrowest type that can represent ``value``."""
    rank = INFERRED_TYPES.index
    bigint_value = when(value.rlike(INTEGER), value.try_cast("bigint"))
    return (
        when(bigint_value.try_cast("int").isNotNull(), rank("int"))
        .when(bigint_value.isNotNull(), rank("bigint"))
        .when(is_decimal(value), rank("double"))
        .when(value.isNotNull(), rank("string"))
    )
