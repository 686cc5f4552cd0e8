"""Read, archive and audit the text report outputs of previous runs.

An output is the set of lines for one batch or environment, job, dataset and tool. Some tools write
a header and some do not. None of these functions requires an output to fit in a single task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    length,
    lit,
    ltrim,
    size,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegralType

from flightmill.functions.arithmetic import total
from flightmill.functions.coding import decode
from flightmill.functions.parsing import (
    DIGITS_PATTERN,
    NUMBER_PATTERN,
    null_if_empty,
    parse_as,
    parse_integer,
    split_fields,
)
from flightmill.operators.columns import with_parsed_columns
from flightmill.operators.execution import materialize, with_column_once
from flightmill.operators.joins import broadcast_if_small, null_safe_join, lookup_join
from flightmill.operators.ranking import top_n_per_group
from flightmill.operators.sequences import OrderedGroups
from flightmill.plans.run_history import get_latest_runs, is_successful
from flightmill.schemas import (
    AIRPORT_JOB,
    CARRIER_JOB,
    REPORT_SCHEMA_BY_JOB,
    REPORT_OUTPUT_KEY,
)

PREVIEW_ROWS = 10

# The third field of both reports is a count, which distinguishes data rows from headers.
DATA_ROW_PATTERN = rf"\A[^,]*,[^,]*,{NUMBER_PATTERN}(?:,|\z)"


def output_key_columns(df: DataFrame) -> list[str]:
    """Return the columns of ``df`` that identify an output."""
    return [name for name in ("env", *REPORT_OUTPUT_KEY) if name in df.columns]


def list_outputs(lines: DataFrame) -> DataFrame:
    """Return each output with its ``data_rows`` count and its ``header_line_no``, if any."""
    is_non_empty = col("line") != ""
    first_line_no = F.min(when(is_non_empty, col("line_no")))
    first_non_data_line_no = F.min(
        when(is_non_empty & ~_looks_like_data_row(), col("line_no"))
    )
    header_line_no = when(first_line_no == first_non_data_line_no, first_line_no)
    outputs = lines.groupBy(*output_key_columns(lines)).agg(
        header_line_no.alias("header_line_no"),
        (count_if(is_non_empty) - header_line_no.isNotNull().cast("int")).alias(
            "data_rows"
        ),
    )
    return materialize(outputs)


def filter_data_lines(lines: DataFrame, outputs: DataFrame) -> DataFrame:
    """Drop empty lines and the headers detected by :func:`list_outputs`."""
    headers = outputs.select(
        *output_key_columns(outputs), col("header_line_no").alias("line_no")
    )
    non_empty_lines = lines.filter(col("line") != "")
    return non_empty_lines.join(
        broadcast_if_small(headers.dropna()), headers.columns, "left_anti"
    )


def get_latest_runs_with_output(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each configuration's latest successful run that has an output in ``lines``."""
    output_keys = lines.select(*REPORT_OUTPUT_KEY).distinct()
    successful = runs.filter(is_successful()).select(
        "run_id", "started_at", "env", *REPORT_OUTPUT_KEY
    )
    return get_latest_runs(
        lookup_join(successful, output_keys, REPORT_OUTPUT_KEY, "left_semi")
    )


def build_previews(
    data_lines: DataFrame, outputs: DataFrame, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first ``num_rows`` data lines of each output, with its total data row count."""
    preview_lines = top_n_per_group(
        data_lines, REPORT_OUTPUT_KEY, ["line_no"], num_rows
    )
    return preview_lines.join(outputs, list(REPORT_OUTPUT_KEY)).select(
        *REPORT_OUTPUT_KEY, "position", "line", col("data_rows").alias("output_rows")
    )


def prepend_job_header(data_lines: DataFrame, outputs: DataFrame) -> DataFrame:
    """Add a header with the job's column names to each output, as line 0."""
    headers = {
        job: ",".join(schema.names) for job, schema in REPORT_SCHEMA_BY_JOB.items()
    }
    header_lines = outputs.select(
        *REPORT_OUTPUT_KEY,
        lit(0).alias("line_no"),
        decode(col("job"), headers).alias("line"),
    )
    return data_lines.select(*header_lines.columns).unionByName(header_lines.dropna())


def parse_report_rows(lines: DataFrame) -> DataFrame:
    """Parse both reports' complete rows into one typed table; the other job's columns are null."""

    def parse_job_rows(job: str) -> DataFrame:
        schema = REPORT_SCHEMA_BY_JOB[job]
        split_lines = _with_fields(lines.filter(col("job") == job))
        rows = split_lines.filter(
            _has_all_fields() & get("fields", 2).rlike(DIGITS_PATTERN)
        )
        raw_fields = {
            name: get("fields", index) for index, name in enumerate(schema.names)
        }
        return with_parsed_columns(rows, schema, raw_fields.get, _parse_field).select(
            *REPORT_OUTPUT_KEY, *schema.names
        )

    return parse_job_rows(CARRIER_JOB).unionByName(
        parse_job_rows(AIRPORT_JOB), allowMissingColumns=True
    )


def audit(lines: DataFrame) -> DataFrame:
    """Count issues a key-based diff misses: malformed rows, duplicate keys and unsorted rows."""
    known_job_lines = lines.filter(col("job").isin(*REPORT_SCHEMA_BY_JOB))
    outputs = list_outputs(known_job_lines)

    # Secondary sort: third field descending (carrier report) or second ascending (airport report).
    is_descending = col("job") == CARRIER_JOB
    sort_field = get(
        "fields", when(is_descending, 2).when(col("job") == AIRPORT_JOB, 1)
    )
    well_formed = (
        _with_fields(filter_data_lines(known_job_lines, outputs))
        .filter(_has_all_fields() & sort_field.rlike(DIGITS_PATTERN))
        .select(
            *REPORT_OUTPUT_KEY,
            "line_no",
            get("fields", 0).alias("key_1"),
            get("fields", 1).alias("key_2"),
            _numeric_sort_key(sort_field).alias("number"),
        )
    )
    rows = (
        OrderedGroups.of(well_formed, REPORT_OUTPUT_KEY, ["line_no"])
        .with_last_before("previous", struct("key_1", "number"))
        .to_frame()
    )
    key = col("key_1")
    number = col("number")
    previous = col("previous")
    number_out_of_order = when(is_descending, number > previous["number"]).otherwise(
        number < previous["number"]
    )
    out_of_order = (key < previous["key_1"]) | (
        (key == previous["key_1"]) & number_out_of_order
    )
    audit_counts = (
        rows.groupBy(*REPORT_OUTPUT_KEY, "key_1", "key_2")
        .agg(count("*").alias("rows"), count_if(out_of_order).alias("order_breaks"))
        .groupBy(*REPORT_OUTPUT_KEY)
        .agg(
            total("rows").alias("well_formed_rows"),
            total(col("rows") - 1).alias("repeated_keys"),
            total("order_breaks").alias("order_breaks"),
        )
    )
    malformed_count = (col("data_rows") - col("well_formed_rows")).alias(
        "malformed_rows"
    )
    return (
        null_safe_join(outputs, audit_counts, REPORT_OUTPUT_KEY, "left")
        .fillna(0)
        .select(
            *REPORT_OUTPUT_KEY,
            "data_rows",
            malformed_count,
            "repeated_keys",
            "order_breaks",
        )
    )


def _looks_like_data_row() -> Column:
    return col("line").rlike(DATA_ROW_PATTERN)


def _with_fields(lines: DataFrame) -> DataFrame:
    return with_column_once(lines, "fields", split_fields(col("line")))


def _has_all_fields() -> Column:
    field_counts = {job: len(schema) for job, schema in REPORT_SCHEMA_BY_JOB.items()}
    return size("fields") == decode(col("job"), field_counts)


def _parse_field(text: Column, kind: DataType) -> Column:
    if isinstance(kind, IntegralType):
        return parse_integer(text, kind)
    return parse_as(null_if_empty(text), kind)


def _numeric_sort_key(digits: Column) -> Column:
    """Build a sort key that orders digit strings of any length numerically."""
    significant = ltrim(digits, lit("0"))
    return struct(length(significant).alias("length"), significant.alias("digits"))
