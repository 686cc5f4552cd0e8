"""Jobs that process stored report outputs.

An archive is a table of lines, or folders laid out as ``batch_id/job/dataset/tool``. The current
outputs are folders laid out as ``tool/job/env/dataset``.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from flightmill.errors import CheckFailed
from flightmill.operators.execution import materialize
from flightmill.operators.joins import broadcast_if_small
from flightmill.plans import stored_outputs, verification
from flightmill.plans.airport_report import band_series
from flightmill.plans.carrier_report import top_airports
from flightmill.plans.overviews import build_report_overviews
from flightmill.plans.verification import ROUNDING_TOLERANCE, ComparisonSpec
from flightmill.schemas import (
    AIRPORT_JOB,
    CARRIER_JOB,
    CURRENT_OUTPUT_KEY,
    REPORT_OUTPUT_KEY,
    RUN_RECORD_SCHEMA,
)
from flightmill.sources.archives import read_lines, overwrite_partitions, write_lines
from flightmill.sources.sinks import write_table
from flightmill.sources.tables import read_table
from flightmill.storage import join_path

Layout = Literal["archive", "current"]
LAYOUTS = {"archive": REPORT_OUTPUT_KEY, "current": CURRENT_OUTPUT_KEY}


@dataclass(frozen=True)
class OutputFilter:
    """Criteria for selecting outputs; an unset field matches any value."""

    job: str | None = None
    dataset: str | None = None
    env: str | None = None
    batch_id: str | None = None


def verify_outputs(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    layout: Layout = "archive",
    selection: OutputFilter = OutputFilter(),
    baseline: str = ComparisonSpec.baseline,
    candidates: Sequence[str] = ComparisonSpec.candidates,
    tolerance: float = ROUNDING_TOLERANCE,
    must_pass: bool = True,
) -> DataFrame:
    """Compare the tools' outputs; write verdicts and first differences, and fail on a mismatch.

    The job also fails if a file is misplaced or unreadable, or if there is nothing to compare.
    """
    spec = ComparisonSpec(baseline, candidates)
    levels = LAYOUTS[layout]
    filters = {
        level: value for level, value in asdict(selection).items() if value is not None
    }
    if unknown_levels := filters.keys() - set(levels):
        raise ValueError(
            f"the layout {layout} has no {' or '.join(sorted(unknown_levels))}"
        )
    lines = read_lines(spark, input_path, levels, only=filters)
    outputs = stored_outputs.list_outputs(lines)
    aligned = materialize(verification.align_outputs(lines, outputs, spec))
    verdicts = write_table(
        verification.summarize_comparisons(aligned, outputs, spec, tolerance),
        join_path(output_path, "verdicts"),
        "csv",
    )
    diffs_path = join_path(output_path, "first_differences")
    diffs = write_table(
        verification.first_differences(aligned, tolerance), diffs_path, "csv"
    )
    if must_pass and verdicts.isEmpty():
        raise CheckFailed(f"{input_path} holds no outputs to compare")
    if must_pass and (failure_count := verdicts.filter(~col("passed")).count()):
        diffs.orderBy(*verification.comparison_key_columns(diffs), "position").show(
            truncate=False
        )
        raise CheckFailed(f"failed comparisons: {failure_count}; see {diffs_path}")
    return verdicts


def publish_current_outputs(
    spark: SparkSession,
    input_path: str,
    runs_path: str,
    output_path: str,
    verdicts_path: str,
    must_pass: bool = True,
) -> DataFrame:
    """Publish each configuration's latest output to its own folder, then verify those folders.

    The latest output comes from the most recent successful run that produced one.
    """
    lines = read_lines(spark, input_path, REPORT_OUTPUT_KEY)
    latest_runs = materialize(
        stored_outputs.get_latest_runs_with_output(
            read_table(spark, runs_path, RUN_RECORD_SCHEMA), lines
        )
    )
    current_lines = lines.join(broadcast_if_small(latest_runs), list(REPORT_OUTPUT_KEY))
    overwrite_partitions(current_lines, output_path, CURRENT_OUTPUT_KEY)
    verdicts = verify_outputs(
        spark, output_path, verdicts_path, "current", must_pass=must_pass
    )
    return verification.with_run_ids(verdicts, latest_runs)


def archive_outputs(
    spark: SparkSession, input_path: str, output_path: str, as_files: bool = False
) -> DataFrame:
    """Write a copy and a ten-row preview of every output, each with its job's header prepended.

    Both are sorted tables: reading their files sequentially yields each output's header followed
    by its lines in order. ``as_files`` writes a folder per output instead, which scales to
    thousands of outputs but not millions.
    """
    lines = read_lines(spark, input_path, REPORT_OUTPUT_KEY)
    outputs = stored_outputs.list_outputs(lines)
    data_lines = materialize(stored_outputs.filter_data_lines(lines, outputs))
    previews = materialize(stored_outputs.build_previews(data_lines, outputs))
    tables = {
        "outputs": data_lines,
        "previews": previews.withColumn("line_no", col("position")),
    }
    for name, df in tables.items():
        lines_with_header = stored_outputs.prepend_job_header(df, outputs)
        path = join_path(output_path, name)
        if as_files:
            write_lines(lines_with_header, path, REPORT_OUTPUT_KEY)
        else:
            write_table(
                lines_with_header.orderBy(*REPORT_OUTPUT_KEY, "line_no"),
                path,
                "parquet",
            )
    return previews


def roll_up_reports(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    carrier: str | None = None,
    airport: str | None = None,
    single_report: Literal["job_1", "job_2"] | None = None,
) -> DataFrame:
    """Write overviews, carriers' busiest airports and airports' monthly series from stored reports.

    No flight data is read. ``carrier`` filters the busiest airports and ``airport`` filters the
    series. The input is an archive or, if ``single_report`` names a job, the file or folder of one
    report from that job.
    """
    if single_report:
        key_literals = dict.fromkeys(REPORT_OUTPUT_KEY, lit("")) | {
            "job": lit(single_report)
        }
        lines = spark.read.text(input_path).toDF("line").withColumns(key_literals)
    else:
        lines = read_lines(spark, input_path, REPORT_OUTPUT_KEY)
    group_keys = () if single_report else REPORT_OUTPUT_KEY
    report_rows = materialize(stored_outputs.parse_report_rows(lines))
    carriers, airports = (
        report_rows.filter(col("job") == job) for job in (CARRIER_JOB, AIRPORT_JOB)
    )
    selected_carriers = (
        carriers if carrier is None else carriers.filter(col("carrier") == carrier)
    )
    selected_airports = (
        airports if airport is None else airports.filter(col("origin") == airport)
    )
    write_table(
        top_airports(selected_carriers, group_keys),
        join_path(output_path, "top_airports"),
        "csv",
    )
    write_table(
        band_series(selected_airports, group_keys),
        join_path(output_path, "band_series"),
        "csv",
    )
    overviews = build_report_overviews(carriers, airports, group_keys)
    return write_table(overviews, join_path(output_path, "overviews"), "csv")


def read_outputs(spark: SparkSession, path: str) -> DataFrame:
    """Read the complete rows of all outputs, parsed with their job's declared schema."""
    return stored_outputs.parse_report_rows(read_lines(spark, path, REPORT_OUTPUT_KEY))


def load_outputs(spark: SparkSession, input_path: str, output_path: str) -> DataFrame:
    """Load the outputs of both reports, with or without a header, into one typed Parquet table."""
    return write_table(read_outputs(spark, input_path), output_path, "parquet")
