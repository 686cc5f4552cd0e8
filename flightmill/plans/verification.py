"""Compare the outputs that different tools wrote for the same report.

Rows are matched on their first two fields. A single aggregation on that key aligns the rows of
all tools, so comparing more tools adds columns, not joins.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    count,
    get,
    inline,
    isnull,
    lit,
    max_by,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
)

from flightmill.functions.arithmetic import total, is_within_tolerance
from flightmill.functions.parsing import parse_decimal, split_fields
from flightmill.operators.joins import null_safe_join
from flightmill.operators.ranking import top_n_per_group
from flightmill.plans.stored_outputs import filter_data_lines, output_key_columns

ROW_KEY = ("key_1", "key_2")
MAX_EXAMPLES = 5

# Means are rounded to two decimal places, and tools round ties differently.
ROUNDING_TOLERANCE = 0.011


@dataclass(frozen=True)
class ComparisonSpec:
    """The baseline tool and the candidate tools whose outputs are compared against it."""

    baseline: str = "spark-core"
    candidates: Sequence[str] = ("spark-sql", "hive")

    @property
    def tools(self) -> list[str]:
        """The baseline tool, followed by the candidates."""
        return [self.baseline, *self.candidates]


def comparison_key_columns(df: DataFrame) -> list[str]:
    """Return the columns that identify a comparison: the report key plus ``candidate``."""
    return [*_report_key_columns(df), "candidate"]


def align_outputs(
    lines: DataFrame, outputs: DataFrame, spec: ComparisonSpec = ComparisonSpec()
) -> DataFrame:
    """Return one row per comparison and key, with its ``baseline_line`` and ``candidate_line``.

    A side is null if it lacks the key. Duplicate keys are resolved by keeping the last line.
    """
    fields = split("line", ",", len(ROW_KEY) + 1)
    keyed = filter_data_lines(lines, outputs).withColumns(
        {
            name: coalesce(get(fields, index), lit(""))
            for index, name in enumerate(ROW_KEY)
        }
    )
    last_lines = [
        max_by("line", when(col("tool") == tool, col("line_no"))) for tool in spec.tools
    ]
    by_key = keyed.groupBy(*_report_key_columns(lines), *ROW_KEY).agg(
        array(*last_lines).alias("by_tool")
    )
    paired = _pair_with_baseline(by_key, spec, "line")
    return paired.filter(coalesce("baseline_line", "candidate_line").isNotNull())


def find_key_differences(aligned: DataFrame) -> DataFrame:
    """Return the keys present on only one side of a comparison."""
    only_in = when(isnull("candidate_line"), "baseline").when(
        isnull("baseline_line"), "candidate"
    )
    return aligned.select(
        *comparison_key_columns(aligned), *ROW_KEY, only_in.alias("only_in")
    ).dropna()


def find_cell_differences(
    aligned: DataFrame, tolerance: float = ROUNDING_TOLERANCE
) -> DataFrame:
    """Return mismatched fields of shared keys, or whole lines as field 0 if field counts differ."""
    return aligned.select(
        *comparison_key_columns(aligned), *ROW_KEY, inline(_mismatched_cells(tolerance))
    )


def summarize_comparisons(
    aligned: DataFrame,
    outputs: DataFrame,
    spec: ComparisonSpec = ComparisonSpec(),
    tolerance: float = ROUNDING_TOLERANCE,
) -> DataFrame:
    """Return each comparison's key count per side, difference count and pass/fail status."""
    is_unmatched = isnull("baseline_line") | isnull("candidate_line")
    difference_count = when(is_unmatched, 1).otherwise(
        array_size(_mismatched_cells(tolerance))
    )
    comparison_key = comparison_key_columns(aligned)
    counts = aligned.groupBy(*comparison_key).agg(
        count("baseline_line").alias("baseline_rows"),
        count("candidate_line").alias("candidate_rows"),
        total(difference_count).alias("differences"),
    )
    exists_flags = [bool_or(col("tool") == tool) for tool in spec.tools]
    reports = outputs.groupBy(*_report_key_columns(outputs)).agg(
        array(*exists_flags).alias("by_tool")
    )
    passed = (
        col("baseline_exists") & col("candidate_exists") & (col("differences") == 0)
    )
    return (
        null_safe_join(
            _pair_with_baseline(reports, spec, "exists"), counts, comparison_key, "left"
        )
        .fillna(0)
        .select(*counts.columns, passed.alias("passed"))
    )


def first_differences(
    aligned: DataFrame,
    tolerance: float = ROUNDING_TOLERANCE,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return each comparison's first differences: missing keys, then extra keys, then cells."""
    differences = find_key_differences(aligned).unionByName(
        find_cell_differences(aligned, tolerance), allowMissingColumns=True
    )
    order_by = [asc_nulls_last("only_in"), *ROW_KEY, "field_no"]
    comparison_key = comparison_key_columns(aligned)
    examples = top_n_per_group(differences, comparison_key, order_by, max_examples)
    return examples.select(
        *comparison_key, "position", *differences.drop(*comparison_key).columns
    )


def with_run_ids(
    summary: DataFrame, runs: DataFrame, spec: ComparisonSpec = ComparisonSpec()
) -> DataFrame:
    """Add baseline and candidate run IDs to the result of :func:`summarize_comparisons`.

    ``runs`` must have one row per output.
    """
    run_ids = [F.max(when(col("tool") == tool, col("run_id"))) for tool in spec.tools]
    reports = runs.groupBy(*_report_key_columns(summary)).agg(
        array(*run_ids).alias("by_tool")
    )
    return _pair_with_baseline(reports, spec, "run_id").join(
        summary, comparison_key_columns(summary)
    )


def _report_key_columns(df: DataFrame) -> list[str]:
    return [name for name in output_key_columns(df) if name != "tool"]


def _pair_with_baseline(df: DataFrame, spec: ComparisonSpec, suffix: str) -> DataFrame:
    """Explode the ``by_tool`` array into one row per candidate, paired with the baseline value."""
    candidates = posexplode(lit(list(spec.candidates))).alias("place", "candidate")
    value_columns = {
        f"baseline_{suffix}": get("by_tool", 0),
        f"candidate_{suffix}": get("by_tool", col("place") + 1),
    }
    return (
        df.select("*", candidates).withColumns(value_columns).drop("by_tool", "place")
    )


def _mismatched_cells(tolerance: float) -> Column:
    """Return an aligned row's mismatched cells; null if its lines are equal or one is missing."""
    baseline = col("baseline_line")
    candidate = col("candidate_line")

    def build_cell(field_no: Column, left: Column, right: Column) -> Column:
        return struct(
            field_no.alias("field_no"),
            left.alias("baseline_value"),
            right.alias("candidate_value"),
        )

    def is_mismatch(cell: Column) -> Column:
        left = cell["baseline_value"]
        right = cell["candidate_value"]
        is_close = is_within_tolerance(
            parse_decimal(left), parse_decimal(right), tolerance
        )
        return (left != right) & ~coalesce(is_close, lit(False))

    left_fields = split_fields(baseline)
    right_fields = split_fields(candidate)
    cells = transform(
        arrays_zip(left_fields.alias("left"), right_fields.alias("right")),
        lambda pair, index: build_cell(index + 1, pair["left"], pair["right"]),
    )
    field_mismatches = when(
        size(left_fields) == size(right_fields), F.filter(cells, is_mismatch)
    )
    line_mismatch = array(build_cell(lit(0), baseline, candidate))
    return when(baseline != candidate, field_mismatches.otherwise(line_mismatch))
