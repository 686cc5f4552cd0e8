"""Compare two typed tables by key."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count_if,
    first,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from flightmill.functions.arithmetic import is_within_tolerance
from flightmill.functions.coding import first_matching_label


def diff_tables(
    baseline: DataFrame,
    candidate: DataFrame,
    keys: Sequence[str],
    tolerances: Mapping[str, float] | None = None,
) -> DataFrame:
    """Return one row per difference between two tables with the same columns.

    ``difference`` is ``only_in_baseline``, ``only_in_candidate``, ``repeated_key`` or ``cell``.
    Cell differences also include ``column_name`` and both values. Comparison is null-safe, and
    exact unless the column is in ``tolerances``. Tolerances are per column so that, for example,
    a rate and a mean can use different ones.

    Rows are paired by aggregation rather than a join, so duplicate keys cannot cause fan-out.
    """
    tolerances = tolerances or {}
    value_cols = baseline.drop(*keys).columns
    if unknown := tolerances.keys() - set(value_cols):
        raise ValueError(
            f"tolerances name columns that are not compared: {sorted(unknown)}"
        )

    is_baseline = col("_is_baseline")
    values = struct(*value_cols)
    paired_df = (
        baseline.withColumn("_is_baseline", lit(True))
        .unionByName(candidate.withColumn("_is_baseline", lit(False)))
        .groupBy(*keys)
        .agg(
            first(when(is_baseline, values), ignorenulls=True).alias("_baseline"),
            first(when(~is_baseline, values), ignorenulls=True).alias("_candidate"),
            greatest(count_if(is_baseline), count_if(~is_baseline)).alias("_most_rows"),
        )
    )
    key_diff = first_matching_label(
        {
            "only_in_baseline": isnull("_candidate"),
            "only_in_candidate": isnull("_baseline"),
            "repeated_key": col("_most_rows") > 1,
        }
    )

    def diff_column(name: str) -> Column:
        left = col("_baseline")[name]
        right = col("_candidate")[name]
        is_equal = left.eqNullSafe(right)
        if name in tolerances:
            is_equal = coalesce(
                is_within_tolerance(left, right, tolerances[name]), is_equal
            )
        return when(
            key_diff.isNull() & ~is_equal,
            _build_diff_struct(lit("cell"), name, left, right),
        )

    diffs = array(
        when(key_diff.isNotNull(), _build_diff_struct(key_diff)),
        *map(diff_column, value_cols),
    )
    return paired_df.select(*keys, inline(array_compact(diffs)))


def _build_diff_struct(
    diff_type: Column,
    name: str | None = None,
    left: Column | None = None,
    right: Column | None = None,
) -> Column:
    return struct(
        diff_type.alias("difference"),
        lit(name).cast("string").alias("column_name"),
        lit(left).cast("string").alias("baseline_value"),
        lit(right).cast("string").alias("candidate_value"),
    )
