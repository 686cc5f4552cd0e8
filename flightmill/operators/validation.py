"""Row-level validation rules and null profiling."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    struct,
    try_divide,
)

from flightmill.functions.coding import first_matching_label
from flightmill.operators.execution import with_column_once

REJECT_REASON = "reject_reason"


@dataclass(frozen=True)
class ValidationRule:
    """A named rule that rejects rows where the SQL predicate ``broken`` is true; null passes."""

    name: str
    description: str
    broken: str


def tag_first_failure(df: DataFrame, rules: Sequence[ValidationRule]) -> DataFrame:
    """Add ``reject_reason``: the name of the first rule the row fails, or null if it is valid."""
    reason = first_matching_label({rule.name: expr(rule.broken) for rule in rules})
    return with_column_once(df, REJECT_REASON, reason)


def filter_valid(tagged_df: DataFrame) -> DataFrame:
    """Return the rows that pass every rule, dropping ``reject_reason``."""
    return tagged_df.filter(col(REJECT_REASON).isNull()).drop(REJECT_REASON)


def filter_rejected(tagged_df: DataFrame) -> DataFrame:
    """Return the rows that fail a rule, keeping ``reject_reason``."""
    return tagged_df.filter(col(REJECT_REASON).isNotNull())


def profile_nulls(df: DataFrame) -> DataFrame:
    """Compute the null count and percentage of every column in a single scan."""
    positional_df = df.toDF(*(f"_{index}" for index in range(len(df.columns))))
    column_stats = []
    for name, alias in zip(df.columns, positional_df.columns, strict=True):
        null_count = count("*") - count(alias)
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                null_count.alias("null_count"),
                try_divide(100.0 * null_count, count("*")).alias("null_percent"),
            )
        )
    return positional_df.agg(array(*column_stats).alias("entries")).select(
        inline("entries")
    )
