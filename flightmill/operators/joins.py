"""Null-safe joins, and broadcast hints based on measured size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, octet_length, to_json, zeroifnull
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from flightmill.functions.arithmetic import BYTES_PER_MIB, total
from flightmill.operators.execution import materialize

BROADCAST_LIMIT_SETTING = "spark.flightmill.maxBroadcastBytes"
DEFAULT_BROADCAST_LIMIT = 64 * BYTES_PER_MIB

# Hash table overhead per row and per value, excluding variable-length data.
ROW_OVERHEAD_BYTES = 48
VALUE_BYTES = 16


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join on ``keys``, treating nulls as equal. Key columns appear once in the result."""
    right_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    joined_df = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how.startswith(("full", "outer", "right")):
        joined_df = joined_df.withColumns(
            {key: coalesce(key, alias) for key, alias in right_aliases.items()}
        )
    return joined_df.drop(*right_aliases.values())


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is within the limit.

    A larger DataFrame gets a sort-merge hint. Because it is checkpointed, it enters the join through
    its own shuffle, which lets adaptive query execution split skewed keys on the other side.
    """
    max_bytes = df.sparkSession.conf.get(
        BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)
    )
    row_bytes = sum(
        map(_estimate_field_bytes, df.schema), lit(ROW_OVERHEAD_BYTES).cast("bigint")
    )
    total_bytes = df.agg(total(row_bytes)).first()[0]
    return df.hint("broadcast" if total_bytes <= int(max_bytes) else "merge")


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a large DataFrame to a lookup table that is usually small, but not guaranteed to be."""
    return null_safe_join(df, broadcast_if_small(materialize(lookup_df)), keys, how)


def _estimate_field_bytes(field: StructField) -> Column:
    column = col(f"`{field.name}`")
    if isinstance(field.dataType, ArrayType | MapType | StructType):
        return VALUE_BYTES + zeroifnull(octet_length(to_json(column)))
    if isinstance(field.dataType, StringType | BinaryType):
        return VALUE_BYTES + zeroifnull(octet_length(column))
    return lit(VALUE_BYTES)
