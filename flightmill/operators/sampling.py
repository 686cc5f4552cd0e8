"""Deterministic nested sampling and exact replication of tables without a primary key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from flightmill.operators.joins import lookup_join

RANDOM_DRAW_COLUMN = "_draw"
DRAW_BITS = 53


def file_split_key() -> Column:
    """Return the sort key for input file splits: file path, then byte offset."""
    return struct("_metadata.file_path", "_metadata.file_block_start")


def with_random_draw(df: DataFrame, seed: int, split: Column) -> DataFrame:
    """Add a uniform draw in [0, 1) to each row of a scan; duplicate rows get independent draws.

    The draw is a hash of the global row number, ordered by ``split``. One pass counts the rows in
    each split, so the input rows are not shuffled. With :func:`file_split_key`, and unlike ``rand``,
    the draws depend on neither the cluster nor how files are split across tasks.
    """
    indexed_df = df.withColumns(
        {"_split": split, "_row": monotonically_increasing_id()}
    )
    split_stats = indexed_df.groupBy("_split").agg(
        count("*").alias("rows"), F.max("_row").alias("last")
    )
    cumulative_rows = F.sum("rows").over(Window.orderBy("_split"))
    offsets = split_stats.select(
        "_split", (cumulative_rows - col("last")).alias("_shift")
    )
    row_hash = xxhash64(lit(seed), col("_row") + col("_shift"))
    draw = shiftrightunsigned(row_hash, 64 - DRAW_BITS) / float(1 << DRAW_BITS)
    return lookup_join(indexed_df, offsets, ["_split"]).select(
        *df.columns, draw.alias(RANDOM_DRAW_COLUMN)
    )


def sample(df: DataFrame, percent: int | Column) -> DataFrame:
    """Sample the output of :func:`with_random_draw` at the given percentage."""
    return df.filter(col(RANDOM_DRAW_COLUMN) < lit(percent) / 100).drop(
        RANDOM_DRAW_COLUMN
    )


def nested_samples(df: DataFrame, percents: Sequence[int]) -> DataFrame:
    """Return several samples in one DataFrame, keyed by ``percent``; each includes smaller ones."""
    exploded_df = df.select(explode(lit(list(percents))).alias("percent"), "*")
    return sample(exploded_df, col("percent"))


def replicate(df: DataFrame, copies: int) -> DataFrame:
    """Repeat each row ``copies`` times, numbered from 1 in ``copy_no``, without a shuffle."""
    if copies < 1:
        raise ValueError(f"a replica needs at least one copy, not {copies}")
    return df.select(explode(sequence(lit(1), lit(copies))).alias("copy_no"), "*")
