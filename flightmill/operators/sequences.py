"""Skew-tolerant running aggregates over ordered groups.

A window function processes each group in a single task. Here an oversized group is instead
range-partitioned into blocks: windows run within each block, and a small lookup table supplies the
aggregate of the preceding blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    last,
    lit,
    max_by,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from flightmill.operators.execution import materialize
from flightmill.operators.joins import broadcast_if_small, null_safe_join, lookup_join
from flightmill.session import get_shuffle_partitions

WINDOW_LIMIT_SETTING = "spark.flightmill.maxWindowRows"
DEFAULT_WINDOW_LIMIT = 20_000

BLOCK_COLUMN = "_block"
UNSPLIT_BLOCK_ID = -1


@dataclass(frozen=True)
class OrderedGroups:
    """The rows of a DataFrame, grouped by ``keys`` and sorted within each group by ``order``."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Group ``df`` and split oversized groups into blocks. ``order`` must be unique per group."""
        spark = df.sparkSession
        max_rows = int(spark.conf.get(WINDOW_LIMIT_SETTING, str(DEFAULT_WINDOW_LIMIT)))
        rows = materialize(df)
        group_sizes = rows.groupBy(*keys).agg(count("*").alias("_rows"))
        skewed_keys = group_sizes.filter(col("_rows") > max_rows).select(*keys)
        if skewed_keys.isEmpty():
            return cls(rows, keys, order)

        skewed_keys = broadcast_if_small(materialize(skewed_keys))
        unsplit_df = null_safe_join(rows, skewed_keys, keys, "left_anti").withColumn(
            BLOCK_COLUMN, lit(UNSPLIT_BLOCK_ID)
        )
        # Range boundaries are sampled, so checkpoint to give every consumer the same blocks.
        split_df = materialize(
            null_safe_join(rows, skewed_keys, keys, "left_semi")
            .repartitionByRange(get_shuffle_partitions(spark), *keys, *order)
            .withColumn(BLOCK_COLUMN, spark_partition_id())
        )
        return cls(unsplit_df.unionByName(split_df), keys, order)

    def with_position(self, name: str) -> Self:
        """Add the 1-based row number within each group."""
        return self.with_total_before(name, lit(1), start=1)

    def with_group_size(self, name: str) -> Self:
        """Add the number of rows in each row's group."""
        if BLOCK_COLUMN not in self.rows.columns:
            group_size = count("*").over(Window.partitionBy(*self.keys))
            return replace(self, rows=self.rows.withColumn(name, group_size))
        group_sizes = self.rows.groupBy(*self.keys).agg(count("*").alias(name))
        return replace(self, rows=lookup_join(self.rows, group_sizes, self.keys))

    def with_total_before(self, name: str, value: Column, start: int = 0) -> Self:
        """Add ``start`` plus the sum of ``value`` over the preceding rows of the group."""
        return self._with_running(
            name,
            in_block=F.sum(value),
            of_block=F.sum(value),
            over_blocks=F.sum,
            combine=lambda local_sum, offset: start
            + zeroifnull(local_sum)
            + zeroifnull(offset),
        )

    def with_last_before(self, name: str, value: Column) -> Self:
        """Add the last non-null ``value`` among the preceding rows of the group."""
        return self._with_running(
            name,
            in_block=last(value, ignorenulls=True),
            of_block=max_by(value, when(value.isNotNull(), struct(*self.order))),
            over_blocks=lambda block_values: last(block_values, ignorenulls=True),
            combine=coalesce,
        )

    def to_frame(self) -> DataFrame:
        """Return the DataFrame with all added columns, without the internal block ID."""
        return self.rows.drop(BLOCK_COLUMN)

    def _with_running(
        self,
        name: str,
        in_block: Column,
        of_block: Column,
        over_blocks: Callable[[Column], Column],
        combine: Callable[[Column, Column], Column],
    ) -> Self:
        """Combine the aggregate of preceding rows in a block with that of the preceding blocks."""
        if BLOCK_COLUMN not in self.rows.columns:
            local_agg = in_block.over(_preceding_rows_window(self.keys, self.order))
            return replace(
                self, rows=self.rows.withColumn(name, combine(local_agg, lit(None)))
            )

        block_keys = [*self.keys, BLOCK_COLUMN]
        preceding_block_aggs = (
            self.rows.filter(col(BLOCK_COLUMN) != UNSPLIT_BLOCK_ID)
            .groupBy(*block_keys)
            .agg(of_block.alias("_far"))
            .withColumn(
                "_far",
                over_blocks(col("_far")).over(
                    _preceding_rows_window(self.keys, [BLOCK_COLUMN])
                ),
            )
        )
        local_agg = in_block.over(_preceding_rows_window(block_keys, self.order))
        rows = lookup_join(self.rows, preceding_block_aggs, block_keys)
        return replace(
            self,
            rows=rows.withColumn(name, combine(local_agg, col("_far"))).drop("_far"),
        )


def _preceding_rows_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
