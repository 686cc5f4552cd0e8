"""Top-N selection per group.

Spark optimizes a filter on ``row_number`` into a limit that each task applies before the shuffle,
so a skewed group sends only a few rows per task to the reducer.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, row_number, xxhash64

from flightmill.session import get_shuffle_partitions

WINDOW_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"

Order = Sequence[Column | str]


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    rank_column: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in ``rank_column``.

    If ``keys`` is empty, the whole DataFrame is treated as one group.
    """
    spark = df.sparkSession
    if not keys:
        top_df = df.orderBy(*order_by).limit(limit)
        return top_df.withColumn(
            rank_column, row_number().over(Window.orderBy(*order_by))
        )
    if limit > int(spark.conf.get(WINDOW_GROUP_LIMIT_SETTING)):
        # Spark does not push down a limit this large, so take the top N per salted key first.
        salt = pmod(xxhash64(*df.columns), lit(get_shuffle_partitions(spark)))
        salted_top_df = _cut(
            df.withColumn("_salt", salt), [*keys, "_salt"], order_by, limit, rank_column
        )
        df = salted_top_df.drop("_salt", rank_column)
    return _cut(df, keys, order_by, limit, rank_column)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``. Null keys compare equal."""
    return top_n_per_group(df, keys, order_by, 1, "_rank").drop("_rank")


def _cut(
    df: DataFrame, keys: Sequence[str], order_by: Order, limit: int, rank_column: str
) -> DataFrame:
    # Put a hash of the key first, as sorts resolve most comparisons on the first column alone.
    window = Window.partitionBy("_key_hash", *keys).orderBy(*order_by)
    return (
        df.withColumn("_key_hash", xxhash64(*keys))
        .withColumn(rank_column, row_number().over(window))
        .filter(col(rank_column) <= limit)
        .drop("_key_hash")
    )
