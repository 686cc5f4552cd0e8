"""Helpers that control checkpointing, parallelism and expression evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, collect_set, explode, sort_array

from flightmill.storage import get_shared_folder


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def collect_distinct_values(df: DataFrame, column: Column | str) -> list:
    """Collect the sorted distinct values of a low-cardinality column, such as the month."""
    return df.agg(sort_array(collect_set(column))).first()[0]


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few partitions across all cores, ahead of expensive per-row work.

    A large input already has enough partitions and is returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 2 * df.rdd.getNumPartitions() <= num_cores else df
    )


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that downstream filters can use without re-evaluating it.

    The optimizer inlines a projected expression into every filter that references it. It cannot do
    so through a generator, so ``explode`` is used as an optimization barrier.
    """
    return df.withColumn(name, value).withColumn(name, explode(array(name)))
