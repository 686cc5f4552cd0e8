"""Output writers. Each overwrites its target and returns a DataFrame over the written files."""

import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from flightmill.operators.ranking import Order
from flightmill.sources.tables import READ_OPTIONS
from flightmill.storage import join_path, list_visible_names

log = logging.getLogger(__name__)

# Write nulls as empty fields, quote empty strings, and preserve surrounding whitespace.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Spark's default pattern would drop microseconds.
TIME_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]"}

WRITE_OPTIONS = {
    "csv": {**CSV_WRITE_OPTIONS, **TIME_OPTIONS},
    "json": {"ignoreNullFields": "false", **TIME_OPTIONS},
}


def write_table(
    frame: DataFrame, path: str, file_format: str, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Write ``frame`` in parallel as ``csv``, ``json``, ``parquet`` or ``orc``.

    Every CSV file has a header, and JSON retains null fields. The output is partitioned by
    ``partition_cols``.
    """
    writer = frame.write.format(file_format).options(
        **WRITE_OPTIONS.get(file_format, {})
    )
    writer.option("partitionOverwriteMode", "static").partitionBy(*partition_cols)
    writer.mode("overwrite").save(path)
    log.info("wrote %s as %s", path, file_format)
    reader = frame.sparkSession.read.format(file_format).schema(frame.schema)
    written_df = reader.options(**READ_OPTIONS.get(file_format, {})).load(path)
    return written_df.select(*frame.columns) if partition_cols else written_df


def partition_dir_name(spark: SparkSession, column: str, value: str) -> str:
    """Return Spark's escaped ``column=value`` partition directory name."""
    catalog = spark._jvm.org.apache.spark.sql.catalyst.catalog
    return catalog.ExternalCatalogUtils.getPartitionPathString(column, value)


def replace_folders(
    frame: DataFrame, path: str, column: str, emptied: Collection[str] = ()
) -> DataFrame:
    """Overwrite the partitions present in ``frame`` in a Parquet table partitioned by ``column``.

    Partitions in ``emptied`` are truncated, and all others are unchanged. Returns the whole table.
    """
    spark = frame.sparkSession
    writer = frame.write.option("partitionOverwriteMode", "dynamic").partitionBy(column)
    writer.mode("overwrite").parquet(path)
    stale_partitions = {partition_dir_name(spark, column, value) for value in emptied}
    for name in stale_partitions.intersection(list_visible_names(spark, path)):
        write_table(frame.drop(column).limit(0), join_path(path, name), "parquet")
    # Spark reads an empty-string partition value back as null.
    return (
        spark.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
        .fillna({column: ""})
    )


def sort_for_write(
    report_df: DataFrame, order_by: Order, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Repartition and sort an aggregated report to produce one file, or one per output partition.

    Only the final result goes through a single task; upstream stages still run in parallel.
    """
    repartitioned_df = (
        report_df.repartition(*partition_cols)
        if partition_cols
        else report_df.repartition(1)
    )
    return repartitioned_df.sortWithinPartitions(*partition_cols, *order_by)


def write_report(
    report_df: DataFrame, path: str, order_by: Order, partition_cols: Sequence[str] = ()
) -> DataFrame:
    """Write an aggregated report as one sorted CSV file, or one per output partition."""
    return write_table(
        sort_for_write(report_df, order_by, partition_cols), path, "csv", partition_cols
    )
