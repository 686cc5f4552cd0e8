"""Stage intermediate tables in the cluster's shared storage."""

from pyspark.sql import DataFrame

from flightmill.session import suggested
from flightmill.storage import join_path, create_temp_folder

# Once a table is written, its upstream shuffle files are no longer needed.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stage_to_parquet(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back. The files last for the application's lifetime.

    This truncates lineage, survives executor loss and enables column pruning. In a join, Spark
    broadcasts the table only if its actual size allows, and can otherwise split skewed partitions.
    """
    spark = df.sparkSession
    staging_path = join_path(create_temp_folder(spark, label), "rows")
    with suggested(spark, SHUFFLE_CLEANUP_CONF):
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(staging_path)
