"""Load and export the Parquet input tables used by queries."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.operators.execution import ensure_parallelism
from flightmill.schemas import DATASET_FILE_KEY
from flightmill.sources.archives import write_lines
from flightmill.sources.sinks import write_table
from flightmill.storage import join_path, create_temp_folder


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name``, which may be a file or a folder."""
    return join_path(data_dir, f"{name}.parquet")


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def export_csv(
    spark: SparkSession, data_dir: str, name: str, keep_order: bool = False
) -> str:
    """Export a table to a temporary folder as CSV, the source format of the flight data.

    With ``keep_order``, the files and their lines preserve the scan's partition and row order.
    """
    output_dir = create_temp_folder(spark, name)
    df = load(spark, data_dir, name)
    write_table(df if keep_order else ensure_parallelism(df), output_dir, "csv")
    return output_dir


def export_dataset_folders(spark: SparkSession, data_dir: str) -> str:
    """Rebuild the dataset folders from the ``dataset_lines`` table in a temporary folder."""
    output_dir = create_temp_folder(spark, "datasets")
    write_lines(load(spark, data_dir, "dataset_lines"), output_dir, DATASET_FILE_KEY)
    return output_dir
