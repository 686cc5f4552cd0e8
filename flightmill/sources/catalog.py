"""Tables and views registered in the session catalog for the duration of a job."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

# Plain comma-separated text: no header, no quoting, no trimming.
CREATE_INPUT_TABLE_SQL = """
    CREATE EXTERNAL TABLE IDENTIFIER(:table) ({columns})
    USING csv
    OPTIONS (quote '', recursiveFileLookup 'true')
    LOCATION :input_path
"""
CREATE_OUTPUT_TABLE_SQL = """
    CREATE EXTERNAL TABLE IDENTIFIER(:table) ({columns})
    USING csv
    OPTIONS (quote '', ignoreLeadingWhiteSpace 'false', ignoreTrailingWhiteSpace 'false',
             partitionOverwriteMode 'static')
    PARTITIONED BY ({folder})
    LOCATION :output_path
"""
DROP_TABLE_SQL = "DROP TABLE IF EXISTS IDENTIFIER(:table)"


@contextmanager
def external_text_table(
    spark: SparkSession, table: str, path: str, columns: Sequence[str]
) -> Iterator[DataFrame]:
    """Register an external table over ``path`` with string ``columns`` resolved by position.

    No data is copied, and dropping the table on exit leaves the files intact.
    """
    statement = CREATE_INPUT_TABLE_SQL.format(
        columns=", ".join(f"{name} STRING" for name in columns)
    )
    with _temporary_external_table(spark, table, statement, input_path=path):
        yield spark.table(table)


def overwrite_external_table(
    df: DataFrame, table: str, path: str, partition_col: str
) -> DataFrame:
    """Overwrite ``path`` with headerless CSV partitioned by ``partition_col``.

    Returns a DataFrame over the written files.
    """
    spark = df.sparkSession
    output_df = df.select(*df.drop(partition_col).columns, partition_col)
    schema = output_df.schema.toNullable()
    statement = CREATE_OUTPUT_TABLE_SQL.format(
        columns=schema.toDDL(), folder=partition_col
    )
    with _temporary_external_table(spark, table, statement, output_path=path):
        output_df.write.insertInto(table, overwrite=True)
    return spark.read.schema(schema).option("quote", "").csv(path).select(*df.columns)


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run ``query`` with ``tables`` registered as temp views, then restore any replaced views.

    Parameters use the ``:name`` syntax and are bound as values, which prevents SQL injection.
    """
    with ExitStack() as cleanup:
        for name, df in tables.items():
            if (
                spark.catalog.tableExists(name)
                and spark.catalog.getTable(name).isTemporary
            ):
                cleanup.callback(spark.table(name).createTempView, name)
            df.createOrReplaceTempView(name)
            cleanup.callback(spark.catalog.dropTempView, name)
        return spark.sql(query, dict(parameters or {}))


@contextmanager
def _temporary_external_table(
    spark: SparkSession, table: str, statement: str, **paths: str
) -> Iterator[None]:
    """Create or replace an external table, and drop it on exit."""
    if (
        spark.catalog.tableExists(table)
        and spark.catalog.getTable(table).tableType != "EXTERNAL"
    ):
        raise ValueError(
            f"{table} is not an external table; dropping it could delete its data"
        )
    spark.sql(DROP_TABLE_SQL, {"table": table})
    spark.sql(statement, {"table": table, **paths})
    try:
        yield
    finally:
        spark.sql(DROP_TABLE_SQL, {"table": table})
