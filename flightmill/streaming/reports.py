"""Streaming carrier and airport reports, using the batch reports' partial aggregates as state."""

from pyspark.sql import DataFrame, SparkSession

from flightmill.plans import airport_report, carrier_report
from flightmill.schemas import CLEAN_FLIGHT_SCHEMA
from flightmill.streaming.running import FileStreamSource, build_overwrite_writer


def stream_carrier_report(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    arrivals: FileStreamSource = FileStreamSource(),
) -> DataFrame:
    """Refresh the carrier report as clean flight records arrive."""
    aggregates_df = carrier_report.tally(
        arrivals.read(spark, input_path, CLEAN_FLIGHT_SCHEMA)
    )
    table = arrivals.table(spark, table_path)
    writer = build_overwrite_writer(
        aggregates_df, table, carrier_report.report_from_tally
    )
    arrivals.run(spark, writer, large_state=False)
    return table.read()


def stream_airport_report(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    arrivals: FileStreamSource = FileStreamSource(),
) -> DataFrame:
    """Refresh the airport report as clean flight records arrive, accepting late data for any month."""
    aggregates_df = airport_report.compute_partial_aggregates(
        arrivals.read(spark, input_path, CLEAN_FLIGHT_SCHEMA)
    )
    table = arrivals.table(spark, table_path)
    writer = build_overwrite_writer(
        aggregates_df, table, airport_report.report_from_tally
    )
    arrivals.run(spark, writer, large_state=False)
    return table.read()
