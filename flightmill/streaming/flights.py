"""Structured Streaming jobs for flights and flight updates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from flightmill.operators.validation import REJECT_REASON
from flightmill.plans import cleaning
from flightmill.plans.corrections import Period, flight_partition_expr
from flightmill.schemas import FLIGHT_KEY, FLIGHT_UPDATE_SCHEMA, RAW_FLIGHT_SCHEMA
from flightmill.streaming.repeats import deduplicate_stream
from flightmill.streaming.running import (
    BUCKETS_PER_DAY,
    FileStreamSource,
    build_append_writer,
    build_upsert_writer,
)

STATE_COLUMNS = ("dep_delay", "arr_delay", "cancelled", "diverted", "cancellation_code")


def stream_clean_flights(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    quarantine_path: str,
    arrivals: FileStreamSource = FileStreamSource(),
) -> DataFrame:
    """Append the first valid row for each flight to the output table and quarantine rejected rows."""
    raw_df = arrivals.read(spark, input_path, RAW_FLIGHT_SCHEMA)
    labelled_df = cleaning.label(cleaning.get_valid_flights(raw_df)).select(
        *cleaning.KEYED_COLUMNS
    )
    output_writer = build_append_writer(
        deduplicate_stream(labelled_df, FLIGHT_KEY), output_path
    )
    quarantine_writer = build_append_writer(
        cleaning.get_rejected_flights(raw_df), quarantine_path
    )
    arrivals.run(spark, output_writer, quarantine_writer, large_state=True)
    return spark.read.schema(labelled_df.schema).parquet(output_path)


def stream_feed_quality(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    arrivals: FileStreamSource = FileStreamSource(),
) -> DataFrame:
    """Maintain daily counts of valid and rejected updates, deduplicated by ``update_id``."""
    group_keys = ["sent_day", "outcome"]
    validated_df = cleaning.validate(
        arrivals.read(spark, input_path, FLIGHT_UPDATE_SCHEMA)
    )
    outcome = coalesce(REJECT_REASON, lit("valid")).alias("outcome")
    counts_df = (
        deduplicate_stream(
            validated_df.select("update_id", "sent_at", outcome), ["update_id"]
        )
        .withColumn("sent_day", col("sent_at").cast("date"))
        .groupBy(*group_keys)
        .agg(count("*").alias("updates"), F.max("sent_at").alias("last_sent_at"))
    )
    table = arrivals.table(spark, table_path)
    arrivals.run(
        spark, build_upsert_writer(counts_df, table, group_keys), large_state=True
    )
    return table.read()


def stream_flight_states(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    arrivals: FileStreamSource = FileStreamSource(),
    period: Period = "day",
    buckets: int = BUCKETS_PER_DAY,
) -> DataFrame:
    """Upsert the latest reported state of each flight, even if updates arrive out of order."""
    latest_update = F.max(struct("sent_at", "update_id", *STATE_COLUMNS))
    updates_df = cleaning.normalize_key(
        arrivals.read(spark, input_path, FLIGHT_UPDATE_SCHEMA)
    )
    update_columns = ["update_id", "sent_at", *STATE_COLUMNS]
    states_df = (
        deduplicate_stream(
            updates_df.select(*FLIGHT_KEY, *update_columns), ["update_id"]
        )
        .groupBy(*FLIGHT_KEY)
        .agg(
            *(latest_update[name].alias(name) for name in update_columns),
            count("*").alias("versions")
        )
    )
    table = arrivals.table(spark, table_path)
    writer = build_upsert_writer(
        states_df, table, FLIGHT_KEY, flight_partition_expr(period, buckets)
    )
    arrivals.run(spark, writer, large_state=True)
    return table.read()
