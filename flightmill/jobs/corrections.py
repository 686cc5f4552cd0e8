"""Jobs that apply the update feed to the flights table and its derived airport report.

Both tables are versioned. Each job commits at most one version of one table, so it is safe to
interrupt and rerun.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set, explode, expr

from flightmill.operators.execution import collect_distinct_values, materialize
from flightmill.operators.joins import broadcast_if_small, null_safe_join
from flightmill.operators.validation import REJECT_REASON
from flightmill.plans import cleaning, corrections, flight_history
from flightmill.plans.airport_report import (
    AIRPORT_MONTH_KEYS,
    report_from_tally,
    compute_partial_aggregates,
)
from flightmill.schemas import (
    CLEAN_FLIGHT_SCHEMA,
    FLIGHT_KEY,
    FLIGHT_UPDATE_SCHEMA,
    RAW_FLIGHT_SCHEMA,
)
from flightmill.sources.sinks import write_table
from flightmill.sources.snapshots import SnapshotTable, compute_bucket_count
from flightmill.sources.tables import read_table
from flightmill.storage import join_path

# Report column listing the flights table partitions that contain each airport-month.
FLIGHT_PARTS = "_flight_parts"


def store_flights(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    period: corrections.Period = "month",
    buckets: int | None = None,
) -> DataFrame:
    """Write clean flights and their keys to the table that updates are merged into.

    If ``buckets`` is omitted, the bucket count per period targets a few million rows per partition.
    """
    table = SnapshotTable(spark, table_path)
    raw_df = read_table(spark, input_path, RAW_FLIGHT_SCHEMA)
    if not buckets:
        required_buckets = compute_bucket_count(
            raw_df, corrections.PERIOD_EXPRESSIONS[period]
        )
        buckets = max(required_buckets, corrections.AIRPORT_GROUPS)
    partition_expr = corrections.flight_partition_expr(period, buckets)
    table.overwrite(
        corrections.build_initial_rows(raw_df),
        partition_expr,
        live=f"{REJECT_REASON} IS NULL",
    )
    return corrections.get_current_flights(table.read())


def merge_updates(
    spark: SparkSession,
    input_path: str,
    table_path: str,
    rejected_path: str | None = None,
) -> DataFrame:
    """Upsert or delete stored flights based on the latest update for each flight.

    Only partitions with updates are read, and only those with new updates are rewritten. The merge
    records the affected airport-months. If a flight's latest update fails validation, it is
    quarantined in ``rejected_path``.
    """
    table = SnapshotTable(spark, table_path)
    updates_df = read_table(spark, input_path, FLIGHT_UPDATE_SCHEMA)
    target_df = table.read_parts(table.parts_of(cleaning.normalize_key(updates_df)))
    upserts_df = materialize(corrections.build_upsert_rows(target_df, updates_df))
    if not upserts_df.isEmpty():
        affected_keys_df = corrections.find_affected_groups(
            target_df, upserts_df, table.snapshot().part
        )
        write_table(
            affected_keys_df, _affected_keys_path(table, table.version() + 1), "parquet"
        )
        table.merge(upserts_df, FLIGHT_KEY)
    merged_df = table.read()
    if rejected_path:
        write_table(
            corrections.get_rejected_updates(merged_df), rejected_path, "parquet"
        )
    return corrections.get_current_flights(merged_df)


def export_flights(spark: SparkSession, table_path: str, output_path: str) -> DataFrame:
    """Export the current flights as a nine-column CSV dataset."""
    current_df = corrections.get_current_flights(
        SnapshotTable(spark, table_path).read()
    )
    return write_table(
        current_df.select(*CLEAN_FLIGHT_SCHEMA.names), output_path, "csv"
    )


def refresh_airport_report(
    spark: SparkSession, table_path: str, report_path: str
) -> DataFrame:
    """Incrementally refresh the airport report, recomputing only the affected airport-months.

    The report records the flights table version it was built from. A full refresh runs the first
    time and after the flights table is overwritten. Otherwise, only partitions containing
    airport-months affected since that version are read.
    """
    flights_table = SnapshotTable(spark, table_path)
    report_table = SnapshotTable(spark, report_path)
    snapshot = flights_table.snapshot()
    version = snapshot.version
    processed_version = (
        report_table.snapshot().notes["flights_version"]
        if report_table.version()
        else 0
    )
    if processed_version < snapshot.last_overwrite:
        full_report_df = _report_with_partitions(
            flights_table.read(version), snapshot.part
        )
        report_table.overwrite(full_report_df, "month", flights_version=version)
    elif processed_version < version:
        change_log_df = spark.read.parquet(
            *(
                _affected_keys_path(flights_table, n + 1)
                for n in range(processed_version, version)
            )
        )
        affected_keys_df = materialize(
            change_log_df.select(*AIRPORT_MONTH_KEYS).distinct()
        )
        join_keys_df = broadcast_if_small(affected_keys_df)
        stale_df = null_safe_join(
            report_table.read(), join_keys_df, AIRPORT_MONTH_KEYS, "left_semi"
        )
        partitions_df = change_log_df.select("part").union(
            stale_df.select(explode(FLIGHT_PARTS))
        )
        stored_df = flights_table.read_parts(
            collect_distinct_values(partitions_df, "part"), version
        )
        affected_df = null_safe_join(
            stored_df, join_keys_df, AIRPORT_MONTH_KEYS, "left_semi"
        )
        recomputed_df = _report_with_partitions(affected_df, snapshot.part)
        report_table.merge(
            recomputed_df,
            AIRPORT_MONTH_KEYS,
            removed=affected_keys_df,
            flights_version=version,
        )
    return report_table.visible()


def store_flight_history(
    spark: SparkSession, input_path: str, updates_path: str, table_path: str
) -> DataFrame:
    """Store every version of each clean flight with its validity interval (SCD Type 2).

    A rerun overwrites the history. The previous snapshot stays readable until the new one commits.
    """
    raw_df = read_table(spark, input_path, RAW_FLIGHT_SCHEMA)
    history_df = flight_history.build_version_history(
        raw_df, read_table(spark, updates_path, FLIGHT_UPDATE_SCHEMA)
    )
    table = SnapshotTable(spark, table_path)
    table.overwrite(history_df, corrections.PERIOD_EXPRESSIONS["month"])
    return table.read()


def export_flights_as_of(
    spark: SparkSession, table_path: str, output_path: str, moment: datetime
) -> DataFrame:
    """Export a point-in-time snapshot of clean flights from the history table."""
    as_of_df = flight_history.get_versions_as_of(
        SnapshotTable(spark, table_path).read(), moment
    )
    return write_table(as_of_df.select(*CLEAN_FLIGHT_SCHEMA.names), output_path, "csv")


def _affected_keys_path(flights_table: SnapshotTable, version: int) -> str:
    """Return the path of the airport-month keys affected by the merge that created ``version``."""
    return join_path(flights_table.root, "_touched", str(version))


def _report_with_partitions(stored_df: DataFrame, partition_expr: str) -> DataFrame:
    flights_df = corrections.get_current_flights(stored_df).withColumn(
        "part", expr(partition_expr)
    )
    partial_agg_df = materialize(
        compute_partial_aggregates(flights_df, [*AIRPORT_MONTH_KEYS, "part"])
    )
    partitions_df = partial_agg_df.groupBy(*AIRPORT_MONTH_KEYS).agg(
        collect_set("part").alias(FLIGHT_PARTS)
    )
    return report_from_tally(partial_agg_df).join(
        partitions_df, list(AIRPORT_MONTH_KEYS)
    )
