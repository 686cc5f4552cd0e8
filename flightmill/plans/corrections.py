"""Upsert a feed of flight corrections into the clean flights table.

The table has one row per flight key. Updated rows store the update's timestamp and ID, and an
update that fails validation is kept as a tombstone for the deleted flight. This allows stale,
late-arriving updates to be detected, so the result is independent of feed order and batching.
"""

from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    from_json,
    isnotnull,
    lit,
    struct,
    to_json,
    when,
)

from flightmill.functions.coding import decode
from flightmill.operators.diff import diff_tables
from flightmill.operators.joins import null_safe_join, lookup_join
from flightmill.operators.ranking import first_per_key
from flightmill.operators.validation import REJECT_REASON, filter_rejected, filter_valid
from flightmill.plans import cleaning
from flightmill.plans.airport_report import AIRPORT_MONTH_KEYS
from flightmill.schemas import (
    BIGINT,
    FLIGHT_KEY,
    REPORTED_FLIGHT_SCHEMA,
    STRING,
    TIMESTAMP,
    build_schema,
)

# Metadata about the update that produced a row; all null for flights that were never updated.
PROVENANCE_SCHEMA = build_schema(
    update_id=BIGINT, sent_at=TIMESTAMP, reject_reason=STRING, as_sent=STRING
)

# Partition granularities for the flights table. Coarser partitions rewrite more data per change.
Period = Literal["month", "day"]
PERIOD_EXPRESSIONS = {
    "month": "coalesce(year(fl_date) * 100 + month(fl_date), 0)",
    "day": "coalesce(year(fl_date) * 10000L + month(fl_date) * 100 + day(fl_date), 0)",
}
AIRPORT_GROUPS = 16


def flight_partition_expr(period: Period, buckets: int) -> str:
    """Return a SQL expression that partitions flight keys by period and hash bucket.

    Each airport maps to a fixed fraction of the buckets, so a single-airport report reads few
    partitions, while the busiest airport's partitions still shrink as ``buckets`` increases.
    """
    buckets_per_airport = max(1, buckets // AIRPORT_GROUPS)
    bucket_expr = f"pmod(hash(origin) + pmod(xxhash64({', '.join(FLIGHT_KEY)}), {buckets_per_airport}), {buckets})"
    return f"{PERIOD_EXPRESSIONS[period]} * {buckets}L + {bucket_expr}"


def build_initial_rows(raw: DataFrame) -> DataFrame:
    """Build the initial table: clean flights with their keys and null provenance columns."""
    null_provenance = [
        lit(None).cast(field.dataType).alias(field.name) for field in PROVENANCE_SCHEMA
    ]
    return cleaning.label(cleaning.deduplicate_valid_flights(raw)).select(
        *cleaning.KEYED_COLUMNS, *null_provenance
    )


def build_upsert_rows(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Build rows to upsert from each flight's latest update, unless stale or already applied."""
    validated = cleaning.validate(
        updates.withColumn("values", struct(*REPORTED_FLIGHT_SCHEMA.names))
    )
    incoming = (
        cleaning.label(validated)
        .withColumn("as_sent", when(isnotnull(REJECT_REASON), to_json("values")))
        .select(
            *cleaning.KEYED_COLUMNS, *PROVENANCE_SCHEMA.names, lit(True).alias("is_new")
        )
    )
    applied = _filter_flights_with_updates(
        _filter_updated_rows(target), updates
    ).select(*FLIGHT_KEY, "sent_at", "update_id", lit(False).alias("is_new"))
    candidates = incoming.unionByName(applied, allowMissingColumns=True)
    order_by = [desc("sent_at"), desc("update_id"), "is_new"]
    return (
        first_per_key(candidates, FLIGHT_KEY, order_by).filter("is_new").drop("is_new")
    )


def get_current_flights(table: DataFrame) -> DataFrame:
    """Return the current flights with their ``update_id``, excluding tombstones."""
    return filter_valid(table).select(*cleaning.KEYED_COLUMNS, "update_id")


def get_rejected_updates(table: DataFrame) -> DataFrame:
    """Return each flight's latest update with its original values, if it failed validation."""
    rejected = filter_rejected(table).withColumn(
        "values", from_json("as_sent", REPORTED_FLIGHT_SCHEMA)
    )
    return rejected.select(REJECT_REASON, "update_id", "sent_at", "values.*")


def find_affected_groups(
    target: DataFrame, upserts: DataFrame, partition_expr: str
) -> DataFrame:
    """Return the airport-months and partitions that ``upserts`` add rows to or remove rows from."""
    replaced = lookup_join(target, upserts.select(*FLIGHT_KEY), FLIGHT_KEY, "left_semi")
    affected = filter_valid(replaced.unionByName(upserts))
    return affected.select(
        *AIRPORT_MONTH_KEYS, expr(partition_expr).alias("part")
    ).distinct()


def summarize_update_impact(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """Count the clean flights that the updates would add or remove, and the changes per column.

    Only the flights that have an update are cleaned.
    """
    target = build_initial_rows(
        _filter_flights_with_updates(cleaning.normalize_key(raw), updates)
    )
    before, after = (
        get_current_flights(df).drop("update_id")
        for df in (target, build_upsert_rows(target, updates))
    )
    effect_labels = {
        "only_in_baseline": "removed",
        "only_in_candidate": "added",
        "cell": "changed",
    }
    return (
        diff_tables(before, after, FLIGHT_KEY)
        .groupBy(
            decode(col("difference"), effect_labels).alias("effect"), "column_name"
        )
        .agg(count("*").alias("flights"))
    )


def flag_changed_rows(old_report: DataFrame, new_report: DataFrame) -> DataFrame:
    """Add ``changed`` to the new airport report, true where the old report has no identical row."""
    unchanged = old_report.withColumn("changed", lit(False))
    return null_safe_join(new_report, unchanged, new_report.columns, "left").fillna(
        {"changed": True}
    )


def _filter_updated_rows(table: DataFrame) -> DataFrame:
    return table.filter(isnotnull("update_id"))


def _filter_flights_with_updates(flights: DataFrame, updates: DataFrame) -> DataFrame:
    updated_keys = cleaning.normalize_key(updates).select(*FLIGHT_KEY).distinct()
    return lookup_join(flights, updated_keys, FLIGHT_KEY, "left_semi")
