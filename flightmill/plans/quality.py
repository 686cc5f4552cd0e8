"""Data quality metrics that track how cleaning affects the raw flights."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    from_json,
    inline,
    isnull,
    lit,
    localtimestamp,
    map_from_arrays,
    row_number,
    struct,
    to_json,
    when,
)

from flightmill.functions.arithmetic import total
from flightmill.functions.clock import timestamp_ntz_literal
from flightmill.functions.delays import total_cause_delay
from flightmill.operators.validation import REJECT_REASON
from flightmill.plans.cleaning import (
    FLIGHT_RULES,
    OUTCOME_COLUMNS,
    label,
    get_valid_flights,
    validate,
)
from flightmill.schemas import CLEAN_FLIGHT_SCHEMA, FLIGHT_KEY

# Outlier thresholds. Outliers are counted but never removed.
LONG_DELAY_MINUTES = 1440
SMALL_AIRPORT_FLIGHTS = 50

KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}

# Partial schema of a stored quality document, covering its timestamp and metrics.
DOCUMENT_METRICS_SCHEMA = """
    created_at timestamp_ntz,
    size map<string, double>,
    steps array<struct<step: string, kind: string, rows: double>>,
    nulls map<string, double>,
    stats map<string, double>
"""

DUPLICATE = "duplicate"
DUPLICATE_DESCRIPTION = (
    "Another valid row has the same date, carrier, number, route and departure"
)
TRANSFORMATIONS = {
    "cancelled_with_delay": "A cancelled flight had a delay, which was made null",
    "with_cause": "The flight had cause minutes and was labelled with its largest cause",
}


def flight_ledger(raw: DataFrame) -> DataFrame:
    """Build an audit table that accounts for every raw row, using one scan and one shuffle.

    It has one row per retained flight and one per ``reject_reason``; ``raw_rows`` counts the source
    rows for each. Rows with no reject reason match the output of :func:`deduplicate_valid_flights`.
    """
    is_valid = col(REJECT_REASON).isNull()
    masked_columns = {
        name: when(is_valid, col(name)) for name in (*FLIGHT_KEY, *OUTCOME_COLUMNS)
    }
    return (
        validate(raw)
        .withColumns(masked_columns)
        .groupBy(*FLIGHT_KEY, REJECT_REASON)
        .agg(
            count("*").alias("raw_rows"), F.min(struct(*OUTCOME_COLUMNS)).alias("kept")
        )
        .select(*FLIGHT_KEY, "kept.*", REJECT_REASON, "raw_rows")
    )


def build_quality_summary(ledger: DataFrame, raw_column_count: int) -> DataFrame:
    """Build a single-row summary with a struct of metrics for each quality report section."""
    is_valid = col(REJECT_REASON).isNull()
    had_delay = coalesce("dep_delay", "arr_delay").isNotNull()
    flights = label(ledger.withColumn("had_delay", had_delay))
    count_conditions = {
        "kept_rows": lit(True),
        "cancelled_with_delay": (col("cancelled") == 1) & col("had_delay"),
        "with_cause": total_cause_delay() > 0,
        "cancelled": col("cancelled") == 1,
        "dep_over_24h": col("dep_delay") > LONG_DELAY_MINUTES,
        "arr_over_24h": col("arr_delay") > LONG_DELAY_MINUTES,
        **{f"null_{name}": isnull(name) for name in CLEAN_FLIGHT_SCHEMA.names},
    }
    min_max_specs = {
        f"{column}_{suffix}": (agg_func, column)
        for column in ("dep_delay", "arr_delay")
        for suffix, agg_func in (("min", F.min), ("max", F.max))
    }
    # Count distinct carriers and airports on this small aggregate instead of on all flights.
    carrier_airport_stats = flights.groupBy(
        REJECT_REASON, "op_unique_carrier", "origin"
    ).agg(
        F.sum("raw_rows").alias("raw_rows"),
        *(
            count_if(is_valid & condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        *(
            agg_func(column).alias(name)
            for name, (agg_func, column) in min_max_specs.items()
        ),
    )
    # Flag one row per carrier, and store each airport's total flight count on one of its rows.
    carrier_window = Window.partitionBy("op_unique_carrier").orderBy("origin")
    airport_window = Window.partitionBy("origin")
    is_first_airport_row = is_valid & (
        row_number().over(airport_window.orderBy("op_unique_carrier")) == 1
    )
    flagged = carrier_airport_stats.withColumns(
        {
            "leads_carrier": is_valid & (row_number().over(carrier_window) == 1),
            "airport_flights": when(
                is_first_airport_row, F.sum("kept_rows").over(airport_window)
            ),
        }
    )
    small_airport_flights = when(
        col("airport_flights") < SMALL_AIRPORT_FLIGHTS, col("airport_flights")
    )
    return flagged.agg(
        _section_struct(
            "size",
            rows_before=total("raw_rows"),
            columns_before=lit(raw_column_count),
            rows_after=total("kept_rows"),
            columns_after=lit(len(CLEAN_FLIGHT_SCHEMA)),
        ),
        _section_struct("excluded", **_excluded_row_counts()),
        _section_struct(
            "transformed", **{name: total(name) for name in TRANSFORMATIONS}
        ),
        _section_struct(
            "nulls",
            **{name: total(f"null_{name}") for name in CLEAN_FLIGHT_SCHEMA.names},
        ),
        _section_struct(
            "stats",
            **{
                name: total(name)
                for name in ("cancelled", "dep_over_24h", "arr_over_24h")
            },
            **{name: agg_func(name) for name, (agg_func, _) in min_max_specs.items()},
            carriers=count_if("leads_carrier"),
            origins=count("airport_flights"),
            small_airports=count(small_airport_flights),
            small_airport_flights=total(small_airport_flights),
        ),
    )


def unpivot_quality_summary(summary: DataFrame) -> DataFrame:
    """Unpivot a quality summary into rows of ``section``, ``item`` and ``value``."""
    # Round-trip through JSON to convert struct fields to map entries.
    sections = from_json(
        to_json(struct("*"), KEEP_NULLS_OPTIONS), "map<string, map<string, double>>"
    )
    return summary.select(explode(sections).alias("section", "items")).select(
        "section", explode("items").alias("item", "value")
    )


def build_quality_document(
    summary: DataFrame, source: str, created_at: datetime | None
) -> DataFrame:
    """Convert a quality summary to one nested document that lists the cleaning steps in order.

    Uses the current local timestamp if ``created_at`` is None.
    """
    exclusions = {rule.name: rule.description for rule in FLIGHT_RULES}
    phases = (
        ("exclusion", "excluded", {**exclusions, DUPLICATE: DUPLICATE_DESCRIPTION}),
        ("transformation", "transformed", TRANSFORMATIONS),
    )
    steps = [
        struct(
            lit(step).alias("step"),
            lit(kind).alias("kind"),
            lit(description).alias("description"),
            col(section)[step].alias("rows"),
        )
        for kind, section, descriptions in phases
        for step, description in descriptions.items()
    ]
    return summary.select(
        lit(source).alias("source"),
        (timestamp_ntz_literal(created_at) if created_at else localtimestamp()).alias(
            "created_at"
        ),
        "size",
        lit(CLEAN_FLIGHT_SCHEMA.names).alias("columns"),
        array(*steps).alias("steps"),
        "nulls",
        "stats",
        _section_struct(
            "thresholds",
            long_delay_minutes=lit(LONG_DELAY_MINUTES),
            small_airport_flights=lit(SMALL_AIRPORT_FLIGHTS),
        ),
    )


def unpivot_quality_document(document: DataFrame) -> DataFrame:
    """Apply :func:`unpivot_quality_summary` to a document read with ``DOCUMENT_METRICS_SCHEMA``."""

    def get_step_counts(kind: str) -> Column:
        matching_steps = F.filter("steps", lambda step: step["kind"] == kind)
        return map_from_arrays(matching_steps["step"], matching_steps["rows"])

    step_counts = get_step_counts("exclusion").alias("excluded"), get_step_counts(
        "transformation"
    ).alias("transformed")
    return unpivot_quality_summary(
        document.select("size", *step_counts, "nulls", "stats")
    )


def build_validation_funnel(ledger: DataFrame) -> DataFrame:
    """Count the rows removed and remaining after each validation rule and after deduplication."""
    removed_by_step = {"input": lit(0).cast("bigint"), **_excluded_row_counts()}
    remaining = total("raw_rows")
    steps = []
    for step_no, (step, removed) in enumerate(removed_by_step.items()):
        remaining = remaining - removed
        steps.append(
            struct(
                lit(step_no).alias("step_no"),
                lit(step).alias("step"),
                removed.alias("removed"),
                remaining.alias("remaining"),
            )
        )
    kept_rows = col(REJECT_REASON).isNull().cast("int")
    funnel = ledger.withColumn("kept_rows", kept_rows).agg(array(*steps).alias("steps"))
    return funnel.select(inline("steps"))


def find_duplicate_flights(raw: DataFrame) -> DataFrame:
    """Find flights with multiple valid rows, counting total ``copies`` and distinct ``variants``."""
    return (
        get_valid_flights(raw)
        .groupBy(*FLIGHT_KEY, *OUTCOME_COLUMNS)
        .count()
        .groupBy(*FLIGHT_KEY)
        .agg(F.sum("count").alias("copies"), count("*").alias("variants"))
        .filter(col("copies") > 1)
    )


def _excluded_row_counts() -> dict[str, Column]:
    """Return aggregate expressions counting the rows removed by each rule, then by deduplication."""
    reason = col(REJECT_REASON)
    raw_rows = col("raw_rows")
    return {
        **{
            rule.name: total(when(reason == rule.name, raw_rows))
            for rule in FLIGHT_RULES
        },
        DUPLICATE: total(when(reason.isNull(), raw_rows - col("kept_rows"))),
    }


def _section_struct(name: str, **metrics: Column) -> Column:
    return struct(
        *(metric.alias(field_name) for field_name, metric in metrics.items())
    ).alias(name)
