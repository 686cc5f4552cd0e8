"""Cleaning pipeline for raw flight records: normalise, validate, deduplicate and label."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, trim, upper, when

from flightmill.functions.delays import (
    TOTAL_CAUSE_DELAY_SQL,
    DELAY_CAUSES,
    decode_cancellation,
    dominant_cause,
)
from flightmill.operators.ranking import first_per_key
from flightmill.operators.validation import (
    REJECT_REASON,
    ValidationRule,
    filter_rejected,
    filter_valid,
    tag_first_failure,
)
from flightmill.schemas import (
    CLEAN_FLIGHT_SCHEMA,
    FLIGHT_KEY,
    NARROW_CLEAN_FLIGHT_SCHEMA,
    REPORTED_FLIGHT_SCHEMA,
)

KEY_CODE_COLUMNS = ("op_unique_carrier", "origin", "dest")
REQUIRED_COLUMNS = (*KEY_CODE_COLUMNS, "month", "cancelled")
DELAY_COLUMNS = ("dep_delay", "arr_delay")

# Non-key attributes of a valid flight. Deduplication keeps the row that sorts first by these.
OUTCOME_COLUMNS = (
    "month",
    *DELAY_COLUMNS,
    "cancelled",
    "cancellation_code",
    *DELAY_CAUSES,
)

# The flight key followed by the remaining columns of the clean schema.
KEYED_COLUMNS = (
    *FLIGHT_KEY,
    *(name for name in CLEAN_FLIGHT_SCHEMA.names if name not in FLIGHT_KEY),
)

AIRPORT_CODE_PATTERN = r"\A[A-Z]{3}\z"
CAUSE_TOLERANCE_MINUTES = 1

# Validation rules for normalised flights, in evaluation order.
FLIGHT_RULES = (
    ValidationRule(
        "diverted",
        "The flight landed elsewhere, so its arrival cannot be compared with others",
        "diverted = 1",
    ),
    ValidationRule(
        "missing_key",
        "The carrier, an airport, the month or the cancelled flag is missing",
        " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS),
    ),
    ValidationRule(
        "invalid_month", "The month is not 1 to 12", "month NOT BETWEEN 1 AND 12"
    ),
    ValidationRule(
        "invalid_airport",
        "An airport code is not three letters",
        f"origin NOT RLIKE r'{AIRPORT_CODE_PATTERN}' OR dest NOT RLIKE r'{AIRPORT_CODE_PATTERN}'",
    ),
    ValidationRule(
        "inconsistent_cancellation",
        "The cancelled flag is neither 1 with a cancellation code nor 0 without one",
        "cancelled <> if(cancellation_code IS NULL, 0, 1)",
    ),
    ValidationRule(
        "missing_delay",
        "A flown flight lacks its departure or arrival delay",
        "cancelled = 0 AND (dep_delay IS NULL OR arr_delay IS NULL)",
    ),
    ValidationRule(
        "inconsistent_causes",
        "The minutes attributed to causes do not add up to the arrival delay",
        f"{TOTAL_CAUSE_DELAY_SQL} > 0 AND abs({TOTAL_CAUSE_DELAY_SQL} - arr_delay) > {CAUSE_TOLERANCE_MINUTES}",
    ),
)


def normalize_key(flights: DataFrame) -> DataFrame:
    """Trim and upper-case the codes in the flight key."""
    return flights.withColumns({name: upper(trim(name)) for name in KEY_CODE_COLUMNS})


def normalize(raw: DataFrame) -> DataFrame:
    """Trim and upper-case all codes and fill null cause minutes with 0; leave other columns as is."""
    return normalize_key(raw).withColumns(
        {
            "cancellation_code": upper(trim("cancellation_code")),
            **{name: coalesce(name, lit(0.0)) for name in DELAY_CAUSES},
        }
    )


def validate(
    raw: DataFrame, rules: Sequence[ValidationRule] = FLIGHT_RULES
) -> DataFrame:
    """Normalise all rows and set ``reject_reason`` on those that fail a rule."""
    return tag_first_failure(normalize(raw), rules)


def get_valid_flights(raw: DataFrame) -> DataFrame:
    """Return the normalised rows that pass every rule, including duplicate keys."""
    return filter_valid(validate(raw))


def get_rejected_flights(raw: DataFrame) -> DataFrame:
    """Return the rows that fail a rule, with the reject reason and their original values."""
    with_originals_df = raw.withColumn(
        "as_reported", struct(*REPORTED_FLIGHT_SCHEMA.names)
    )
    return filter_rejected(validate(with_originals_df)).select(
        REJECT_REASON, "as_reported.*"
    )


def deduplicate_valid_flights(
    raw: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return one valid row per flight key, chosen deterministically.

    Validation runs first so that an invalid record is never kept in place of a valid one.
    """
    order_by = [*OUTCOME_COLUMNS, *extra_columns]
    return first_per_key(
        get_valid_flights(raw).select(*FLIGHT_KEY, *order_by), FLIGHT_KEY, order_by
    )


def label(flights: DataFrame) -> DataFrame:
    """Add cause labels to valid flights and set the delays of cancelled flights to null.

    A flight cancelled after leaving the gate has a delay, but must not count towards any delay band.
    """
    not_cancelled = col("cancelled") == 0
    return flights.withColumns(
        {
            **{name: when(not_cancelled, col(name)) for name in DELAY_COLUMNS},
            "cancellation_code": decode_cancellation(col("cancellation_code")),
            "delay_code": dominant_cause(),
        }
    )


def to_clean_layout(deduplicated_df: DataFrame, keep_dest: bool = True) -> DataFrame:
    """Label deduplicated flights and select the nine clean columns, optionally omitting ``dest``."""
    return label(deduplicated_df).select(
        (CLEAN_FLIGHT_SCHEMA if keep_dest else NARROW_CLEAN_FLIGHT_SCHEMA).names
    )


def clean_flights(raw: DataFrame, keep_dest: bool = True) -> DataFrame:
    """Build the clean dataset used by the reports, with one scan and one shuffle."""
    return to_clean_layout(deduplicate_valid_flights(raw), keep_dest)
