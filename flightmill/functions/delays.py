"""Constants and column expressions for delay causes, cancellation codes and delay bands."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, greatest, trim, when

from flightmill.functions.coding import decode, first_matching_label

# Per-cause delay columns (in minutes) mapped to labels. Order determines tie-breaking priority.
DELAY_CAUSES = {
    "carrier_delay": "DELAY_CARRIER",
    "weather_delay": "DELAY_WEATHER",
    "nas_delay": "DELAY_NAS",
    "security_delay": "DELAY_SECURITY",
    "late_aircraft_delay": "DELAY_LATE_AIRCRAFT",
}
TOTAL_CAUSE_DELAY_SQL = " + ".join(DELAY_CAUSES)

# Carrier-reported cancellation codes mapped to labels.
CANCELLATION_CAUSES = {
    "A": "CANC_CARRIER",
    "B": "CANC_WEATHER",
    "C": "CANC_NAS",
    "D": "CANC_SECURITY",
}

# Sentinel values written by legacy cleaning jobs for flights with no cause.
NULL_CAUSE_VALUES = ("", "None")

DELAY_BANDS = ("low", "medium", "high")
LATE_MINUTES = 15
VERY_LATE_MINUTES = 60


def total_cause_delay() -> Column:
    """Sum a normalised flight's delay minutes across all causes."""
    return expr(TOTAL_CAUSE_DELAY_SQL)


def dominant_cause() -> Column:
    """Return the label of a normalised flight's largest delay cause, or null if that delay is 0."""
    max_delay = greatest(*DELAY_CAUSES)
    is_largest = {label: col(name) == max_delay for name, label in DELAY_CAUSES.items()}
    return when(max_delay != 0, first_matching_label(is_largest))


def decode_cancellation(code: Column) -> Column:
    """Map a cancellation code to its label, or null if the code is unknown."""
    return decode(code, CANCELLATION_CAUSES)


def clean_cause(code: Column) -> Column:
    """Trim a stored cause and replace missing-value sentinels with null."""
    label = trim(code)
    return when(~label.isin(*NULL_CAUSE_VALUES), label)


def delay_band(
    delay: Column,
    late_minutes: float = LATE_MINUTES,
    very_late_minutes: float = VERY_LATE_MINUTES,
) -> Column:
    """Assign a delay to a band. ``medium`` includes both thresholds; a null delay returns null."""
    conditions = (
        delay < late_minutes,
        delay <= very_late_minutes,
        delay > very_late_minutes,
    )
    return first_matching_label(dict(zip(DELAY_BANDS, conditions, strict=True)))
