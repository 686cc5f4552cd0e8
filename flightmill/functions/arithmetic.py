"""Rounding, ratios and unit conversions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nullifzero, try_divide

BYTES_PER_MIB = 1 << 20
GUARD_DIGITS = 8


def round_half_up(value: Column, digits: int) -> Column:
    """Round ``value`` to ``digits`` decimal places, with ties rounded away from zero.

    Floating-point error is rounded off first so that ties do not depend on summation order.
    """
    return F.round(F.round(value, digits + GUARD_DIGITS), digits)


def bytes_to_mib(size_bytes: Column) -> Column:
    """Convert bytes to MiB."""
    return size_bytes / BYTES_PER_MIB


def percent_change(before: Column, after: Column) -> Column:
    """Return the percentage change from ``before`` to ``after``, or null if ``before`` is 0."""
    return try_divide(100 * (after - before), before)


def time_ratio(seconds: Column, base_seconds: Column) -> Column:
    """Return the ratio of two durations, or null if either is 0 (meaning not measured)."""
    return nullifzero(seconds) / nullifzero(base_seconds)


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def is_within_tolerance(left: Column, right: Column, tolerance: float) -> Column:
    """Check whether two numbers differ by at most ``tolerance``, ignoring floating-point error."""
    return F.round(F.abs(left - right), GUARD_DIGITS + 2) <= tolerance
