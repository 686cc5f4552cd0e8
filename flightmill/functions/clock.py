"""Arithmetic on wall-clock times, unaffected by the session's time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, pmod

SECONDS_DECIMAL_TYPE = "decimal(20, 6)"
EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from ``start`` to ``end`` as an exact decimal."""
    return (end - start).cast(SECONDS_DECIMAL_TYPE)


def add_seconds(start: Column, seconds: Column) -> Column:
    """Add ``seconds`` to ``start``, rounding the result to the nearest millisecond."""
    epoch_seconds = seconds_between(timestamp_ntz_literal(EPOCH), start) + seconds.cast(
        SECONDS_DECIMAL_TYPE
    )
    return timestamp_ntz_literal(EPOCH) + F.round(epoch_seconds, 3).cast(
        "interval second"
    )


def minute_of_day(hhmm: Column) -> Column:
    """Convert an HHMM time such as 1305 to minutes since midnight."""
    return (60 * floor(hhmm / 100) + pmod(hhmm, lit(100))).cast("int")
