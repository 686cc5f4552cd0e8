"""Strict parsers for numeric and datetime strings. Invalid values become null.

Spark's casts are too permissive for dirty data: they accept ``NaN``, ``Infinity``, ``1d`` and
hexadecimal as doubles and ``2025`` as a timestamp, yet reject ``1.0`` as an integer.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, split, when
from pyspark.sql.types import (
    DataType,
    DateType,
    DatetimeType,
    DecimalType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)

DIGITS_PATTERN = r"\A[0-9]+\z"
INTEGER = r"\A[+-]?[0-9]+\z"
NUMBER_PATTERN = r" *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *"
DECIMAL_PATTERN = rf"\A{NUMBER_PATTERN}\z"
NUMERIC_CHARS_PATTERN = r"\A[0-9.eE +-]++\z"
DATE_PATTERN = r"\A *[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
DATETIME_PATTERN = rf"{DATE_PATTERN}[T ][0-9]{{1,2}}:[0-9]{{2}}"


def is_decimal(text: Column) -> Column:
    """Check whether ``text`` is digits with optional sign, decimal point, exponent and padding."""
    return coalesce(text.rlike(DECIMAL_PATTERN), lit(False))


def finite_or_null(number: Column) -> Column:
    """Replace infinite and NaN values with null."""
    return when(F.abs(number) < math.inf, number)


def try_cast_integral(number: Column, kind: IntegralType) -> Column:
    """Cast ``number`` to type ``kind``, returning null for fractional or out-of-range values."""
    cast_value = number.try_cast(kind)
    return when(number == cast_value, cast_value)


def lossless_parse_type(kind: NumericType) -> DataType:
    """Return a type for parsing decimal strings that represents every ``kind`` value exactly."""
    return DecimalType(38, 18) if isinstance(kind, LongType) else DoubleType()


def parse_number(text: Column, target_type: DataType) -> Column:
    """Parse a decimal string as ``target_type``. The result may be infinite.

    Cheaper than the other parsers: a character check is enough, because any non-decimal string
    that a cast accepts contains a non-numeric character. Most values are flags or whole minutes,
    whose formats rule this out, so they skip the regex.
    """
    can_skip_regex = (octet_length(text) == 1) | (text.endswith(".0") & (text >= "+"))
    return when(
        can_skip_regex | text.rlike(NUMERIC_CHARS_PATTERN), text.try_cast(target_type)
    )


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double."""
    return when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_whole_number(text: Column, kind: IntegralType) -> Column:
    """Parse an integer-valued decimal string such as ``1.0`` as type ``kind``, if in range."""
    integer_case = when(text.rlike(INTEGER), text.try_cast(kind))
    return integer_case.when(
        text.rlike(DECIMAL_PATTERN),
        try_cast_integral(text.try_cast(lossless_parse_type(kind)), kind),
    )


def parse_integer(text: Column, kind: IntegralType) -> Column:
    """Parse a string containing only digits and an optional sign as type ``kind``."""
    return when(text.rlike(INTEGER), text.try_cast(kind))


def parse_as(text: Column, kind: DataType) -> Column:
    """Parse ``text`` as the Spark data type ``kind``."""
    if isinstance(kind, StringType):
        return text
    if isinstance(kind, IntegralType):
        return parse_whole_number(text, kind)
    if isinstance(kind, DoubleType):
        return parse_decimal(text)
    if isinstance(kind, DatetimeType):
        pattern = DATE_PATTERN if isinstance(kind, DateType) else DATETIME_PATTERN
        return when(text.rlike(pattern), text.try_cast(kind))
    return text.try_cast(kind)


def split_fields(line: Column) -> Column:
    """Split a line on every comma, without handling quotes."""
    return split(line, ",")


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null, preserving whitespace-only strings."""
    return when(text != "", text)
