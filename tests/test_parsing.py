"""Tests for the parsing, arithmetic, time and naming column functions."""

from datetime import datetime

from pyspark.sql.functions import array, col, lit, struct

from flightmill.functions import naming
from flightmill.functions.arithmetic import (
    round_half_up,
    time_ratio,
    is_within_tolerance,
)
from flightmill.functions.clock import add_seconds, minute_of_day, timestamp_ntz_literal
from flightmill.functions.parsing import (
    parse_decimal,
    parse_integer,
    parse_whole_number,
)
from flightmill.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from tests.rows import create_df

VALUE_COLUMN = "value"


def evaluate(spark, column_fn, inputs, data_type=STRING):
    """Apply ``column_fn`` to each input and return a dict mapping inputs to results."""
    df = create_df(
        spark,
        build_schema(value=data_type),
        [{VALUE_COLUMN: value} for value in inputs],
    )
    return dict(df.select(VALUE_COLUMN, column_fn(col(VALUE_COLUMN))).collect())


def test_parse_decimal_is_strict(spark):
    valid_cases = {
        "-3": -3.0,
        " 12. ": 12.0,
        ".5": 0.5,
        "5.0E-4": 0.0005,
        "+1e2": 100.0,
    }
    invalid_inputs = [
        "",
        ".",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x10",
        "\t1",
        "1\n",
        "٣",
        "1,5",
        None,
    ]
    expected = {**valid_cases, **dict.fromkeys(invalid_inputs)}
    assert evaluate(spark, parse_decimal, expected) == expected


def test_parse_whole_number_accepts_decimal_notation(spark):
    expected = {
        "1.0": 1,
        "1.2E2": 120,
        " -4 ": -4,
        "1.5": None,
        "2147483648": None,
        "1e999": None,
    }
    assert (
        evaluate(spark, lambda text: parse_whole_number(text, INT), expected)
        == expected
    )


def test_parse_whole_number_preserves_bigint_precision(spark):
    expected = {
        "9007199254740993.0": 2**53 + 1,
        str(2**63 - 1): 2**63 - 1,
        str(2**63): None,
    }
    assert (
        evaluate(spark, lambda text: parse_whole_number(text, BIGINT), expected)
        == expected
    )


def test_parse_integer_rejects_decimals_and_whitespace(spark):
    expected = {"+07": 7, "1.0": None, " 1": None}
    assert evaluate(spark, lambda text: parse_integer(text, INT), expected) == expected


def test_round_half_up_rounds_ties_away_from_zero_despite_float_error(spark):
    expected = {
        0.125: 0.13,
        -0.175: -0.18,
        1.005: 1.01,
        0.17499999999999996: 0.18,
        0.1749: 0.17,
    }
    assert (
        evaluate(spark, lambda value: round_half_up(value, 2), expected, DOUBLE)
        == expected
    )


def test_tolerance_bounds_are_inclusive(spark):
    expected = {0.111: True, 0.089: True, 0.1111: False}
    assert (
        evaluate(
            spark, lambda x: is_within_tolerance(x, lit(0.1), 0.011), expected, DOUBLE
        )
        == expected
    )


def test_time_ratio_is_null_when_either_duration_is_zero(spark):
    def compute_ratio_and_inverse(seconds):
        return array(time_ratio(seconds, lit(2.0)), time_ratio(lit(2.0), seconds))

    expected = {0.0: [None, None], 4.0: [2.0, 0.5]}
    assert evaluate(spark, compute_ratio_and_inverse, expected, DOUBLE) == expected


def test_add_seconds_ignores_daylight_saving(spark, configure):
    configure("spark.sql.session.timeZone", "America/New_York")
    start = timestamp_ntz_literal(datetime(2025, 3, 9, 1, 59, 59))
    expected = {
        1.0005: datetime(2025, 3, 9, 2, 0, 0, 1000),
        3601.0: datetime(2025, 3, 9, 3),
    }
    assert (
        evaluate(spark, lambda s: add_seconds(start, s), expected, DOUBLE) == expected
    )


def test_minute_of_day_converts_hhmm_times(spark):
    expected = {5: 5, 1305: 785, 2400: 1440}
    assert evaluate(spark, minute_of_day, expected, INT) == expected


def test_dataset_names_are_parsed_into_percent_kind_and_label(spark):
    def parse_dataset_name(name):
        return struct(
            naming.dataset_percent(name),
            naming.dataset_kind(name),
            naming.dataset_label(name),
        )

    expected = {
        "flights_cleaned": (100, "full", "100%"),
        "flights_20-8c": (20, "sample", "20% senza dest"),
        "flights_x5": (500, "replica", "5×"),
        "flights_x1": (100, "replica", "100%"),
        "flights_250": (250, "sample", "2×"),
        "flights_1-8c-8c": (None, None, "flights_1-8c-8c"),
        "Flights_1": (None, None, "Flights_1"),
    }
    assert evaluate(spark, parse_dataset_name, expected) == expected


def test_run_ids_are_parsed_into_fields(spark):
    def parse_to_struct(run_id):
        return struct(*naming.parse_run_id(run_id).values())

    start = datetime(2025, 3, 4, 10, 11, 12)
    fields = ("aws", "spark-sql", "job_2", "a-r1-8c", 12)
    expected = {
        "20250304-101112-aws-spark-sql-job_2-a-r1-8c-r12": (start, *fields),
        "20250230-101112-aws-spark-sql-job_2-a-r1-8c-r12": (None, *fields),
        "manual try": (None,) * 6,
    }
    assert evaluate(spark, parse_to_struct, expected) == expected
