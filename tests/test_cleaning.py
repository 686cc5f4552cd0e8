"""Tests for validation, deduplication and labelling of raw flights."""

from flightmill.operators.validation import filter_valid
from flightmill.plans import cleaning, quality
from flightmill.schemas import RAW_FLIGHT_SCHEMA
from tests.awkward_rows import RAW_FLIGHTS
from tests.comparing import assert_same_rows
from tests.rows import create_df, make_raw_flight


def test_reject_reason_is_first_failed_rule(spark):
    cases = [
        ({"diverted": 1, "month": 13}, "diverted"),
        ({"diverted": None}, None),
        ({"op_unique_carrier": None, "origin": "1"}, "missing_key"),
        ({"op_unique_carrier": " "}, None),
        ({"month": 0}, "invalid_month"),
        ({"origin": " jfk "}, None),
        ({"origin": "JF1"}, "invalid_airport"),
        ({"dest": "JFK\n"}, "invalid_airport"),
        ({"cancelled": 2}, "inconsistent_cancellation"),
        ({"cancelled": 1}, "inconsistent_cancellation"),
        ({"cancellation_code": ""}, "inconsistent_cancellation"),
        ({"arr_delay": None}, "missing_delay"),
        ({"arr_delay": 30.0, "nas_delay": 31.0}, None),
        ({"arr_delay": 30.0, "nas_delay": 32.0}, "inconsistent_causes"),
        (
            {
                "cancelled": 1,
                "cancellation_code": "B",
                "arr_delay": None,
                "nas_delay": 9.0,
            },
            None,
        ),
    ]
    rows = [
        make_raw_flight(flight_number, **overrides)
        for flight_number, (overrides, _) in enumerate(cases)
    ]
    validated_df = cleaning.validate(create_df(spark, RAW_FLIGHT_SCHEMA, rows))
    assert_same_rows(
        validated_df.select("op_carrier_fl_num", "reject_reason"),
        [(flight_number, reason) for flight_number, (_, reason) in enumerate(cases)],
    )


def test_labels_causes_and_nulls_delays_for_cancelled_flights(spark):
    rows = [
        make_raw_flight(1, arr_delay=40.0, weather_delay=20.0, nas_delay=20.0),
        make_raw_flight(2, cancelled=1, cancellation_code="E"),
        make_raw_flight(
            3, cancelled=1, cancellation_code=" b", arr_delay=None, carrier_delay=10.0
        ),
    ]
    assert_same_rows(
        cleaning.clean_flights(
            create_df(spark, RAW_FLIGHT_SCHEMA, rows), keep_dest=False
        ),
        [
            (3, "T1", "AAA", 5.0, 40.0, 0, None, "DELAY_WEATHER"),
            (3, "T1", "AAA", None, None, 1, None, None),
            (3, "T1", "AAA", None, None, 1, "CANC_WEATHER", "DELAY_CARRIER"),
        ],
    )


def test_deduplication_keeps_first_valid_row_in_sort_order(spark):
    rows = [
        make_raw_flight(None, dep_delay=-9.0, diverted=1),
        make_raw_flight(None, dep_delay=8.0),
        make_raw_flight(None, dep_delay=2.0, origin="aaa "),
    ]
    assert_same_rows(
        cleaning.clean_flights(create_df(spark, RAW_FLIGHT_SCHEMA, rows)).select(
            "dep_delay"
        ),
        [(2.0,)],
    )


def test_flight_ledger_matches_deduplicated_flights_and_raw_row_count(spark):
    raw_df = create_df(spark, RAW_FLIGHT_SCHEMA, RAW_FLIGHTS)
    ledger_df = quality.flight_ledger(raw_df)
    assert_same_rows(
        filter_valid(ledger_df).drop("raw_rows"),
        cleaning.deduplicate_valid_flights(raw_df),
    )
    assert sum(row.raw_rows for row in ledger_df.collect()) == len(RAW_FLIGHTS)


def test_quality_report_has_zero_counts_for_empty_input(spark):
    summary_df = quality.build_quality_summary(
        quality.flight_ledger(create_df(spark, RAW_FLIGHT_SCHEMA, [])), 35
    )
    nonzero_metrics = {
        row.item: row.value
        for row in quality.unpivot_quality_summary(summary_df).collect()
        if row.value
    }
    assert nonzero_metrics == {"columns_before": 35, "columns_after": 9}
