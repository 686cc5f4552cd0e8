"""Tests for the values, invariants and physical plans of the carrier and airport reports."""

import pytest
from pyspark.sql.functions import col

from flightmill.operators.sampling import replicate
from flightmill.plans import cleaning, quality
from flightmill.plans.airport_report import airport_report
from flightmill.plans.carrier_report import carrier_report
from flightmill.plans.reconciliation import reconcile, find_unreconciled_airports
from flightmill.queries.tables import load
from flightmill.schemas import (
    AIRPORT_REPORT_SCHEMA,
    CARRIER_REPORT_SCHEMA,
    CLEAN_FLIGHT_SCHEMA,
)
from tests.awkward_rows import CLEAN_FLIGHTS
from tests.comparing import assert_same_rows, get_physical_plan
from tests.rows import make_clean_flight, create_df

CANCELLED_FIELDS = {"cancelled": 1, "dep_delay": None, "arr_delay": None}


def test_carrier_report_includes_cancelled_flights_in_counts_but_not_delays(spark):
    rows = [
        make_clean_flight(month=10, arr_delay=-10.0),
        make_clean_flight(month=2, arr_delay=-4.0),
        make_clean_flight(month=1, **CANCELLED_FIELDS),
        make_clean_flight(op_unique_carrier=None, **CANCELLED_FIELDS),
    ]
    report = carrier_report(create_df(spark, CLEAN_FLIGHT_SCHEMA, rows))
    assert report.schema.simpleString() == CARRIER_REPORT_SCHEMA.simpleString()
    assert_same_rows(
        report,
        [
            ("T1", "AAA", 3, -10.0, -4.0, -7.0, 0.3333, "1|2|10"),
            (None, "AAA", 1, None, None, None, 1.0, "3"),
        ],
    )


def test_medium_delay_band_includes_both_bounds(spark):
    delays = {-5.0: 1.0, 14.9: None, 15.0: None, 60.0: None, 60.1: 4.0, None: 9.0}
    rows = [
        make_clean_flight(dep_delay=dep, arr_delay=arr) for dep, arr in delays.items()
    ]
    report = airport_report(create_df(spark, CLEAN_FLIGHT_SCHEMA, rows))
    assert report.schema.simpleString() == AIRPORT_REPORT_SCHEMA.simpleString()
    assert_same_rows(
        report, [("AAA", 3, 2, 4.95, 1.0, 2, 37.5, None, 1, 60.1, 4.0, "N/D")]
    )


def test_top_causes_combine_delay_and_cancellation_codes_and_break_ties_by_label(spark):
    rows = [
        make_clean_flight(delay_code=code)
        for code in ("D", "C", "B", "None", "None", "None")
    ]
    rows.append(
        make_clean_flight(cancellation_code=" Z", delay_code="Z ", **CANCELLED_FIELDS)
    )
    assert (
        airport_report(create_df(spark, CLEAN_FLIGHT_SCHEMA, rows)).first().top_causes
        == "Z|B|C"
    )


@pytest.mark.parametrize("make_report", [carrier_report, airport_report])
def test_replicating_input_scales_only_counts(spark, make_report):
    flights = create_df(spark, CLEAN_FLIGHT_SCHEMA, CLEAN_FLIGHTS)
    baseline = make_report(flights)
    scaled_counts = {
        name: 7 * col(name) for name in baseline.columns if name.endswith("flights")
    }
    assert_same_rows(
        make_report(replicate(flights, 7).repartition(3)),
        baseline.withColumns(scaled_counts),
    )


@pytest.mark.parametrize(
    ("make_plan", "table", "shuffles"),
    [
        (carrier_report, "flights_clean", 2),
        (airport_report, "flights_clean", 2),
        (cleaning.clean_flights, "flights_raw", 1),
        (quality.flight_ledger, "flights_raw", 1),
    ],
)
def test_core_plans_have_single_scan_and_no_joins(
    spark, small_dir, make_plan, table, shuffles
):
    plan = get_physical_plan(make_plan(load(spark, small_dir, table)))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        1,
        shuffles,
        0,
    )


@pytest.mark.parametrize("make_report", [carrier_report, airport_report])
def test_reports_use_hash_aggregation_and_column_pruning(
    spark, small_dir, configure, make_report
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(make_report(load(spark, small_dir, "flights_clean")))
    before_first_shuffle = plan[plan.rindex("Exchange") :]
    assert " HashAggregate" in before_first_shuffle
    assert "dest" not in plan[plan.index("ReadSchema") :]


def test_reconciliation_flags_unbanded_flights_and_airports_missing_from_one_report(
    spark,
):
    rows = [
        make_clean_flight(),
        make_clean_flight(origin="GAP", dep_delay=None),
        make_clean_flight(origin="ONE"),
    ]
    flights = create_df(spark, CLEAN_FLIGHT_SCHEMA, rows)
    airports = airport_report(flights).filter(col("origin") != "ONE")
    unreconciled = find_unreconciled_airports(
        reconcile(flights, carrier_report(flights), airports)
    )
    assert_same_rows(unreconciled.select("origin"), [("GAP",), ("ONE",)])
