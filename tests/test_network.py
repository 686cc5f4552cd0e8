"""Tests comparing the network plans with brute-force results on small synthetic graphs."""

import random
from datetime import date

import numpy as np
import pytest

from flightmill.operators.sequences import WINDOW_LIMIT_SETTING
from flightmill.plans import cleaning, network
from flightmill.schemas import CLEAN_FLIGHT_SCHEMA, RAW_FLIGHT_SCHEMA
from tests.comparing import assert_same_rows
from tests.rows import make_clean_flight, create_df, make_raw_flight

AIRPORTS = [letter * 3 for letter in "ABCDEFGHIJKL"]


def compute_exact_page_rank(routes):
    airports = sorted({airport for route in routes for airport in route})
    weights = np.zeros((len(airports), len(airports)))
    for origin, dest in routes:
        weights[airports.index(origin), airports.index(dest)] += 1
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = 0.85 * (weights / weights.sum(axis=1, keepdims=True)).T
    scores = np.linalg.solve(
        np.eye(len(airports)) - damped_transitions,
        np.full(len(airports), 0.15 / len(airports)),
    )
    return dict(zip(airports, scores))


def test_airport_centrality_matches_exact_page_rank(spark):
    rng = random.Random(1)
    routes = [tuple(rng.choices(AIRPORTS[:6], k=2)) for _ in range(40)]
    routes += [("AAA", "END"), ("SRC", "AAA"), ("ISL", "AND"), ("AND", "ISL")]
    rows = [make_clean_flight(origin=origin, dest=dest) for origin, dest in routes]
    flights = create_df(
        spark,
        CLEAN_FLIGHT_SCHEMA,
        [*rows, make_clean_flight(origin="OFF", cancelled=1)],
    )

    result = network.compute_airport_centrality(flights).collect()
    assert {row.airport: row.score for row in result} == pytest.approx(
        compute_exact_page_rank(routes), rel=1e-4
    )
    assert {row.airport: row.departures for row in result}["END"] == 0
    assert sum(row.departures for row in result) == len(routes)


def test_hop_counts_are_computed_per_carrier_on_ring_network(spark):
    ring = AIRPORTS[:6]
    rows = [
        make_clean_flight(origin=origin, dest=dest)
        for origin, dest in zip(ring, [*ring[1:], ring[0]])
    ]
    shortcut = {"origin": "AAA", "dest": "EEE"}
    rows += [
        make_clean_flight(**shortcut, cancelled=1),
        make_clean_flight(**shortcut, op_unique_carrier=None),
        make_clean_flight(**shortcut, op_unique_carrier="T2"),
        make_clean_flight(dest="AAA"),
    ]
    expected = [
        ("T1", ring[i], ring[j], (j - i) % 6)
        for i in range(6)
        for j in range(6)
        if i != j
    ]
    result = network.compute_carrier_hops(create_df(spark, CLEAN_FLIGHT_SCHEMA, rows))
    assert_same_rows(result, [*expected, ("T2", "AAA", "EEE", 1)])


def test_earliest_arrivals_match_connection_scan(spark):
    rng = random.Random(2)
    days = [date(2024, 3, 5), date(2024, 3, 6)]
    legs = [
        (10 * rng.randrange(144), rng.choice(days), *rng.sample(AIRPORTS, 2), duration)
        for duration in rng.choices([20, 60, 400], k=200)
    ]
    earliest_arrivals = {}
    for departure, day, origin, dest, duration in sorted(legs):
        if (
            origin == "AAA"
            or earliest_arrivals.get((day, origin), np.inf) + 30 <= departure
        ):
            earliest_arrivals[day, dest] = min(
                earliest_arrivals.get((day, dest), np.inf), departure + duration
            )

    rows = [
        make_raw_flight(
            fl_date=day,
            origin=origin,
            dest=dest,
            crs_dep_time=departure // 60 * 100 + departure % 60,
            crs_elapsed_time=duration,
        )
        for departure, day, origin, dest, duration in legs
    ]
    expected = [
        (day, dest, "AAA", arrival)
        for (day, dest), arrival in earliest_arrivals.items()
        if dest != "AAA"
    ]
    assert_same_rows(
        network.find_earliest_arrivals(
            create_df(spark, RAW_FLIGHT_SCHEMA, rows), "AAA"
        ),
        expected,
    )


@pytest.mark.parametrize("window_limit", [5, 10_000])
def test_long_delay_chain_is_traced_to_root_cause(spark, configure, window_limit):
    configure(WINDOW_LIMIT_SETTING, window_limit)

    def make_delayed_leg(index, **overrides):
        origin = AIRPORTS[index % 12]
        dest = AIRPORTS[(index + 1) % 12]
        default_delays = {"arr_delay": 20.0, "late_aircraft_delay": 20.0}
        return make_raw_flight(
            origin=origin,
            dest=dest,
            crs_dep_time=index,
            **{**default_delays, **overrides},
        )

    rows = [make_delayed_leg(index) for index in range(100)]
    rows[0] = make_delayed_leg(0, late_aircraft_delay=0.0, weather_delay=20.0)
    rows[60] = make_delayed_leg(60, cancelled=1, cancellation_code="A")
    result = network.trace_propagated_delays(
        cleaning.deduplicate_valid_flights(create_df(spark, RAW_FLIGHT_SCHEMA, rows))
    )
    assert_same_rows(
        result.select("crs_dep_time", "depth", "root_crs_dep_time", "root_cause"),
        [(index, index, 0, "DELAY_WEATHER") for index in range(1, 61)]
        + [(index, index - 61, 61, "DELAY_LATE_AIRCRAFT") for index in range(62, 100)],
    )
