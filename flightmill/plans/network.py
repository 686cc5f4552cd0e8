"""Flight network analysis: airport connectivity and delay propagation between legs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, struct, when

from flightmill.functions.clock import minute_of_day
from flightmill.functions.delays import dominant_cause
from flightmill.operators import graph
from flightmill.operators.execution import materialize
from flightmill.operators.sequences import OrderedGroups
from flightmill.schemas import FLIGHT_KEY

# Legs that share these keys are treated as one aircraft's rotation, sorted by LEG_ORDER.
AIRCRAFT_DAY_KEYS = ("fl_date", "op_unique_carrier", "op_carrier_fl_num")
LEG_ORDER = ("crs_dep_time", "origin", "dest")

MIN_CONNECTION_MINUTES = 30


def compute_carrier_hops(flights: DataFrame) -> DataFrame:
    """Compute the minimum ``legs`` between airports connected by each carrier's operated routes."""
    operated = flights.filter((col("cancelled") == 0) & isnotnull("op_unique_carrier"))
    routes = operated.withColumnRenamed("op_unique_carrier", "carrier")
    return graph.shortest_path_lengths(routes, ["carrier"]).withColumnRenamed(
        "hops", "legs"
    )


def compute_airport_centrality(flights: DataFrame) -> DataFrame:
    """Compute each airport's PageRank, weighting routes by their operated flight count."""
    operated = flights.filter(col("cancelled") == 0)
    routes = operated.groupBy("origin", "dest").agg(count("*").alias("weight"))
    return graph.page_rank(routes).withColumnsRenamed(
        {"node": "airport", "out_weight": "departures"}
    )


def find_earliest_arrivals(
    valid_flights: DataFrame,
    hub: str | None = None,
    connection_minutes: int = MIN_CONNECTION_MINUTES,
) -> DataFrame:
    """Find each day's earliest scheduled arrival at every airport reachable from ``hub``.

    The hub defaults to the busiest airport. Flights are pre-aggregated to the fastest one per day,
    route and departure minute, which bounds the search size regardless of traffic.
    """
    scheduled = valid_flights.filter(
        (col("cancelled") == 0) & (col("crs_elapsed_time") > 0)
    )
    timetable = materialize(
        scheduled.dropna(subset=["fl_date", "crs_dep_time"])
        .withColumn("departure", minute_of_day(col("crs_dep_time")))
        .groupBy("fl_date", "origin", "dest", "departure")
        .agg(
            F.min(col("departure") + col("crs_elapsed_time")).alias("arrival"),
            count("*").alias("flights"),
        )
    )
    if hub is None:
        traffic = timetable.groupBy("origin").agg(F.sum("flights").alias("flights"))
        busiest = traffic.orderBy(desc("flights"), "origin").first()
        hub = busiest["origin"] if busiest else ""
    return graph.earliest_arrivals(
        timetable, ["fl_date"], hub, connection_minutes
    ).select(
        "fl_date",
        col("node").alias("airport"),
        lit(hub).alias("hub"),
        col("arrival").alias("arrival_minute"),
    )


def trace_propagated_delays(deduplicated: DataFrame) -> DataFrame:
    """Return each leg with a propagated delay, along with the root leg of its delay chain.

    A delay is propagated if the leg reports a late-aircraft delay and the previous leg arrived late
    at its origin. The root is the latest preceding leg without a propagated delay, so chains of any
    depth are resolved in one ordered pass.
    """
    legs = deduplicated.dropna(
        subset=["fl_date", "op_carrier_fl_num", "crs_dep_time"]
    ).select(
        *FLIGHT_KEY,
        "late_aircraft_delay",
        ((col("cancelled") == 0) & (col("arr_delay") > 0)).alias("arrived_late"),
        dominant_cause().alias("cause"),
    )
    is_propagated = (
        (col("late_aircraft_delay") > 0)
        & (col("previous.dest") == col("origin"))
        & col("previous.arrived_late")
    ).eqNullSafe(True)
    root_candidate = when(
        ~is_propagated, struct("leg_no", "origin", "crs_dep_time", "cause")
    )
    return (
        OrderedGroups.of(legs, AIRCRAFT_DAY_KEYS, LEG_ORDER)
        .with_position("leg_no")
        .with_last_before("previous", struct("dest", "arrived_late"))
        .with_last_before("root", root_candidate)
        .to_frame()
        .filter(is_propagated)
        .select(
            *FLIGHT_KEY,
            "late_aircraft_delay",
            (col("leg_no") - col("root.leg_no")).cast("int").alias("depth"),
            col("root.origin").alias("root_origin"),
            col("root.crs_dep_time").alias("root_crs_dep_time"),
            col("root.cause").alias("root_cause"),
        )
    )
