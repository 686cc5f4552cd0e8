"""The carrier report: flights, arrival delays, cancellations and active months.

It is computed in two steps. The tally holds only fixed-width counters, so it is a hash aggregate
that shrinks the flights before the shuffle, and it serves unchanged as the state of a stream. The
report, with its list of months and its rounding, is then made from the tally alone.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    col,
    collect_list,
    count,
    count_if,
    desc,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    try_divide,
)

from flightmill.functions.arithmetic import round_half_up, total
from flightmill.functions.delays import DELAY_CAUSES, total_cause_delay, dominant_cause
from flightmill.operators.ranking import top_n_per_group

CARRIER_AIRPORT_KEYS = ("carrier", "origin")
CARRIER_ROUTE_KEYS = ("carrier", "origin", "dest")
TOP_AIRPORTS = 25


def carrier_report(
    flights: DataFrame, keys: Sequence[str] = CARRIER_AIRPORT_KEYS
) -> DataFrame:
    """The report of clean flights, one row per value of ``keys``."""
    return report_from_tally(tally(flights, keys), keys)


def tally(flights: DataFrame, keys: Sequence[str] = CARRIER_AIRPORT_KEYS) -> DataFrame:
    """Unrounded counters per value of ``keys`` and month."""
    return (
        flights.withColumnRenamed("op_unique_carrier", "carrier")
        .groupBy(*keys, "month")
        .agg(
            count("*").alias("flights"),
            F.min("arr_delay").alias("min_arr_delay"),
            F.max("arr_delay").alias("max_arr_delay"),
            F.sum("arr_delay").alias("arr_delay_sum"),
            count("arr_delay").alias("arr_delay_count"),
            F.sum("cancelled").alias("cancelled_sum"),
            count("cancelled").alias("cancelled_count"),
        )
    )


def report_from_tally(
    monthly: DataFrame, keys: Sequence[str] = CARRIER_AIRPORT_KEYS
) -> DataFrame:
    """Add up the months of a :func:`tally`."""
    months = sort_array(collect_list("month")).cast("array<string>")
    return monthly.groupBy(*keys).agg(
        F.sum("flights").alias("flights"),
        F.min("min_arr_delay").alias("min_arr_delay"),
        F.max("max_arr_delay").alias("max_arr_delay"),
        round_half_up(F.sum("arr_delay_sum") / F.sum("arr_delay_count"), 2).alias(
            "avg_arr_delay"
        ),
        round_half_up(F.sum("cancelled_sum") / F.sum("cancelled_count"), 4).alias(
            "cancellation_rate"
        ),
        array_join(months, "|").alias("active_months"),
    )


def report_sort_order(keys: Sequence[str] = CARRIER_AIRPORT_KEYS) -> list[Column]:
    """The order of the written report: by carrier, busiest first, ties by the other keys."""
    return [
        asc("carrier"),
        desc("flights"),
        *(asc(key) for key in keys if key != "carrier"),
    ]


def roll_up_by_carrier(report: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """The report rolled up to carriers, busiest first; ``within`` tells several reports apart.

    Means are those that the report shows, weighted by all flights, so an airport without arrivals
    counts as no delay. For the true mean, make the report with ``keys=["carrier"]``.
    """
    weighted = [
        try_divide(total(col(name) * col("flights")), total("flights")).alias(name)
        for name in ("avg_arr_delay", "cancellation_rate")
    ]
    keys = [*within, "carrier"]
    carriers = report.groupBy(*keys).agg(
        total("flights").alias("flights"), count("*").alias("airports"), *weighted
    )
    # The ranking sees one row per carrier, however many flights there are.
    busiest_first = Window.partitionBy(*within).orderBy(desc("flights"), "carrier")
    position = row_number().over(busiest_first).alias("position")
    return carriers.select(*keys, position, *carriers.drop(*keys).columns)


def top_airports(
    report: DataFrame, within: Sequence[str] = (), limit: int = TOP_AIRPORTS
) -> DataFrame:
    """Each carrier's busiest airports in the report; ``within`` tells several reports apart."""
    order = [desc("flights"), "origin", "avg_arr_delay"]
    top = top_n_per_group(report, [*within, "carrier"], order, limit)
    return top.select(
        *within, "carrier", "position", "origin", "flights", "avg_arr_delay"
    )


def sum_delay_minutes_by_cause(unique: DataFrame) -> DataFrame:
    """The delay minutes of each carrier, month and cause, from unique flights before labelling.

    The reports give a flight only its largest cause. ``flights`` counts all that a cause touched
    and ``flights_led`` those that the reports credit it with.
    """
    causes = [
        struct(
            lit(label).alias("cause"),
            count_if(col(name) > 0).alias("flights"),
            count_if(col("largest") == label).alias("flights_led"),
            F.sum(name).alias("minutes"),
            (F.sum(name) / F.sum(total_cause_delay())).alias("minute_share"),
        )
        for name, label in DELAY_CAUSES.items()
    ]
    return (
        unique.filter(total_cause_delay() > 0)
        .withColumn("largest", dominant_cause())
        .groupBy(col("op_unique_carrier").alias("carrier"), "month")
        .agg(array(*causes).alias("causes"))
        .select("carrier", "month", inline("causes"))
    )
