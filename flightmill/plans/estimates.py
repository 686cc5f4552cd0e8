"""Low-cost approximate aggregations with known error, using mergeable sketches and samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    lit,
    percentile_approx,
    try_divide,
)

from flightmill.functions.arithmetic import total
from flightmill.functions.coding import null_safe_hash
from flightmill.operators.execution import materialize
from flightmill.plans.cleaning import normalize_key
from flightmill.schemas import FLIGHT_KEY

PERCENTILES = (50, 90, 99)

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# 2**15 HyperLogLog registers give distinct counts a standard error of 0.6%.
SKETCH_BITS = 15

MIN_ROUTE_SHARE = 0.002


def estimate_delay_percentiles(
    flights: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate the median and tail percentiles of arrival delay per airport and month."""
    estimates = percentile_approx("arr_delay", [p / 100 for p in PERCENTILES], accuracy)
    return (
        flights.filter(isnotnull("arr_delay"))
        .groupBy("origin", "month")
        .agg(
            count("*").alias("delays"),
            *(estimates[index].alias(f"p{p}") for index, p in enumerate(PERCENTILES)),
        )
    )


def estimate_distinct_flights(raw: DataFrame) -> DataFrame:
    """Count raw rows and estimate distinct flights and routes per carrier."""

    def estimate_distinct(*columns: str) -> Column:
        sketch = hll_sketch_agg(null_safe_hash(map(col, columns)), SKETCH_BITS)
        return hll_sketch_estimate(sketch)

    return (
        normalize_key(raw)
        .groupBy(col("op_unique_carrier").alias("carrier"))
        .agg(
            count("*").alias("raw_rows"),
            estimate_distinct(*FLIGHT_KEY).alias("flights"),
            estimate_distinct("origin", "dest").alias("routes"),
        )
    )


def find_busiest_routes(
    flights: DataFrame, min_share: float = MIN_ROUTE_SHARE
) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of all flights.

    Route cardinality is low regardless of the number of flights, so counting with map-side
    aggregation costs no more than a frequent-items sketch, and is exact.
    """
    route_counts = materialize(
        flights.groupBy("origin", "dest").agg(count("*").alias("flights"))
    )
    total_flights = lit(route_counts.agg(total("flights")).first()[0]).cast("bigint")
    busiest_routes = route_counts.filter(
        try_divide("flights", total_flights) >= min_share
    )
    return busiest_routes.withColumn("total_flights", total_flights)


def estimate_carrier_metrics(sample: DataFrame, sample_percent: int) -> DataFrame:
    """Estimate flights, mean arrival delay and cancellation rate per carrier from a uniform sample."""
    return sample.groupBy(col("op_unique_carrier").alias("carrier")).agg(
        F.round(count("*") * 100 / sample_percent).cast("bigint").alias("flights"),
        avg("arr_delay").alias("avg_arr_delay"),
        avg("cancelled").alias("cancellation_rate"),
    )
