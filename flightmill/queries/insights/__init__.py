"""Analytical queries: flight network analysis, approximate statistics and ML models."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from flightmill.jobs.preparation import SAMPLE_SEED
from flightmill.operators import sampling
from flightmill.plans import cleaning, estimates, models, network
from flightmill.queries.tables import load

ESTIMATE_SAMPLE_PERCENT = 20


def knock_on_delay_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each late-aircraft delay back to its originating flight and root cause."""
    return network.trace_propagated_delays(
        cleaning.deduplicate_valid_flights(load(spark, data_dir, "flights_raw"))
    )


def carrier_network_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum hop count between any two airports in each carrier's network."""
    return network.compute_carrier_hops(load(spark, data_dir, "flights_clean"))


def airport_centrality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each airport's centrality in the network of operated flights."""
    return network.compute_airport_centrality(load(spark, data_dir, "flights_clean"))


def earliest_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest possible arrival at each airport from the busiest airport, per day."""
    return network.find_earliest_arrivals(
        cleaning.get_valid_flights(load(spark, data_dir, "flights_raw"))
    )


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of arrival delay per airport and month."""
    return estimates.estimate_delay_percentiles(load(spark, data_dir, "flights_clean"))


def approx_distinct_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each carrier's distinct flight and route counts before cleaning."""
    return estimates.estimate_distinct_flights(load(spark, data_dir, "flights_raw"))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that account for at least 0.2% of all flights."""
    return estimates.find_busiest_routes(load(spark, data_dir, "flights_clean"))


def sampled_carrier_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate carrier flights, mean delay and cancellation rate from the published 20% sample."""
    # Scan order gives the same row numbers as the CSV that the samples are drawn from.
    flights = load(spark, data_dir, "flights_clean")
    flights_with_draw = sampling.with_random_draw(
        flights, SAMPLE_SEED, split=spark_partition_id()
    )
    sampled = sampling.sample(flights_with_draw, ESTIMATE_SAMPLE_PERCENT)
    return estimates.estimate_carrier_metrics(sampled, ESTIMATE_SAMPLE_PERCENT)


def predict_late_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict late-departure probability for flights from October on, training on earlier ones."""
    flights = models.get_operated_flights(load(spark, data_dir, "flights_raw"))
    _, predictions = models.LateDepartureModel().backtest(flights)
    return predictions


def predict_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict arrival delay as of gate departure for each flight from October on."""
    flights = models.get_operated_flights(load(spark, data_dir, "flights_raw"))
    _, predictions = models.ArrivalDelayModel().backtest(flights)
    return predictions


def cluster_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group airports into four clusters by their delay and cancellation rates."""
    return models.cluster_airports(
        models.build_airport_profiles(load(spark, data_dir, "flights_clean"))
    )
