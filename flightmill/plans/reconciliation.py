"""Reconciliation checks between reports."""

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from flightmill.functions import naming
from flightmill.functions.delays import DELAY_BANDS
from flightmill.operators.diff import diff_tables
from flightmill.operators.execution import materialize
from flightmill.operators.joins import null_safe_join, lookup_join
from flightmill.plans.carrier_report import CARRIER_AIRPORT_KEYS, carrier_report

BAND_COUNT_COLUMNS = tuple(f"{band}_flights" for band in DELAY_BANDS)


def reconcile(
    clean_flights: DataFrame, carriers: DataFrame, airports: DataFrame
) -> DataFrame:
    """Join per-airport aggregates of the carrier report, airport report and cleaned flights."""
    aggregates = [
        carriers.groupBy("origin").agg(
            count("*").alias("carriers"),
            F.sum("flights").alias("flights"),
            F.max("max_arr_delay").alias("max_arr_delay"),
        ),
        airports.groupBy("origin").agg(
            count("*").alias("months"),
            *(F.sum(name).alias(name) for name in BAND_COUNT_COLUMNS),
        ),
        clean_flights.groupBy("origin").agg(
            count_if(col("cancelled") == 1).alias("cancelled_flights")
        ),
    ]
    return reduce(
        lambda left, right: null_safe_join(left, right, ["origin"], "full"), aggregates
    )


def find_unreconciled_airports(reconciliation: DataFrame) -> DataFrame:
    """Filter :func:`reconcile` output to airports whose flight counts do not match.

    The delay band counts plus the cancelled flights should add up to the total flight count.
    """
    expected_total = reduce(add, map(col, (*BAND_COUNT_COLUMNS, "cancelled_flights")))
    return reconciliation.filter(~(col("flights") == expected_total).eqNullSafe(True))


def diff_replica_reports(flights: DataFrame, datasets: DataFrame) -> DataFrame:
    """Diff each replica's carrier report against the full dataset's, with flight counts scaled up.

    ``flights`` holds the flights of all datasets, identified by ``dataset``. ``datasets`` lists
    every ``dataset``, so that empty replicas are compared too.
    """
    keys = ["dataset", *CARRIER_AIRPORT_KEYS]
    factor = naming.replica_factor(col("dataset"))
    reports = materialize(carrier_report(flights, keys))
    actual = reports.filter(factor.isNotNull())
    replica_datasets = datasets.filter(factor.isNotNull())
    replica_lookup = replica_datasets.select(
        "dataset", lit(naming.FULL_DATASET).alias("source")
    ).distinct()
    source_reports = reports.withColumnRenamed("dataset", "source")
    expected = lookup_join(source_reports, replica_lookup, ["source"], "inner").drop(
        "source"
    )
    return diff_tables(
        expected.withColumn("flights", col("flights") * factor), actual, keys
    )
