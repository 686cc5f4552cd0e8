"""The airport report: flight counts and mean delays in three departure delay bands, and top causes.

Bands and causes are computed from a single scan. Flights are pre-aggregated by band and cause code
pair, which leaves a few dozen rows per airport and month regardless of traffic. Everything else is
derived from these partial aggregates, which are also the state of the streaming report.

Views over a finished report also accept several reports in one DataFrame, identified by the
``report_keys`` columns.
"""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc,
    col,
    collect_set,
    count,
    dense_rank,
    desc,
    desc_nulls_last,
    isnotnull,
    posexplode,
    row_number,
    sort_array,
    struct,
    substring_index,
    when,
    zeroifnull,
)

from flightmill.functions.arithmetic import round_half_up, total
from flightmill.functions.delays import DELAY_BANDS, clean_cause, delay_band
from flightmill.operators.ranking import top_n_per_group

AIRPORT_MONTH_KEYS = ("origin", "month")
CAUSE_CODE_COLUMNS = ("cancellation_code", "delay_code")
BAND_METRICS = ("flights", "avg_dep_delay", "avg_arr_delay")
TOP_CAUSES = 3

# Shown in the report for a group with no causes.
NO_CAUSES_PLACEHOLDER = "N/D"


def airport_report(
    flights: DataFrame, keys: Sequence[str] = AIRPORT_MONTH_KEYS, top: int = TOP_CAUSES
) -> DataFrame:
    """Build the report from clean flights, with one row per value of ``keys``."""
    return report_from_tally(compute_partial_aggregates(flights, keys), keys, top)


def compute_partial_aggregates(
    flights: DataFrame, keys: Sequence[str] = AIRPORT_MONTH_KEYS
) -> DataFrame:
    """Compute counts and unrounded sums by ``keys``, delay band and cause code pair."""
    return flights.groupBy(
        *keys, delay_band(col("dep_delay")).alias("band"), *CAUSE_CODE_COLUMNS
    ).agg(
        count("*").alias("flights"),
        F.sum("dep_delay").alias("dep_delay_sum"),
        F.sum("arr_delay").alias("arr_delay_sum"),
        count("arr_delay").alias("arr_delay_count"),
    )


def report_from_tally(
    tallied: DataFrame, keys: Sequence[str] = AIRPORT_MONTH_KEYS, top: int = TOP_CAUSES
) -> DataFrame:
    """Build the report from :func:`compute_partial_aggregates`, with one more shuffle and no join."""
    cause = col("cause")
    frequency = when(
        cause.isNotNull(), F.sum("flights").over(Window.partitionBy(*keys, cause))
    )
    rank = dense_rank().over(Window.partitionBy(*keys).orderBy(*_cause_sort_order()))
    top_cause_entry = when(
        cause.isNotNull() & (col("rank") <= top), struct("rank", cause)
    )
    top_causes = array_join(sort_array(collect_set(top_cause_entry))["cause"], "|")
    return (
        _explode_cause_codes(tallied.repartition(*keys))
        .withColumn("frequency", frequency)
        .withColumn("rank", rank)
        .groupBy(*keys)
        .agg(
            *(metric for band in DELAY_BANDS for metric in _band_metric_columns(band)),
            when(top_causes != "", top_causes)
            .otherwise(NO_CAUSES_PLACEHOLDER)
            .alias("top_causes"),
        )
    )


def count_causes(
    flights: DataFrame, keys: Sequence[str] = AIRPORT_MONTH_KEYS
) -> DataFrame:
    """Count occurrences of each cause by ``keys``; a flight can contribute two causes."""
    flights_with_codes = flights.filter(
        isnotnull(CAUSE_CODE_COLUMNS[0]) | isnotnull(CAUSE_CODE_COLUMNS[1])
    )
    causes = _explode_cause_codes(flights_with_codes).filter(isnotnull("cause"))
    return causes.groupBy(*keys, "cause").agg(count("*").alias("frequency"))


def rank_causes(
    cause_counts: DataFrame,
    keys: Sequence[str] = AIRPORT_MONTH_KEYS,
    top: int = TOP_CAUSES,
) -> DataFrame:
    """Rank :func:`count_causes` output by frequency, keeping at most ``top`` per group despite ties."""
    ranked_df = top_n_per_group(
        cause_counts, keys, _cause_sort_order(), top, "cause_rank"
    )
    return ranked_df.select(*keys, "cause_rank", "cause", "frequency")


def count_leading_causes(cause_counts: DataFrame) -> DataFrame:
    """Count the airport-months in which each cause from :func:`count_causes` ranks first."""
    return (
        rank_causes(cause_counts, top=1)
        .groupBy("cause")
        .agg(count("*").alias("airport_months"))
    )


def rank_leading_causes(
    report: DataFrame, report_keys: Sequence[str] = ()
) -> DataFrame:
    """Rank causes by the number of report rows that list them first."""
    rows_with_causes = report.filter(col("top_causes") != NO_CAUSES_PLACEHOLDER)
    leading_cause = substring_index("top_causes", "|", 1).alias("cause")
    cause_counts = rows_with_causes.groupBy(*report_keys, leading_cause).agg(
        count("*").alias("airport_months")
    )
    window = Window.partitionBy(*report_keys).orderBy(desc("airport_months"), "cause")
    return cause_counts.withColumn("position", row_number().over(window))


def rank_airports_by_flights(
    report: DataFrame, report_keys: Sequence[str] = ()
) -> DataFrame:
    """Rank airports by total flights across all delay bands, which excludes cancellations."""
    total_flights = reduce(add, (total(f"{band}_flights") for band in DELAY_BANDS))
    airports = report.groupBy(*report_keys, "origin").agg(
        total_flights.alias("flights"), count("*").alias("months")
    )
    # The window has only one row per airport, regardless of flight volume.
    position = row_number().over(
        Window.partitionBy(*report_keys).orderBy(desc("flights"), "origin")
    )
    return airports.select(
        *report_keys, "origin", position.alias("position"), "flights", "months"
    )


def band_series(report: DataFrame, report_keys: Sequence[str] = ()) -> DataFrame:
    """Unpivot the report to long format, with one row per airport, month and band."""
    band_structs = [
        struct(*(col(f"{band}_{name}").alias(name) for name in BAND_METRICS)).alias(
            band
        )
        for band in DELAY_BANDS
    ]
    long_df = report.unpivot(
        [*report_keys, *AIRPORT_MONTH_KEYS], band_structs, "band", "measures"
    )
    return long_df.select(*report_keys, *AIRPORT_MONTH_KEYS, "band", "measures.*")


def _explode_cause_codes(df: DataFrame) -> DataFrame:
    """Explode each row into two (``code_no`` 0 and 1), each with that code's ``cause`` or null."""
    causes = array(*(clean_cause(col(name)) for name in CAUSE_CODE_COLUMNS))
    return df.select("*", posexplode(causes).alias("code_no", "cause"))


def _cause_sort_order() -> list[Column]:
    return [desc_nulls_last("frequency"), asc("cause")]


def _band_metric_columns(band: str) -> list[Column]:
    band_filter = (col("code_no") == 0) & (col("band") == band)
    flight_count, dep_delay_sum, arr_delay_sum, arr_delay_count = (
        F.sum(when(band_filter, col(column)))
        for column in ("flights", "dep_delay_sum", "arr_delay_sum", "arr_delay_count")
    )
    means = (
        round_half_up(dep_delay_sum / flight_count, 2),
        round_half_up(arr_delay_sum / arr_delay_count, 2),
    )
    metrics = (zeroifnull(flight_count), *means)
    return [
        metric.alias(f"{band}_{name}") for name, metric in zip(BAND_METRICS, metrics)
    ]
