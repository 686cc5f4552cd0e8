"""Predefined queries: each takes a session and a Parquet table directory and returns a DataFrame.

A query that wraps a job runs the whole job and writes its outputs to a temporary directory that
exists for the lifetime of the application. To keep the outputs, run the job directly.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flightmill.queries import (
    benchmarks,
    datasets,
    history,
    insights,
    logs,
    maintenance,
    outputs,
    preparation,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    preparation,
    reports,
    datasets,
    outputs,
    logs,
    history,
    benchmarks,
    maintenance,
    streams,
    insights,
)


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.getmodule(function) is module and not name.startswith("_")
    }
