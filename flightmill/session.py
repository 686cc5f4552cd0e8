"""Spark session setup for the CLI and helpers for job-scoped configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# The default parallelism that a cluster reports before any executor has registered.
CORES_WITHOUT_EXECUTORS = 2

# Static settings that Spark reads only at application startup.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Artifact isolation and call-site tracking slow down planning; a single-session CLI needs neither.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

DEFAULT_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, leaving master, memory and shuffle partitions to the cluster."""
    builder = SparkSession.builder.appName(app_name)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    set_if_unset(spark, DEFAULT_SETTINGS)
    return spark


@contextmanager
def suggested(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set."""
    applied_keys = set_if_unset(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


@contextmanager
def enforced(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the session config with ``settings``, restoring it on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_fixed_core_count(spark: SparkSession) -> int | None:
    """Return the allocated or requested core count, or None if it is dynamic or not yet known."""
    current_cores = spark.sparkContext.defaultParallelism
    conf = spark.sparkContext.getConf()
    if is_local(spark):
        return current_cores
    if conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true":
        return None
    num_executors = int(conf.get("spark.executor.instances", "0"))
    requested_cores = num_executors * int(conf.get("spark.executor.cores", "1"))
    cores = max(current_cores, requested_cores, int(conf.get("spark.cores.max", "0")))
    return cores if cores > CORES_WITHOUT_EXECUTORS else None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))


def set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    """Apply any ``settings`` that are not already set and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
