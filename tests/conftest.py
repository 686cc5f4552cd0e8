"""Shared fixtures for the Spark session and test tables."""

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame, SparkSession

from flightmill.session import build_session
from tests.awkward_rows import write_edge_case_tables
from tests.comparing import get_physical_plan


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "flightmill tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Use only the C1 JIT compiler; the tests are too short to benefit from C2.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def stored_plans(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> dict[str, list[str]]:
    """Capture the physical plan of each DataFrame just before its ``write`` or ``checkpoint``."""
    df_class = type(spark.range(0))
    plans = {"write": [], "checkpoint": []}

    def with_plan_capture(action: str, original: Callable) -> Callable:
        def wrapper(df: DataFrame):
            plans[action].append(get_physical_plan(df))
            return original(df)

        return wrapper

    monkeypatch.setattr(
        df_class, "write", property(with_plan_capture("write", df_class.write.fget))
    )
    monkeypatch.setattr(
        df_class, "checkpoint", with_plan_capture("checkpoint", df_class.checkpoint)
    )
    return plans


@pytest.fixture(scope="session")
def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(small_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory containing the small tables with edge-case rows added."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(small_dir, data_dir)
    return str(data_dir)
