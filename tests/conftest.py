from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from salesmill.session import build_session
from salesmill.workspace import Workspace
from tests.builders import generate_edge_case_tables, write_data_folder
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Use a zone with daylight saving time to expose timezone-dependent arithmetic.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Disable the JVM's optimising compiler; jobs on tiny tables finish too quickly to benefit.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def many_partitions(spark: SparkSession) -> Iterator[None]:
    """Simulate large tables by disabling automatic broadcast joins and shuffle partition coalescing."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def workspace(spark: SparkSession, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "work space"))


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory) -> str:
    """Create a small data folder with nulls, duplicates, skewed keys and malformed values."""
    return write_data_folder(
        tmp_path_factory.mktemp("odd_shop"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("empty_shop"))
