"""Shared fixtures for the Spark session and the test data directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.datasets import EDGE_CASE_TABLES, SMALL_SHOP
from tests.support import write_tables
from tillbook.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # The tests run many tiny queries, which are faster with only the C1 JIT compiler enabled.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a time zone with daylight saving to expose any time zone dependence.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample() -> str:
    """Return the path to a realistic two-year dataset with 60,000 order lines."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def small_shop(tmp_path_factory) -> str:
    """Return the path to a dataset small enough to verify reports by hand."""
    return write_tables(tmp_path_factory.mktemp("small-shop"), **SMALL_SHOP)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    """Return the path to an edge-case dataset with ties, hot keys, nulls and malformed strings."""
    return write_tables(tmp_path_factory.mktemp("awkward"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    """Return the path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))
