"""Shared fixtures for the Spark session and input data directories."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from candlewick.sources.store import TableStore
from tests import markets


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "6g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.crossJoin.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not depend on the session time zone, so test with an unusual UTC offset.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return markets.write_inputs(
        tmp_path_factory.mktemp("awkward"), **markets.make_edge_case_inputs()
    )


@pytest.fixture(scope="session", params=["sample", "awkward"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    """Return an empty store partitioned by month, as in a large deployment."""
    return TableStore(spark, str(tmp_path / "store"), period="month")
