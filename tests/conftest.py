"""Shared fixtures for Spark sessions and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from studylake.session import local_session
from tests.awkward_tables import generate_edge_case_rows
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # This zone enters DST on 2024-03-10, within the test data's range. Results must be unaffected.
    session = local_session(
        "tests", 4, settings={"spark.sql.session.timeZone": "America/New_York"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def unaided(spark) -> SparkSession:
    """Return a session with automatic broadcast joins and AQE (including skew handling) disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    return session


@pytest.fixture(scope="session")
def generated_tables() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_tables() -> str:
    """Return a data directory with enough rows to evaluate trained models and sketches."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["generated_tables", "awkward_tables", "empty_tables"])
def tables(request) -> str:
    """Parametrize a test over the generated, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(params=["generated_tables", "awkward_tables"])
def filled_tables(request) -> str:
    """Parametrize a test over the non-empty data directories."""
    return request.getfixturevalue(request.param)
