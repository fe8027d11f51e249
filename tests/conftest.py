"""Shared fixtures for the Spark session and test data directories."""

import os

import pytest

from swipewatch.session import build_session
from tests.awkward_data import write_edge_case_data, write_empty_data
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession in a time zone with daylight saving time. Results must not depend on the zone."""
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "8",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force small inputs through the code paths used for large datasets."""
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


def dataset_path(size):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return f"{os.environ['TEST_DATA_DIR']}/{size}"


@pytest.fixture(scope="session")
def tiny_dir():
    return dataset_path("sf0.001")


@pytest.fixture(scope="session")
def sample_dir():
    return dataset_path("sf0.01")


@pytest.fixture(scope="session")
def larger_dir():
    return dataset_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("awkward")
    write_edge_case_data(path)
    return str(path)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("empty")
    write_empty_data(path)
    return str(path)


@pytest.fixture
def data_dir(spark, tmp_path):
    """Return a fresh directory path for the test to write its input data to."""
    return str(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")
