"""Fixtures shared by all tests."""

import os

import pytest

from hydroprofile.runtime import setting
from hydroprofile.session import build_session
from tests import builders


@pytest.fixture(scope="session")
def spark():
    return build_session(8, {"spark.driver.memory": "4g"})


@pytest.fixture(scope="session")
def data_root():
    """Root directory of the sample data for all scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def larger_dir(data_root):
    """Dataset with enough clean readings to exceed the preview and sample size limits."""
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Small edge-case dataset with nulls, malformed values, infinities, duplicates and ties."""
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), builders.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Dataset in which all reading tables are empty."""
    tables = builders.generate_edge_case_tables() | dict.fromkeys(
        builders.READING_TABLES, []
    )
    return builders.write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(scope="session")
def constant_dir(tmp_path_factory):
    """Archive of identical readings whose values have no exact floating-point representation."""
    reading = ("2020-01-01", "10.1", "-20.3", "150.7", "0.1", "1", "1")
    archive = [(obs_id, "900", *reading) for obs_id in range(30)]
    tables = builders.generate_edge_case_tables() | {"float_readings": archive}
    return builders.write_tables(tmp_path_factory.mktemp("constant"), tables)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so small shuffles keep multiple partitions, as large ones would."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        yield
