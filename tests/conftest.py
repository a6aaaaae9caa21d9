"""Shared fixtures for the Spark session and the input datasets."""

import os

import pytest

from lumigrid.session import get_spark_session
from tests.toy_data import ToyData, make_skewed_data, make_odd_data

pytest.register_assert_rewrite("tests.comparing")


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # Far from UTC, so that tests fail if a date depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_spark_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return make_odd_data().write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def crowded_dir(tmp_path_factory):
    return make_skewed_data().write(tmp_path_factory.mktemp("crowded"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return ToyData().write(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def data_dir(request):
    """Resolve one of the ``*_dir`` fixtures above by name, for indirect parametrisation."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so shuffles keep multiple partitions, as they would at scale."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.unset(key)
