import os

import pytest

from tests import helpers  # sets TZ=UTC before Spark starts


@pytest.fixture(scope="session")
def spark():
    from shelfprice.session import build_session

    s = build_session(master="local[*]", shuffle_partitions=8, app="shelfprice-tests")
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def tiny_dir():
    return helpers.data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return helpers.data_dir("sf0.01")


@pytest.fixture()
def scratch(tmp_path):
    return str(tmp_path)


def pytest_configure(config):
    assert "TEST_DATA_DIR" in os.environ, "set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1"
