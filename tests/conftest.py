"""Shared Spark session and test data fixtures."""

import os

import pytest

from neurotab.session import build_session
from tests.brute_force import SnapshotTables
from tests.made_up_tables import odd_rows, write_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01",
        help="the folder under TEST_DATA_DIR on which analyses are checked",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("neurotab tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def pytest_generate_tests(metafunc):
    if metafunc.definition.get_closest_marker("also_on_odd_rows"):
        metafunc.parametrize(
            "data_dir", ["given", "odd"], indirect=True, scope="module"
        )


@pytest.fixture(scope="module")
def data_dir(request, small_data_dir, tmp_path_factory):
    if getattr(request, "param", None) == "odd":
        return write_tables(small_data_dir, tmp_path_factory.mktemp("odd"), odd_rows)
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--tables")
    )


@pytest.fixture(scope="session")
def small_data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def tables(data_dir):
    return SnapshotTables(data_dir)


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE partition coalescing so small shuffles span multiple partitions, as large ones would."""
    conf_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.unset(conf_key)
