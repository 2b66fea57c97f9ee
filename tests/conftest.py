"""Shared fixtures: a session-scoped SparkSession and the test data directories."""

import os
from pathlib import Path

import pytest

from tests import awkward
from tests.support import add_file
from vitalstream.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Use a time zone with a large, fractional-hour UTC offset to expose code that depends on the session time zone.
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_values = {}

    def set_config(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_config
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def without_broadcasts(configure):
    """Disable automatic broadcast joins so small tables use the same join strategies as large ones."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


def _get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def tiny_tables() -> str:
    return _get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_tables() -> str:
    return _get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(tmp_path_factory) -> str:
    tables_dir = tmp_path_factory.mktemp("awkward")
    for name, rows in awkward.TABLES.items():
        add_file(tables_dir, name, rows)
    return str(tables_dir)


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    """Return a data directory in which all tables except the rule tables are empty."""
    tables_dir = tmp_path_factory.mktemp("empty")
    for name, rows in awkward.TABLES.items():
        add_file(tables_dir, name, rows if name.endswith("_rules") else [])
    return str(tables_dir)


@pytest.fixture
def data_dir(tmp_path) -> str:
    return str(tmp_path / "data")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")
