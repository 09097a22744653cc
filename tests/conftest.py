"""Shared pytest fixtures for the Spark session and test data directories."""

from __future__ import annotations

import multiprocessing
import os
from functools import partial

import pytest

from gridlark.session import build_session
from gridlark.sources.records import from_records
from tests import awkward_data


def session_settings(tmp_path_factory):
    """Return the local Spark config, using a time zone with a DST transition within the data's four weeks."""
    return {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.log.level": "ERROR",
        "spark.sql.maxMetadataStringLength": "10000",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local SparkSession with the JVM tuned for many short queries."""
    jit_config = {
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
    }
    session = build_session("local[*]", session_settings(tmp_path_factory) | jit_config)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a schema string."""
    return partial(from_records, spark)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE coalescing so that small shuffles keep eight partitions and exercise partition boundaries."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def output(tmp_path):
    """Return a temporary output path for the test."""
    return str(tmp_path / "output")


def get_provided_data_dir(name):
    """Return the path of the named data directory under ``TEST_DATA_DIR``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir():
    """Return the smallest provided data directory."""
    return get_provided_data_dir("sf0.001")


@pytest.fixture(scope="session")
def learnable_dir():
    """Return the smallest data directory with enough rows to test the accuracy of every model."""
    return get_provided_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Create a data directory of edge cases: nulls, infinities, ties, duplicates and hot keys."""
    return awkward_data.write(tmp_path_factory.mktemp("awkward"), awkward_data.tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Create a data directory in which every table is empty."""
    return awkward_data.write(
        tmp_path_factory.mktemp("empty"),
        [(dataset, []) for dataset, _ in awkward_data.tables()],
    )
