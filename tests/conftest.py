"""Shared fixtures: one local Spark session and the test data folders.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def _data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_root()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root) -> str:
    """Small copy of the tables with NULLs, repeated rows and repeated keys."""
    path = os.path.join(data_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd-rows folder next to the scale folders")
    return path


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="tripmart-test-")


@pytest.fixture(scope="session")
def spark(scratch) -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tripmart-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def fresh_dir(scratch) -> str:
    """A new empty folder under the session scratch folder."""
    return tempfile.mkdtemp(dir=scratch)
