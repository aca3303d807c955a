"""Shared fixtures: one local Spark session and the folder of test tables.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and the small ``odd`` copy with nulls and repeated keys, when
present beside them).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from paneljet.session import recommended_conf


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[4]").appName("paneljet-tests")
    for key, value in recommended_conf(8).items():
        builder = builder.config(key, value)
    session = builder.config("spark.driver.memory", "6g").getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="paneljet-test-checkpoints-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    path = os.path.join(os.path.dirname(data_root().rstrip("/")), "odd")
    alt = os.path.join(data_root(), "odd")
    for candidate in (alt, path):
        if os.path.isdir(candidate):
            return candidate
    pytest.skip("no odd-rows table folder beside the test tables")
