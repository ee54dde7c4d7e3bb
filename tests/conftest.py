"""Shared Spark session and dataset folders for the tests.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from ``TEST_DATA_DIR``.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="dimhistory-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("dimhistory-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return lambda sf: os.path.join(root, sf)


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="dimhistory-case-")
