"""Shared fixtures: one local Spark session and the location of the data folders."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="edgepoint-test-checkpoints-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("edgepoint-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", checkpoints)
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder holding sf0.001, sf0.01 and sf0.1."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="edgepoint-test-")


def edges_df(spark, pairs):
    """Edges (src, dst) from a list of pairs, repeats kept."""
    return spark.createDataFrame([(int(a), int(b)) for a, b in pairs], "src bigint, dst bigint")


def lines_df(spark, values):
    """Text lines (line_id, value) numbered from 1."""
    return spark.createDataFrame([(i + 1, v) for i, v in enumerate(values)], "line_id bigint, value string")
