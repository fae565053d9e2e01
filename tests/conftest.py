"""Shared fixtures: one local Spark session and the test-data folders."""

from __future__ import annotations

import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    s = (
        SparkSession.builder.master("local[4]")
        .appName("logloom-tests")
        .config("spark.ui.enabled", "false")
        # Results must not depend on partitioning; LOGLOOM_TEST_PARTITIONS and
        # LOGLOOM_TEST_AQE vary it.
        .config("spark.sql.shuffle.partitions", os.environ.get("LOGLOOM_TEST_PARTITIONS", "8"))
        .config("spark.sql.adaptive.enabled", os.environ.get("LOGLOOM_TEST_AQE", "true"))
        # Results must not depend on the session zone; LOGLOOM_TEST_TZ checks that.
        .config("spark.sql.session.timeZone", os.environ.get("LOGLOOM_TEST_TZ", "UTC"))
        .getOrCreate()
    )
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
