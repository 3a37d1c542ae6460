"""Shared fixtures: the Spark session, test data paths, and limit overrides that force large-table query plans."""

import os
from pathlib import Path

import pytest

from airstrata.session import local_session
from tests.tables import TINY_LIMITS

SPARK_CONF = {
    # Use a time zone with DST to expose unintended conversions of local timestamps through the session time zone.
    "spark.sql.session.timeZone": "Europe/Warsaw",
    # The tests run thousands of stages that are too short to benefit from the JVM's optimising JIT compiler.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@pytest.fixture(scope="session")
def spark():
    session = local_session(**SPARK_CONF)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_data(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_data(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture
def set_limits(spark):
    """Yield a function that overrides limits for the duration of the test."""

    def override_limits(overrides):
        for limit, value in overrides.items():
            spark.conf.set(limit.key, value)

    yield override_limits
    for limit in TINY_LIMITS:
        spark.conf.unset(limit.key)


@pytest.fixture
def tiny_limits(set_limits):
    set_limits(TINY_LIMITS)


@pytest.fixture(params=["default limits", "tiny limits"])
def either_limits(request, set_limits):
    set_limits(TINY_LIMITS if request.param == "tiny limits" else {})
