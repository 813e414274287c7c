"""Shared fixtures for the Spark session and sample tables."""

import pytest

from changeflow.plans.dataset import Dataset
from changeflow.session import build_session, settings
from tests.helpers import sample_dir


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "changeflow tests",
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            # Use a zone with DST and a large UTC offset to catch timezone-dependent results.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def data(spark, data_dir):
    return Dataset(spark, data_dir)


@pytest.fixture
def without_broadcast(spark):
    """Disable automatic broadcast joins for the duration of the test."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
