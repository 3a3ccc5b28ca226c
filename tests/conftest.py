"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from reliefgrid.session import build_session
from tests import odd_tables
from tests.support import CLUSTER_LIKE_CONF, configured


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Test jobs are too short to benefit from the JVM's C2 JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            # One test simulates executor loss ten times, so allow extra stage retries.
            "spark.stage.maxConsecutiveAttempts": "20",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            # Use a time zone with DST to verify that results are independent of the time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root) -> str:
    """Return the path to the realistic sample dataset."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory) -> str:
    """Write a small dataset of edge cases and return its path."""
    return odd_tables.write(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session", params=["sample_folder", "odd_folder"])
def folder(request) -> str:
    """Parametrise a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_on_a_cluster(spark):
    with configured(spark, CLUSTER_LIKE_CONF):
        yield
