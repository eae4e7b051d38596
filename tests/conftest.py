"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from gridframe.session import build_session
from tests import hostile_data
from tests.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Local Spark session in a time zone with daylight saving time, which must not affect any result."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xmn512m -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    """Sample tables with about a hundred cases."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def mixed_dir(data_root, tmp_path_factory) -> str:
    """The smallest sample tables combined with adversarial cases."""
    return write_tables(
        tmp_path_factory.mktemp("mixed"),
        hostile_data.tables(seed=7),
        beside=data_root / "sf0.001",
    )
