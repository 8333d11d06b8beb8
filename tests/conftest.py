"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from fraudsieve import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark():
    """Shared Spark session, with partition coalescing disabled to exercise running totals across partitions.

    The time zone has a DST transition within the data's time range, which must not affect any result.
    """
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.stage.maxConsecutiveAttempts": "50",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Directory of realistic tables with 7,000 payments."""
    if not (folder := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the samples sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(folder, "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Directory of tables that cover edge cases."""
    return made_up.create_data_dir(
        tmp_path_factory.mktemp("awkward"), **made_up.generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Directory of empty tables."""
    return made_up.create_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty data directories."""
    return request.getfixturevalue(request.param)
