"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from moodwire.session import build_session
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        "moodwire-tests",
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            # A half-hour UTC offset with DST exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_tables() -> str:
    """Path to realistic landed tables with about 12,000 stored messages."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small landed tables covering ties, nulls, hot keys and boundary cases."""
    data_dir = tmp_path_factory.mktemp("odd")
    write_edge_case_tables(data_dir)
    return str(data_dir)
