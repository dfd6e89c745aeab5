"""Shared pytest fixtures for the Spark session and feed directories."""

import os
from contextlib import ExitStack
from pathlib import Path

import pytest

from balcao.session import build_session, temporary_settings
from balcao.sources.warehouse import Warehouse
from tests import samples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "balcao-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # On small test data, the JVM's optimizing JIT compiler costs more time than it saves.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.buffer.pageSize": "1m",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            # Use a zone with daylight saving time to expose unintended time zone dependencies.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    with ExitStack() as stack:
        yield lambda settings: stack.enter_context(temporary_settings(spark, settings))


@pytest.fixture
def as_if_large(configure):
    configure(samples.NO_BROADCAST_SETTINGS)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def sample_folders():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_feeds(sample_folders):
    return str(sample_folders / "sf0.001")


@pytest.fixture(scope="session")
def medium_feeds(sample_folders):
    return str(sample_folders / "sf0.01")


@pytest.fixture(scope="session")
def large_feeds(sample_folders):
    return str(sample_folders / "sf0.1")


@pytest.fixture(scope="session")
def awkward_feeds(tmp_path_factory):
    return samples.write_feeds(
        tmp_path_factory.mktemp("awkward"), **samples.edge_case_rows()
    )


@pytest.fixture(scope="session")
def tidy_feeds(tmp_path_factory):
    return samples.write_feeds(
        tmp_path_factory.mktemp("tidy"), **samples.valid_feed_rows()
    )


@pytest.fixture(scope="session")
def empty_feeds(tmp_path_factory):
    return samples.write_feeds(tmp_path_factory.mktemp("empty"))
