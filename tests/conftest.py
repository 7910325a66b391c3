import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from termloom.session import build_session
from tests import awkward
from tests.support import LARGE_DATA_SETTINGS, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
            "spark.buffer.pageSize": "1m",
            # Some tests inject shuffle output loss more often than it would occur on a real cluster.
            "spark.stage.maxConsecutiveAttempts": "20",
            # Use a non-UTC zone to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def large_data_plans(spark) -> Iterator[None]:
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


def sample_tables(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_tables() -> str:
    return sample_tables("sf0.001")


@pytest.fixture(scope="session")
def medium_tables() -> str:
    return sample_tables("sf0.01")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory) -> str:
    return awkward.write_tables(tmp_path_factory.mktemp("awkward"), awkward.ROWS)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory) -> str:
    return awkward.write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in awkward.ROWS}
    )


@pytest.fixture(params=["small_tables", "awkward_tables"])
def tables(request) -> str:
    """Provide the sample tables with small-data query plans, and the edge-case tables with large-data plans."""
    if request.param == "awkward_tables":
        request.getfixturevalue("large_data_plans")
    return request.getfixturevalue(request.param)
