from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from fenscope.runtime import build_session
from tests.awkward_data import write_edge_case_data
from tests.builders import SMALL_GROUP_SETTINGS, settings


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a Spark session tuned for small inputs, in which implicit cross joins raise an error."""
    session = build_session(
        {
            "spark.master": "local[4]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.codegen.cache.maxEntries": "4000",
            "spark.sql.crossJoin.enabled": "false",
            "spark.sql.shuffle.partitions": "3",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the path of the smallest shared dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Lower the group size limit so that almost every group is split, exercising the skew-handling code paths."""
    with settings(spark, SMALL_GROUP_SETTINGS):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def either_route(request: pytest.FixtureRequest) -> None:
    """Run a test once with the default settings and once with ``tiny_tasks``."""
    if request.param == "split groups":
        request.getfixturevalue("tiny_tasks")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case dataset to a temporary directory and return its path."""
    return write_edge_case_data(tmp_path_factory.mktemp("awkward"))
