"""Shared pytest fixtures."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.support import awkward_shop
from tests.support.tables import SMALL_LIMITS, session_settings
from tillroll.session import build_session

SETTINGS = {
    "spark.driver.memory": "4g",
    "spark.sql.shuffle.partitions": "8",
    # Make tests fail on implicit cross joins and on results that depend on the session time zone.
    "spark.sql.crossJoin.enabled": "false",
    "spark.sql.session.timeZone": "America/Santiago",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session("tillroll-tests", "local[*]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample dataset path, at the scale factor the quality thresholds are defined for."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a small dataset with nulls, duplicates, ties, hot keys and CSV edge cases, and return its path."""
    return awkward_shop.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def shop_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the sample and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def small_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size limits so that small inputs exercise the code paths operators use at cluster scale."""
    with session_settings(spark, SMALL_LIMITS):
        yield


@pytest.fixture(params=["default limits", "small limits"])
def any_limits(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the default and lowered size limits to cover both code paths."""
    if request.param == "small limits":
        request.getfixturevalue("small_limits")
