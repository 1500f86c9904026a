"""Shared fixtures for the Spark session and test data directories."""

import datetime as dt
import os
from collections.abc import Callable, Iterator
from contextlib import ExitStack

import pytest
from pyspark.sql import SparkSession

from gantryflow.session import build_session, changed_settings
from tests import awkward, builders
from tests.builders import TableFactory, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = build_session(
        "gantryflow tests",
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.driver.memory": "6g",
            # The inputs are too small to benefit from the JVM's optimising JIT compiler.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "3",
            # A half-hour UTC offset and a DST transition within the test period expose any
            # result that depends on the session time zone.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides Spark session config for the duration of one test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(
            changed_settings(spark, {key: value})
        )


@pytest.fixture(scope="session")
def tables(spark) -> TableFactory:
    return TableFactory(spark)


def get_test_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return get_test_data_dir("sf0.1")


@pytest.fixture(params=["small_dir", "medium_dir"])
def recorded_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.tables(seed=1))


@pytest.fixture(scope="session")
def epoch_dir(tmp_path_factory) -> str:
    """Write edge-case tables dated around the Unix epoch to simulate camera clock resets."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(builders, "MONDAY", dt.datetime(1969, 12, 29))
        return write_tables(tmp_path_factory.mktemp("epoch"), **awkward.tables(seed=2))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
