import os
from pathlib import Path

import pytest

from lodgemart import build_session
from tests.odd_rows import generate_edge_case_tables
from tests.support import write_tables

TEST_SPARK_CONFIG = {
    "spark.sql.shuffle.partitions": "4",
    # Use a zone with daylight saving time to expose any dependence on the session time zone.
    "spark.sql.session.timeZone": "America/New_York",
    "spark.driver.memory": "6g",
    # The tables are tiny, so full JIT optimization would cost more time than it saves.
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}


def pytest_addoption(parser):
    parser.addoption(
        "--scale", default="sf0.01", help="the sample tables in TEST_DATA_DIR to use"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[*]", TEST_SPARK_CONFIG)
    session.sparkContext.setLogLevel("OFF")
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample(request):
    """Return the sample data directory for the selected scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / request.config.getoption("--scale"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Return a directory of small tables with nulls, ties, duplicates, extremes and hot keys."""
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture
def landed(tmp_path_factory):
    """Return a factory that writes source tables to a new directory; omitted tables are empty."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("landed"), tables)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings):
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        spark.conf.set(key, value)
