"""Shared fixtures for the Spark session and test data directories."""

import pytest

from ratingflow.session import build_session
from ratingflow.sources.tables import create_small_dataframe
from tests.odd_rows import write_tables_with_edge_cases, write_empty_tables
from tests.support import data_dir

SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    # The optimising JIT compiler and a parallel GC are not worth their overhead for thousands of tiny jobs.
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseSerialGC",
}


@pytest.fixture(scope="session")
def spark():
    # Use eight cores and retry a failed task once, to mimic task retries on a cluster.
    session = build_session("ratingflow tests", "local[8,2]", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def table(spark):
    """Build a DataFrame from a schema and rows."""
    return lambda schema, *rows: create_small_dataframe(spark, rows, schema)


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of unmodified sample tables."""
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(sample_dir, tmp_path_factory):
    """Return a directory of sample tables with edge-case rows added."""
    return write_tables_with_edge_cases(sample_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory):
    """Return a directory with an empty copy of every table."""
    return write_empty_tables(sample_dir, tmp_path_factory.mktemp("empty"))
