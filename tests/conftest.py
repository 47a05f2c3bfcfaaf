import os
from functools import cache
from pathlib import Path

import pytest

from fleetodds.definitions import get_sql_definitions
from fleetodds.model import newton
from fleetodds.session import build_session
from tests import builders
from tests.comparison import run_sql

# Test jobs are too short to benefit from the optimizing JIT compiler.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("scratch")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scattered(spark):
    """Disable AQE partition coalescing so small shuffles span many partitions, like large ones."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def passes(monkeypatch):
    """Return a list that records one entry per solver pass over the data."""
    calls = []
    original_sum_derivatives = newton._sum_derivatives
    monkeypatch.setattr(
        newton,
        "_sum_derivatives",
        lambda *args: calls.append(1) or original_sum_derivatives(*args),
    )
    return calls


def _get_sample_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR doesn't name the sample data")
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the smallest sample dataset."""
    return _get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir():
    return _get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """Return a directory of tables with nulls, duplicates, hot keys and malformed values."""
    return builders.write_tables(
        tmp_path_factory.mktemp("awkward"), **builders.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return builders.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def defined():
    """Return a cached function that evaluates a named SQL definition to a pandas DataFrame."""
    sql_definitions = get_sql_definitions()
    return cache(
        lambda name, data_dir: run_sql(sql_definitions[name], data_dir).to_pandas()
    )
