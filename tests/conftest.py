import os
from pathlib import Path

import pytest

from deskbook.session import get_session
from tests.tables import generate_edge_case_tables, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        "local[8]", {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing sf0.001, sf0.01 and sf0.1, or skip the test if TEST_DATA_DIR is unset."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR is not set")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tangled(tmp_path_factory) -> str:
    """Return a source directory whose tables contain many rows for every edge case."""
    return write_tables(
        tmp_path_factory.mktemp("tangled"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture
def source(tmp_path):
    """Return a function that writes tables to this test's source directory and returns its path."""
    return lambda **tables: write_tables(tmp_path / "sources", **tables)


@pytest.fixture
def out(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark session config for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)
