from __future__ import annotations

import os
from pathlib import Path

import pytest

from fathomark import session
from tests import odd_tables
from tests.support import append_table_file


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.driver.memory": "4g",
    }
    spark_session = session.build_session("local[*]", settings)
    spark_session.sparkContext.setLogLevel("OFF")
    yield spark_session
    spark_session.stop()


def get_sample_data_dir(name: str) -> str:
    if not (data_root := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(data_root) / name)


@pytest.fixture(scope="session")
def data_dir() -> str:
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_data_dir() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("odd")
    for name, rows in odd_tables.TABLES.items():
        append_table_file(tmp_dir, name, rows)
    return str(tmp_dir)


@pytest.fixture
def set_conf(spark, request):
    """Return a function that overrides a session config value for the duration of the test."""

    def override_conf(key: str, value) -> None:
        conf = spark.conf
        previous = spark.conf.get(key, None)
        conf.set(key, value)
        request.addfinalizer(
            lambda: conf.set(key, previous) if previous else conf.unset(key)
        )

    return override_conf


@pytest.fixture
def tight_limits(set_conf):
    """Lower the size limits so small tables exercise the skewed-key and large-lookup code paths."""
    set_conf(session.BROADCAST_ROWS, 5)
    set_conf(session.SLICE_ROWS, 40)
    set_conf(session.TASK_ROWS, 60)


@pytest.fixture(params=["usual", "tight"])
def any_limits(request):
    """Run a test once with the default size limits and once with `tight_limits`."""
    if request.param == "tight":
        request.getfixturevalue("tight_limits")
