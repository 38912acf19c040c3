"""Shared fixtures for the Spark session and test data directories."""

from __future__ import annotations

import os

import pytest

from playtally.session import CHECKPOINT_DIR, build_session
from playtally.sources.commits import TableFolder
from tests.samples import make_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_temp_uri = tmp_path_factory.getbasetemp().as_uri()
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.default.parallelism": "3",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.hadoop.fs.viewfs.mounttable.remote.link./tests": base_temp_uri,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.conf.get(CHECKPOINT_DIR, None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Return a session that disables auto-broadcast and coalescing to mimic large-data plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "7")
    return session


def _get_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _get_data_dir("sf0.1")


@pytest.fixture(scope="session")
def awkward():
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def large_tables(monkeypatch):
    """Force jobs to use the large-table code path for every stored table."""
    monkeypatch.setattr("playtally.sources.commits.SMALL_TABLE_BYTES", 0)


@pytest.fixture
def remote_path(tmp_path):
    """Return `tmp_path` as a ViewFS URI, which only Hadoop can open."""
    return f"viewfs://remote/tests/{tmp_path.name}"


@pytest.fixture
def folder(spark, tmp_path):
    return TableFolder(spark, str(tmp_path / "tables"))
