"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os

import pytest

from cratebook.session import create_local_session
from tests.awkward_data import make_edge_case_tables, make_skewed_tables
from tests.records import append_parquet_files


@pytest.fixture(scope="session")
def spark():
    session = create_local_session(cores=4, memory="4g", app_name="cratebook-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return _write_in_three_files(
        tmp_path_factory.mktemp("awkward"), make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def skewed_dir(tmp_path_factory) -> str:
    return _write_in_three_files(
        tmp_path_factory.mktemp("skewed"), make_skewed_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return append_parquet_files(tmp_path_factory.mktemp("empty"), {})


def _write_in_three_files(data_dir, tables) -> str:
    """Write each table as three files, so that rows with the same key are read by different tasks."""
    for part in range(3):
        append_parquet_files(
            data_dir, {name: records[part::3] for name, records in tables.items()}
        )
    return str(data_dir)
