from __future__ import annotations

import functools

import pytest

from geopanel.session import build_session
from geopanel.sources.store import Store
from tests import cities
from tests.support import SESSION_SETTINGS, DuckDBReference, data_dir


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="sf0.01,awkward,empty",
        help="what to run every query on: folders of TEST_DATA_DIR, or cities of tests/cities.py",
    )


@pytest.fixture(scope="session")
def spark():
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("FATAL")
    return session


@pytest.fixture(scope="session")
def folder_of(tmp_path_factory):
    """Return a function that resolves a dataset's directory, writing test cities on first use."""

    @functools.cache
    def get_dataset_dir(name: str) -> str:
        if name in cities.CITY_BUILDERS:
            return cities.write_city(
                tmp_path_factory.mktemp(name), **cities.CITY_BUILDERS[name]()
            )
        return data_dir(name)

    return get_dataset_dir


@pytest.fixture(scope="session")
def sql_on(folder_of):
    """Return a cached factory for the DuckDB reference implementation on a named dataset."""
    return functools.cache(lambda name: DuckDBReference(folder_of(name)))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")
