"""Run every query on each dataset and compare it with its SQL definition, if one exists."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from geopanel.queries import definitions
from geopanel.queries.catalog import QUERIES
from tests.support import assert_same_rows


def pytest_generate_tests(metafunc):
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize("tables", metafunc.config.getoption("--tables").split(","))


@pytest.fixture(scope="module")
def results(request, spark, folder_of):
    """Run the selected queries concurrently, since on small tables each spends most of its time waiting."""

    def run_query(name, folder):
        return QUERIES[name](spark, folder).toArrow()

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(5) as pool:
        yield {
            (name, dataset): pool.submit(run_query, name, folder_of(dataset))
            for name, dataset in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(results, sql_on, tables, name):
    actual = results[name, tables].result()
    assert len(set(actual.column_names)) == actual.num_columns
    if definitions.exists(name):
        assert_same_rows(actual, sql_on(tables).rows(name))


def test_sql_statement_is_self_contained(sql_on):
    sql = sql_on("awkward")
    assert_same_rows(
        sql.query(definitions.build_sql_statement("filming_zones")),
        sql.rows("filming_zones"),
    )


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []
