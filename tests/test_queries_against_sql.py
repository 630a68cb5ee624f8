"""Check that each query with a DuckDB reference statement returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from starfit.queries.registry import get_all_queries
from tests import odd_tables
from tests.support import assert_same_rows, get_data_folder, connect_duckdb

QUERIES = get_all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.fixture(scope="module")
def inputs(spark, no_broadcast, odd_folder, tmp_path_factory):
    """Map each test dataset to its Spark session and data directory."""
    return {
        "sample": (spark, get_data_folder("sf0.001")),
        "odd": (no_broadcast, odd_folder),
        "sparse": (
            spark,
            odd_tables.write(
                tmp_path_factory.mktemp("few"), odd_tables.make_sparse_tables()
            ),
        ),
        "empty": (spark, odd_tables.write(tmp_path_factory.mktemp("empty"), {})),
    }


@pytest.fixture(scope="module")
def runs(request, inputs):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""

    def run_query(name, dataset):
        return QUERIES[name](*inputs[dataset]).toArrow()

    tests = [item for item in request.session.items if item.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["tables"]) for test in tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd", "sparse", "empty"])
@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_duckdb_reference(name, tables, inputs, runs):
    with connect_duckdb(inputs[tables][1]) as connection:
        expected = connection.sql(SQL_STATEMENTS[name]).to_arrow_table()
    assert_same_rows(runs[name, tables].result(), expected)
