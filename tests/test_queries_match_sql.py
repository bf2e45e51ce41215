"""Tests that each built-in query matches the schema and rows of its reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from lotkeeper.plans.index import discover_queries, get_reference_sql
from tests.support.rows import assert_same_rows, run_duckdb_sql, write_export

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
WITHOUT_SQL = [name for name in QUERIES if name not in WITH_SQL]


@pytest.fixture(scope="module")
def folders(data_dir, shop_folder, tmp_path_factory):
    empty_dir = write_export(tmp_path_factory.mktemp("empty"), {})
    return {
        "sample": str(data_dir / "sf0.001"),
        "awkward": shop_folder,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, slicing_spark, folders):
    """Run the selected queries concurrently, since a single query leaves most cores idle.

    The edge-case ("awkward") dataset uses tiny slices to exercise the skew-handling code path.
    """

    def run_query(dataset, name):
        df = QUERIES[name](
            slicing_spark if dataset == "awkward" else spark, folders[dataset]
        )
        return df.dtypes, df.collect()

    selected_cases = [
        (item.callspec.params["tables"], item.callspec.params["name"])
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WITH_SQL)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_query_matches_reference_sql(results, folders, tables, name):
    columns, rows = results[tables, name].result()
    expected_columns, expected_rows = run_duckdb_sql(
        get_reference_sql(QUERIES[name]), folders[tables]
    )
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)


@pytest.mark.parametrize("name", WITHOUT_SQL)
@pytest.mark.parametrize("tables", ["awkward", "empty"])
def test_query_without_sql_returns_rows_only_for_nonempty_input(results, tables, name):
    _, rows = results[tables, name].result()
    assert bool(rows) == (tables != "empty")
