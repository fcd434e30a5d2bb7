"""Check that every query with a SQL equivalent matches DuckDB and that all queries handle empty input tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fundtrail.plans.catalog import discover_queries, render_sql, list_sql_queries
from fundtrail.sources.store import DataNotLoadedError
from tests.builders import write_tables
from tests.compare import assert_same_rows, connect_duckdb

QUERIES_REQUIRING_STORED_DATA = {"load_year_files", "extracts_to_dashboard"}
SPARK_TYPES = {"VARCHAR": "string"}
EMPTY_INPUT_ROW_COUNTS = {
    "spending_summary": 1,
    "approx_unique_awards": 1,
    "build_dashboard_report": 12,
    "build_report_from_award_summaries": 12,
}


def prefetch_query_results(request, spark, folder: str) -> Iterator[dict[str, Future]]:
    """Run the queries selected tests need from this fixture concurrently, since they are mostly idle on small tables."""

    def run_query(name: str) -> tuple[list, list]:
        result_df = discover_queries()[name](spark, folder)
        return result_df.dtypes, result_df.collect()

    dependent_tests = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for name in dict.fromkeys(
            item.callspec.params["name"] for item in dependent_tests
        )
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def query_results(request, spark, folder):
    yield from prefetch_query_results(request, spark, folder)


@pytest.fixture(scope="module")
def results_without_input(request, spark, tmp_path_factory):
    yield from prefetch_query_results(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(query_results, folder, name):
    expected = connect_duckdb(folder).sql(render_sql(name))
    expected_types = [
        SPARK_TYPES.get(str(data_type), str(data_type).lower())
        for data_type in expected.types
    ]
    dtypes, rows = query_results[name].result()
    assert dtypes == list(zip(expected.columns, expected_types))
    assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize(
    "name", sorted(discover_queries().keys() - QUERIES_REQUIRING_STORED_DATA)
)
def test_query_runs_on_empty_tables(results_without_input, name):
    _, rows = results_without_input[name].result()
    assert len(rows) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


@pytest.mark.parametrize("name", sorted(QUERIES_REQUIRING_STORED_DATA))
def test_query_raises_when_required_data_is_missing(results_without_input, name):
    with pytest.raises(DataNotLoadedError, match="No (file|fiscal year)"):
        results_without_input[name].result()
