"""Compare every query expressible in SQL against DuckDB results on the full tables."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fleetpulse.plans import fleet, samples, series
from tests.comparing import assert_same_rows, run_sql
from tests.sql_cases import SQL_CASES, TEXT_COLUMNS

# Floating-point sums depend on summation order. All other results must match exactly.
TOLERANCES = {
    fleet.weekly_anomalies: 1e-9,
    fleet.disk_full_forecast: 1e-9,
    fleet.fleet_traffic: 1e-12,
    fleet.metric_correlations: 1e-9,
}


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[Callable, Future]]:
    """Run the selected queries concurrently, since each leaves most cores idle on small tables.

    Queries are submitted in reverse order because the slowest are near the end of the list.
    """
    tests = (
        test
        for test in request.session.items
        if test.function is test_query_matches_its_sql
    )
    queries = [test.callspec.params["query"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        query: pool.submit(
            lambda query: query(spark.newSession(), data_dir).toArrow(), query
        )
        for query in reversed(queries)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_CASES, ids=lambda query: query.__name__)
def test_query_matches_its_sql(results, data_dir, query):
    actual = results[query].result()
    text_columns = [name for name in actual.column_names if name in TEXT_COLUMNS]
    assert not any(actual[name].null_count for name in text_columns)
    expected = run_sql(SQL_CASES[query], data_dir)
    assert_same_rows(
        actual.drop_columns(text_columns), expected, TOLERANCES.get(query, 0)
    )
