"""Compare every entry point that has a SQL equivalent against DuckDB on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from porchlight import catalog
from tests.support import assert_same_rows, run_sql

# Maps entry points to their SQL file names where the two differ.
SQL_NAMES = {
    "account_table_init": "stored_accounts",
    "approx_daily_premises": "daily_premises",
    "approx_hot_lookup_keys": "hot_lookup_keys",
    "city_key": "city_keys",
    "city_match": "city_matches",
    "city_zip_match": "city_zip_matches",
    "seed_projection": "seed_table",
    "seed_table_overwrite": "seed_table",
    "status_map_export": "map_features",
    "stream_account_discovery": "sighted_premises",
    "stream_address_resume": "resolved_arrivals",
    "stream_city_outage_board": "outage_board",
    "stream_failure_sessions": "failure_sessions",
    "stream_lookup_error_windows": "failure_windows",
    "stream_premise_directory": "premise_directory",
    "stream_response_archive": "response_archive",
    "stream_status_changes": "status_changes",
    "stream_status_refresh": "refreshed_accounts",
}
QUERIES_WITH_SQL = sorted(
    name
    for name in catalog.entry_points()
    if SQL_NAMES.get(name, name) in catalog.sql_files()
)
QUERIES_WITHOUT_SQL = sorted(set(catalog.entry_points()) - set(QUERIES_WITH_SQL))


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected case. Scheduling overhead dominates small queries, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    folders = {
        case["tables"]: request.getfixturevalue(f"{case['tables']}_dir")
        for case in cases
    }

    def run_query(name, tables):
        return catalog.entry_points()[name](spark, folders[tables]).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(run_query, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_matches_sql(request, results, name, tables):
    expected = run_sql(
        request.getfixturevalue(f"{tables}_dir"), SQL_NAMES.get(name, name)
    )
    assert expected.num_rows or tables != "sample"
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_empty_input_returns_no_rows(results, name, tables):
    assert results[name, tables].result().num_rows == 0
