"""Tests for the built-in queries against their reference SQL and on empty feeds."""

import inspect

import pytest

from hailgrid.queries import places, rides
from hailgrid.queries.catalog import REPORTS
from tests.support import assert_same_rows, run_duckdb_query

SQL_STATEMENTS = {
    name: statement
    for name, query in REPORTS.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
} | {
    "write_results": rides.GEOFENCE_FILTER_SQL,
    "write_index_bulk": places.INDEX_DOCUMENTS_SQL,
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_same_rows(
        REPORTS[name](spark, data_dir), run_duckdb_query(data_dir, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("name", REPORTS)
def test_query_returns_no_rows_for_empty_feeds(spark, empty_dir, name):
    assert REPORTS[name](spark, empty_dir).collect() == []
