"""Check every query that has a reference SQL statement against DuckDB."""

import inspect

import pytest

from flatcast.queries.catalog import get_named_queries
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    run_sql,
    running_queries,
)

SQL_BY_QUERY = {
    name: statement
    for name, query in get_named_queries().items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def sample_results(spark, sample_dir):
    with running_queries(spark, sample_dir, SQL_BY_QUERY) as results:
        yield results


@pytest.fixture(scope="module")
def odd_results(spark, odd_dir):
    with running_queries(spark, odd_dir, SQL_BY_QUERY, LARGE_TABLE_SETTINGS) as results:
        yield results


def assert_results_match(actual, expected):
    assert actual.column_names == expected.column_names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_duckdb_on_sample_tables(sample_results, sample_dir, name):
    assert_results_match(
        sample_results[name].result(), run_sql(sample_dir, SQL_BY_QUERY[name])
    )


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_duckdb_on_edge_cases_with_large_table_settings(
    odd_results, odd_dir, name
):
    assert_results_match(
        odd_results[name].result(), run_sql(odd_dir, SQL_BY_QUERY[name])
    )
