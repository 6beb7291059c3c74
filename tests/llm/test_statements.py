"""Tests for corpus queries against their reference SQL in DuckDB, on sample and edge-case data."""

import math

import pytest

from flatcast.llm import queries, statements
from tests.llm.corpus import (
    EMBEDDING_SCHEMA,
    PAGE_SCHEMA,
    make_edge_case_documents,
    table,
    write_table,
)
from tests.support import assert_same_rows, run_sql

SQL_BY_QUERY = {
    queries.embedding_duplicates: statements.EMBEDDING_DUPLICATES_SQL,
    queries.archive_round_trip: statements.ARCHIVED_PAGES_SQL,
    queries.quality_outliers: statements.TEXT_STATISTICS_SQL,
}


@pytest.fixture(scope="module", params=["sample", "odd"])
def folder(request, sample_dir, tmp_path_factory):
    if request.param == "sample":
        return sample_dir
    edge_case_dir = tmp_path_factory.mktemp("odd corpus")
    texts = [row[1] for row in make_edge_case_documents()] + [
        "a b c a b c d\n \n \n<a> & b\n<a> & b",
        "x x x x",
    ]
    chain = [[math.cos(step / 4), math.sin(step / 4)] for step in (3, 1, 0, 2, 4, 4, 9)]
    vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        *chain,
    ]
    write_table(
        edge_case_dir, "embeddings", table(list(enumerate(vectors)), EMBEDDING_SCHEMA)
    )
    write_table(
        edge_case_dir,
        "pages",
        table([(n, None, text) for n, text in enumerate(texts)], PAGE_SCHEMA),
    )
    return write_table(edge_case_dir, "documents", table(list(enumerate(texts))))


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql_on_selected_columns(spark, folder, query):
    expected = run_sql(folder, SQL_BY_QUERY[query])
    assert_same_rows(query(spark, folder).select(expected.column_names), expected)
