"""Test that every query expressible in SQL exactly matches the DuckDB result."""

import pytest

from termloom.cli import get_named_queries
from tests.sql_cases import SQL_CASES
from tests.support import assert_matches_sql, rows


@pytest.mark.parametrize(
    ("query", "sql"), SQL_CASES, ids=[query.__name__ for query, _ in SQL_CASES]
)
def test_query_matches_sql(spark, tables, query, sql):
    assert_matches_sql(query(spark, tables), sql, tables)


@pytest.mark.parametrize(
    "query", get_named_queries().values(), ids=list(get_named_queries())
)
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    assert rows(query(spark, empty_tables)) == []
