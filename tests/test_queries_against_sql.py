"""Tests that every deterministic query matches the result of its equivalent SQL in DuckDB."""

import pytest

from studylake.registry import all_queries, equivalent_sql
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if equivalent_sql(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(spark, tables, name):
    columns, expected = run_sql(tables, equivalent_sql(QUERIES_WITH_SQL[name]))
    result_df = QUERIES_WITH_SQL[name](spark, tables)
    assert result_df.columns == columns
    assert_same_rows(result_df, expected)
