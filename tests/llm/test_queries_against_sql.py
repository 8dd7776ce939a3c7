"""Tests that corpus queries expressible in SQL match their SQL equivalents run in DuckDB."""

import duckdb
import pyarrow.parquet as pq
import pytest

from studylake.llm.queries import near_duplicate_groups, repeated_passages
from studylake.registry import equivalent_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, create_documents_df, read_texts
from tests.support import assert_same_rows


@pytest.mark.parametrize("query", [near_duplicate_groups, repeated_passages])
def test_query_matches_equivalent_sql(spark, generated_tables, tmp_path, query):
    texts = [*read_texts(generated_tables).values(), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    create_documents_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    result_df = query(spark, str(tmp_path))
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{tmp_path}/documents.parquet"))
        expected = connection.sql(equivalent_sql(query))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())
