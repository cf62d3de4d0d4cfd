import duckdb
import pyarrow as pa
import pytest

from kerbflow.llm import queries, statements
from tests.comparing import assert_same_rows

SQL_BY_QUERY = {
    queries.near_duplicates: statements.NEAR_DUPLICATES_SQL,
    queries.exact_duplicates: statements.EXACT_DUPLICATES_SQL,
    queries.backoff_scores: statements.BACKOFF_SCORES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, city_data, documents, query):
    with duckdb.connect() as connection:
        connection.register("documents", pa.Table.from_pylist(documents))
        expected = pa.table(connection.sql(SQL_BY_QUERY[query]))
    assert_same_rows(query(spark, city_data), expected)
