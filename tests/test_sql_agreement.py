"""Test that every query with a reference SQL statement matches its result in DuckDB."""

import duckdb

from framelake.sources.dataset import TABLE_SCHEMAS
from tests.support.plans import QUERIES, SQL_STATEMENTS, parametrize_queries
from tests.support.rows import assert_same_rows


def run_sql(folder, statement):
    with duckdb.connect() as connection:
        for table in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE TABLE {table} AS FROM '{folder}/{table}.parquet'"
            )
        result = connection.execute(statement)
        columns = [column[0] for column in result.description]
        return columns, [dict(zip(columns, row)) for row in result.fetchall()]


@parametrize_queries(*SQL_STATEMENTS)
def test_query_matches_reference_sql(name, answer, folder):
    columns, expected = run_sql(folder, SQL_STATEMENTS[name])
    assert expected
    assert answer.columns == columns
    assert_same_rows(answer, expected)


@parametrize_queries(
    *sorted(QUERIES.keys() - {"class_plausibility_model"}), datasets=["empty_dir"]
)
def test_query_on_empty_tables(name, answer, folder):
    assert_same_rows(
        answer,
        run_sql(folder, SQL_STATEMENTS[name])[1] if name in SQL_STATEMENTS else [],
    )
