"""Test that each query with a reference SQL statement matches that statement's result in DuckDB."""

import pytest

from cartweave.cli.commands import QUERIES
from cartweave.queries.orders import ingest_order_items
from cartweave.queries.statements import get_statement_path
from tests.support.results import (
    assert_matches_sql,
    column,
    connect_duckdb,
    sort_rows,
    rows,
)

QUERIES_WITH_SQL = [query for query in QUERIES if get_statement_path(query).exists()]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_with_nulls_duplicates_and_skewed_keys(
    spark, rough_tables, query
):
    assert assert_matches_sql(spark, query, rough_tables) > 0


def test_appended_line_items_match_reference_sql_and_get_new_unique_ids(
    spark, rough_tables
):
    conn = connect_duckdb(rough_tables)
    line_items_df = ingest_order_items(spark, rough_tables)
    statement = (
        get_statement_path(ingest_order_items).with_stem("attached_lines").read_text()
    )
    assert rows(line_items_df.drop("id")) == sort_rows(
        conn.execute(statement).fetchall()
    )
    ((max_existing_id,),) = conn.execute("SELECT max(id) FROM order_items").fetchall()
    ids = column(line_items_df, "id")
    assert len(set(ids)) == len(ids) and ids[0] > max_existing_id
