import pytest
from pyspark.sql import functions as F

from cartweave.operators.relational import changes
from tests.support.results import column, frame, rows


@pytest.fixture
def table(spark):
    return frame(
        spark,
        [(1, "a", 10), (2, "b", None), (3, "c", 30)],
        "id long, name string, n int",
    )


def test_insert_conforms_rows_to_target_schema(spark, table):
    source_df = frame(spark, [("7", 1, "x")], "n string, id int, extra string")
    result_df = changes.insert_rows(table, source_df)
    assert result_df.dtypes == table.dtypes
    assert rows(result_df.where("id = 1")) == [(1, None, 7), (1, "a", 10)]


def test_delete_keeps_rows_where_condition_is_null(table):
    assert column(changes.delete_where(table, F.col("n") > 10), "id") == [1, 2]


def test_update_can_set_null_and_ignores_unmatched_keys(spark, table):
    updates_df = frame(spark, [(1, None), (2, 20), (9, 90)], "id long, n long")
    result_df = changes.update_rows(table, updates_df, "id")
    assert result_df.dtypes == table.dtypes
    assert rows(result_df) == [(1, "a", None), (2, "b", 20), (3, "c", 30)]


def test_upsert_updates_matched_and_inserts_unmatched_rows(spark, table):
    merged_df = changes.upsert_rows(
        table, frame(spark, [(2, 20), (9, 90)], "id long, n int"), "id"
    )
    assert rows(merged_df) == [(1, "a", 10), (2, "b", 20), (3, "c", 30), (9, None, 90)]


def test_truncate_preserves_schema(table):
    truncated_df = changes.truncate(table)
    assert (truncated_df.schema, truncated_df.count()) == (table.schema, 0)
