"""Inserts, updates and deletes on immutable tables. Each returns the result as a new DataFrame."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.logic import null_as_false
from cartweave.operators.relational.joins import (
    JoinKeys,
    to_key_list,
    anti_join,
    skew_join,
)
from cartweave.sources.schemas import conform_to_schema


def insert_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows``, cast to the table's schema, without checking for duplicates."""
    return table.unionByName(conform_to_schema(rows, table.schema))


def union_with_label(dfs_by_name: Mapping[str, DataFrame], label: str) -> DataFrame:
    """Union DataFrames, recording each one's name in the ``label`` column. Missing columns are null."""
    labelled_dfs = (
        df.withColumn(label, F.lit(name)) for name, df in dfs_by_name.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )


def delete_where(table: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true. Rows where it is null are kept."""
    return table.where(~null_as_false(condition))


def truncate(table: DataFrame) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return table.where(F.lit(False))


def update_rows(table: DataFrame, updates: DataFrame, on: JoinKeys) -> DataFrame:
    """Overwrite matching rows with the non-key columns of ``updates``, including nulls.

    ``updates`` must have at most one row per key.
    """
    join_keys = to_key_list(on)
    update_cols = [name for name in updates.columns if name not in join_keys]
    packed_updates = updates.select(*join_keys, F.struct(*update_cols).alias("_new"))
    new_values = F.col("_new")
    update_exprs = {
        name: F.when(new_values.isNull(), F.col(name)).otherwise(new_values[name])
        for name in update_cols
    }
    return conform_to_schema(
        skew_join(table, packed_updates, join_keys, "left").withColumns(update_exprs),
        table.schema,
    )


def upsert_rows(table: DataFrame, rows: DataFrame, on: JoinKeys) -> DataFrame:
    """Upsert ``rows`` into the table: update those with a matching key and insert the rest."""
    return insert_rows(update_rows(table, rows, on), anti_join(rows, table, on))
