"""Copy-on-write updates and deletes that rewrite only the affected partitions.

Spark identifies the affected partitions by value, then reads and rewrites only those. Pending input
files are treated as one extra partition, so the first change to them also partitions their rows.

A job that found its rows in filtered tables can pass those as ``within`` to prune other partitions.
"""

from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame

from cartweave.operators.relational.changes import delete_where, update_rows
from cartweave.operators.relational.joins import (
    JoinKeys,
    filter_to_partitions,
    semi_join,
    anti_join,
)
from cartweave.sources.layouts import with_partition_columns
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import Run

Transform = Callable[[DataFrame], DataFrame]


def replace_partitions(
    run: Run,
    table_name: str,
    holding: Transform,
    by: Transform,
    within: Tables | None = None,
) -> None:
    """Rewrite the partitions where the ``holding`` filter matches a row, using the ``by`` transform."""
    table = run.tables.stored(table_name)
    dfs_to_rewrite = []
    if not table.layout:
        run.replace(table_name, by(run.tables[table_name]).select(table.schema.names))
        return
    if table.folders:
        partitioned_df = table.written.withColumn("partition", table.partition())
        pruned_df = (
            partitioned_df.where(within.filter_of(table_name))
            if within
            else partitioned_df
        )
        affected_partitions = materialize(
            holding(pruned_df).select("partition").distinct()
        )
        if not affected_partitions.isEmpty():
            dfs_to_rewrite.append(
                filter_to_partitions(partitioned_df, affected_partitions).drop(
                    "partition"
                )
            )
            run.drop_partitions(table_name, affected_partitions)
    if (pending_batch := table.waiting()) and not holding(pending_batch.rows).isEmpty():
        dfs_to_rewrite.append(
            with_partition_columns(run.tables, table_name, run.claim_inputs(table_name))
        )
    if dfs_to_rewrite:
        run.append(table_name, by(reduce(DataFrame.unionByName, dfs_to_rewrite)))


def update(
    run: Run,
    table_name: str,
    updates: DataFrame,
    key: str,
    within: Tables | None = None,
) -> None:
    """Update the rows that match the materialized ``updates`` on ``key``.

    If ``updates`` has a client column, it must not change a row's client, because only the rows of
    the listed clients are searched.
    """

    def find_matches(df: DataFrame) -> DataFrame:
        for client_col in {"client", "client_id"} & {*updates.columns} & {*df.columns}:
            df = filter_to_partitions(
                df, materialize(updates.select(client_col).distinct())
            )
        return semi_join(df, updates, key)

    replace_partitions(
        run, table_name, find_matches, lambda df: update_rows(df, updates, key), within
    )


def delete(
    run: Run, table_name: str, condition: Column, few_stay: bool = False
) -> None:
    """Delete the rows that match ``condition``.

    Set ``few_stay`` when most rows are deleted, to overwrite the table with the remaining rows.
    """
    if few_stay:
        run.replace(table_name, delete_where(run.tables[table_name], condition))
    else:
        delete_matches = partial(delete_where, condition=condition)
        replace_partitions(
            run, table_name, lambda df: df.where(condition), by=delete_matches
        )


def delete_keys(
    run: Run,
    table_name: str,
    keys_to_delete: DataFrame,
    key: JoinKeys,
    within: Tables | None = None,
) -> None:
    """Delete the rows that match the materialized ``keys_to_delete`` on ``key``."""
    replace_partitions(
        run,
        table_name,
        holding=lambda df: semi_join(df, keys_to_delete, key),
        by=lambda df: anti_join(df, keys_to_delete, key),
        within=within,
    )


def delete_configs(
    run: Run, table_name: str, configs: DataFrame, within: Tables | None = None
) -> None:
    """Delete the rows of the materialized ``configs`` without reading other configs' partitions."""
    config_ids = configs.select("config_id")
    replace_partitions(
        run,
        table_name,
        holding=lambda df: filter_to_partitions(df, config_ids),
        by=lambda df: anti_join(df, config_ids, "config_id"),
        within=within,
    )
