"""Partitioning by client and month, so that a single-client job reads only that client's files."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.times import in_time_range
from cartweave.operators.relational.joins import semi_join, skew_join
from cartweave.sources.schemas import (
    PARTITION_COLUMN_TYPES,
    PARTITION_COLUMNS,
    primary_key,
)
from cartweave.sources.tables import Tables

# The timestamp column of each fact table that has its own client_id.
_TIME_COLUMNS = {
    "sale_orders": "order_time",
    "bundle_requests": "search_date",
    "archived_requests": "search_date",
}
# Child rows inherit their parent's partition values. Orphans get a null client and month.
_PARENT_TABLES = {
    "order_items": "sale_orders",
    "bundles": "configs",
    "bundle_items": "bundles",
    "bundle_orders": "bundles",
}


def with_partition_columns(tables: Tables, name: str, df: DataFrame) -> DataFrame:
    """Add the table's partition columns. Child tables that already have them are unchanged."""
    partition_cols = PARTITION_COLUMNS.get(name, ["client"])
    if name not in _PARENT_TABLES:
        month = (
            {"month": F.trunc(F.to_date(_TIME_COLUMNS[name]), "month")}
            if name in _TIME_COLUMNS
            else {}
        )
        return df.withColumns(
            {partition_cols[0]: F.col(f"{partition_cols[0]}_id"), **month}
        )
    if set(partition_cols) <= set(df.columns):
        return df
    if (parent := _PARENT_TABLES[name]) not in tables:
        return df.withColumns(
            {c: F.lit(None).cast(PARTITION_COLUMN_TYPES[c]) for c in partition_cols}
        )
    parent_df = with_partition_columns(tables, parent, tables[parent])
    join_key = primary_key(parent)
    return skew_join(df, parent_df.select(join_key, *partition_cols), join_key, "left")


def prune_to_client_partitions(tables: Tables, client_id: int) -> Tables:
    """Prune other clients' partitions from the fact tables. Rows with a null ``client`` are kept."""
    client_filter = F.isnull("client") | (F.col("client") == client_id)
    return tables.filtering(
        **dict.fromkeys(_written_fact_tables(tables), client_filter)
    )


def filter_client_facts(
    tables: Tables, client_id: int, start: datetime, end: datetime
) -> Tables:
    """Return a client's bundles, and its orders and requests from ``start`` up to ``end``.

    Schemas are unchanged, and the partitions of other clients and months are not read.
    """
    month_filter = F.isnull("month") | F.col("month").between(
        start.date().replace(day=1), end.date()
    )
    monthly_tables = [
        name
        for name in _written_fact_tables(tables)
        if "month" in PARTITION_COLUMNS[name]
    ]
    tables = prune_to_client_partitions(tables, client_id).filtering(
        **dict.fromkeys(monthly_tables, month_filter)
    )
    client_filter = F.col("client_id") == client_id
    facts = {"configs": tables.configs.where(client_filter)}
    for name in _TIME_COLUMNS.keys() & tables.sources.keys():
        facts[name] = tables[name].where(
            client_filter & in_time_range(_TIME_COLUMNS[name], start, end)
        )
    for name, parent in _PARENT_TABLES.items():
        child_df = semi_join(tables[name], facts[parent], primary_key(parent))
        facts[name] = child_df.select(tables[name].columns)
    return Tables(tables.spark, facts)


def _written_fact_tables(tables: Tables) -> list[str]:
    return [
        name
        for name in (*_TIME_COLUMNS, *_PARENT_TABLES)
        if tables.stored(name).folders
    ]
