"""Jobs that ingest uploaded orders and deduplicate data from earlier loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.ownership import matches_client
from cartweave.operators import audits, ingestion
from cartweave.operators.entities import (
    ORDER_ID_COL,
    get_available_ids,
    filter_to_scope,
    filter_to_clients,
)
from cartweave.operators.relational.changes import union_with_label
from cartweave.operators.relational.joins import anti_join, skew_join
from cartweave.operators.relational.ordering import AvailableIds
from cartweave.settings import JobScope
from cartweave.sources import edits, uploads
from cartweave.sources.footers import get_max_primary_key
from cartweave.sources.layouts import with_partition_columns
from cartweave.sources.schemas import ORDER_COLUMNS, SCHEMAS, STAGING_TABLES
from cartweave.sources.scratch import materialize
from cartweave.sources.warehouse import Run


def load_upload_files(run: Run, folder: str, table: str = "staged_items") -> None:
    """Append the CSV files in a folder to a staging table.

    Malformed records are written to ``<table>_damaged`` with the text that failed to parse.
    """
    records = materialize(
        uploads.read_uploads(run.tables.spark, folder, SCHEMAS[table])
    )
    is_malformed = F.size(uploads.PARSE_ERRORS_COLUMN) > 0
    run.append(table, records.where(~is_malformed))
    run.append(f"{table}_damaged", records.where(is_malformed))


def validate_staged_uploads(run: Run) -> None:
    """Split staged orders into ``clean_orders`` and ``quarantined_orders`` (with a ``verdict``)."""
    validated = materialize(audits.validate_staged_orders(run.tables))
    is_valid = F.col("verdict") == audits.VERDICT_OK
    run.replace("clean_orders", validated.where(is_valid).drop("verdict"))
    run.replace("quarantined_orders", validated.where(~is_valid))


def ingest_customers(run: Run, client_id: int | None = None) -> DataFrame:
    """Append a customer for each new staged email, and return them with their client."""
    staged_orders = run.tables.staged_orders
    existing_customers = run.tables.shop_customers
    ids = AvailableIds(after=get_max_primary_key(run.tables, "shop_customers"))
    customers = ingestion.build_new_customers(
        staged_orders, existing_customers, ids, client_id
    )
    run.append("shop_customers", customers)
    return customers


def ingest_orders(run: Run, client_id: int | None = None) -> DataFrame:
    """Append the staged orders, linked to existing customers, and return the new orders."""
    tables = run.tables
    ids = get_available_ids(tables, "sale_orders")
    orders = ingestion.build_new_orders(
        tables.staged_orders, tables.shop_customers, ids, client_id
    )
    run.append("sale_orders", orders)
    return orders


def ingest_order_items(run: Run, client_id: int | None = None) -> DataFrame:
    """Append the staged lines of already loaded orders, and return them with their client.

    Orders are read only for clients that have staged lines.
    """
    orders = filter_to_clients(
        run.tables.sale_orders, run.tables.staged_items, client_id
    )
    return _append_order_lines(run, orders, client_id)


def ingest_bulk_orders(run: Run, client_id: int | None = None) -> None:
    """Load the staged customers, orders and lines, then clear staging for the loaded clients.

    ``load_summary`` reports what was added for each client.
    """
    staged_lines = run.tables.staged_items
    existing_orders = filter_to_clients(run.tables.sale_orders, staged_lines, client_id)
    new_customers = ingest_customers(run, client_id)
    new_orders = ingest_orders(run, client_id)
    all_orders = existing_orders.unionByName(new_orders)
    new_lines = _append_order_lines(run, all_orders, client_id)
    orphans = ingestion.orphan_lines(staged_lines, all_orders, client_id)
    run.replace(
        "load_summary",
        ingestion.load_summary(new_customers, new_orders, new_lines, orphans),
    )
    for staging_table in STAGING_TABLES:
        edits.delete(
            run, staging_table, matches_client(client_id), few_stay=client_id is None
        )


def merge_staged_orders(run: Run, client_id: int | None = None) -> None:
    """Upsert the staged orders by shop order number, so that a re-uploaded order is updated.

    Only the uploading clients' orders are read, and only month partitions with an updated order are
    rewritten. ``merged_orders`` records the ``action`` taken on each order, plus the staged row for
    inserts.
    """
    tables = run.tables
    latest_uploads = materialize(
        ingestion.get_latest_uploads(
            tables.staged_orders.where(matches_client(client_id))
        )
    )
    existing_orders = filter_to_clients(tables.sale_orders, latest_uploads, client_id)
    ids = get_available_ids(tables, "sale_orders")
    actions = {
        "updated": ingestion.find_changed_orders(latest_uploads, existing_orders),
        "inserted": ingestion.build_order_inserts(
            latest_uploads, existing_orders, tables.shop_customers, ids
        ),
    }
    changes = run.replace("merged_orders", union_with_label(actions, label="action"))
    is_update = F.col("action") == "updated"
    updates = changes.where(is_update).select(ORDER_ID_COL, *ORDER_COLUMNS)
    edits.update(run, "sale_orders", updates, ORDER_ID_COL)
    run.append("sale_orders", changes.where(~is_update))
    if tables.stored("order_items").folders:
        _relocate_order_lines(run, existing_orders, updates)


def merge_duplicate_customers(run: Run) -> None:
    """Merge customers sharing an email into the oldest, and record them in ``merged_customers``."""
    customers = run.tables.shop_customers
    survivor_mapping = run.replace(
        "merged_customers", ingestion.find_duplicate_customers(customers)
    )
    reassigned_orders = skew_join(
        run.tables.sale_orders, survivor_mapping, "customer_id"
    ).select(ORDER_ID_COL, "survivor_id")
    edits.update(
        run,
        "sale_orders",
        materialize(reassigned_orders.toDF(ORDER_ID_COL, "customer_id")),
        ORDER_ID_COL,
    )
    duplicates = survivor_mapping.withColumnRenamed("customer_id", "id")
    run.replace("shop_customers", anti_join(customers, duplicates, "id"))


def remove_reloaded_orders(run: Run, client_id: int | None = None) -> None:
    """Delete later duplicates of each order and their lines, recorded in ``removed_orders``."""
    scoped_tables = filter_to_scope(run.tables, JobScope(client_id=client_id))
    duplicates = ingestion.find_duplicate_orders(
        scoped_tables.sale_orders, scoped_tables.order_items
    )
    removed = run.replace("removed_orders", duplicates)
    for name in ("order_items", "sale_orders"):
        edits.delete_keys(run, name, removed, ORDER_ID_COL, within=scoped_tables)


def _append_order_lines(
    run: Run, orders: DataFrame, client_id: int | None
) -> DataFrame:
    tables = run.tables
    ids = get_available_ids(tables, "order_items")
    lines = ingestion.build_new_order_items(tables.staged_items, orders, ids, client_id)
    run.append("order_items", with_partition_columns(tables, "sale_orders", lines))
    return lines


def _relocate_order_lines(
    run: Run, existing_orders: DataFrame, updated_orders: DataFrame
) -> None:
    """Move the lines of orders whose month changed, since lines are partitioned by order month."""
    with_partitions = (
        with_partition_columns(run.tables, "sale_orders", df)
        for df in (existing_orders, updated_orders)
    )
    old_partitions, new_partitions = (
        df.select(ORDER_ID_COL, "client", "month") for df in with_partitions
    )
    edits.update(
        run,
        "order_items",
        materialize(new_partitions.subtract(old_partitions)),
        ORDER_ID_COL,
    )
