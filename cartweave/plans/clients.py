"""Client-level jobs: nightly maintenance and offboarding."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.ownership import matches_client
from cartweave.functions.shoppers import has_customer
from cartweave.operators import itemsets, request_log
from cartweave.operators.relational.changes import union_with_label
from cartweave.operators.relational.joins import (
    filter_to_partitions,
    semi_join,
    anti_join,
)
from cartweave.plans.bundles import upsert_itemsets
from cartweave.plans.maintenance import LIVE_LOG_TABLE, purge_anonymous_requests
from cartweave.plans.orders import ingest_bulk_orders
from cartweave.settings import GenerationSettings, ItemsetLimits
from cartweave.sources import edits
from cartweave.sources.layouts import prune_to_client_partitions, with_partition_columns
from cartweave.sources.schemas import primary_key
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import Run

# A table without client_id inherits ownership from the first of these whose primary key it has.
_OWNER_TABLES = ("configs", "bundles", "sale_orders", "products")
_EXPORT_PREFIX = "exports/"
_GROWING_TABLES = ("sale_orders", "order_items", "bundles", "bundle_items")


def run_client_jobs(
    run: Run,
    client_id: int | None = None,
    run_time: datetime | None = None,
    limits: ItemsetLimits = ItemsetLimits(),
    generation: GenerationSettings = GenerationSettings(),
    purge_limit: int = 1000,
) -> None:
    """Ingest uploads, refresh bundles and purge the log for one or all clients in a single run.

    New rows are appended, and only partitions with a refreshed bundle or a purged request are
    rewritten. For other clients, the run reads only the maximum ids and the bundles that compete in
    scoring; their uploads and itemsets stay staged. ``changed_partitions`` records the number of
    changed rows per partition.
    """
    snapshot = run.tables
    ingest_bulk_orders(run, client_id)

    client_tables = (
        snapshot
        if client_id is None
        else prune_to_client_partitions(snapshot, client_id)
    )
    configs = snapshot.configs.where(matches_client(client_id)).select("config_id")
    staged = itemsets.prune_itemsets(
        filter_to_partitions(snapshot.itemsets, configs), limits
    )
    matched = itemsets.match_existing_bundles(
        staged, client_tables.bundles, client_tables.bundle_items
    )
    upsert_itemsets(materialize(matched), run, run_time, generation)
    edits.delete_configs(run, "itemsets", configs)

    purge_anonymous_requests(run, client_id, purge_limit)
    run.replace("changed_partitions", _count_row_changes(run, snapshot, client_id))


def offboard_client(run: Run, client_id: int) -> None:
    """Export a departing client's data to the ``exports/<client>/*`` tables, then delete it.

    A client owns the rows with its ``client_id`` or, in tables without that column, the rows that
    reference its configs, bundles, orders or products. This applies to every table published by a
    job, including reports, predictions, quarantined uploads and job audit records. Streaming
    tables are left unchanged because jobs cannot modify them.

    The client's customers are also exported, but are retained if they have orders with another
    client. Ownership is resolved before anything is deleted, and other clients' partitions are not
    rewritten. A later run appends only newly arrived rows to the export.
    """
    snapshot, exported = run.tables, {}
    client_tables = prune_to_client_partitions(snapshot, client_id)
    direct_tables, parent_by_table = _get_client_owned_tables(snapshot)

    def export_table(name: str, df: DataFrame) -> None:
        run.append(
            get_export_table_name(client_id, name), df.select(snapshot[name].columns)
        )
        exported[name] = run.last_written(get_export_table_name(client_id, name))

    for name in direct_tables:
        export_table(name, client_tables[name].where(matches_client(client_id)))
    configs = exported["configs"].select("config_id")
    for name, parent in parent_by_table.items():
        if parent == "configs":
            export_table(name, filter_to_partitions(client_tables[name], configs))
        else:
            export_table(
                name,
                semi_join(client_tables[name], exported[parent], primary_key(parent)),
            )
    export_table(
        "shop_customers",
        semi_join(
            client_tables.shop_customers, _get_buyer_ids(exported["sale_orders"]), "id"
        ),
    )

    for name in direct_tables:
        edits.delete(run, name, matches_client(client_id))
    for name, parent in parent_by_table.items():
        if parent == "configs":
            edits.delete_configs(run, name, configs, within=client_tables)
        else:
            edits.delete_keys(
                run, name, exported[parent], primary_key(parent), within=client_tables
            )
    retained_customer_ids = _get_buyer_ids(
        snapshot.sale_orders.where(F.col("client_id") != client_id)
    )
    customers_to_delete = anti_join(
        exported["shop_customers"], retained_customer_ids, "id"
    )
    edits.delete_keys(run, "shop_customers", customers_to_delete, "id")


def get_export_table_name(client_id: int, table: str) -> str:
    """Return the name of the export table for an offboarded client's rows of ``table``."""
    return f"{_EXPORT_PREFIX}{client_id}/{table}"


def _get_client_owned_tables(tables: Tables) -> tuple[list[str], dict[str, str]]:
    """Return the tables with ``client_id`` and a child-to-parent table map, parents first."""
    direct_tables, parent_by_table = [], {}
    owner_tables = [name for name in _OWNER_TABLES if name in tables]
    for name in dict.fromkeys([*owner_tables, *tables.sources]):
        if name.startswith(_EXPORT_PREFIX) or tables.stored(name).is_streamed:
            continue
        columns = tables.stored(name).schema.names
        if "client_id" in columns:
            direct_tables.append(name)
        elif parents := [
            parent for parent in owner_tables if primary_key(parent) in columns
        ]:
            parent_by_table[name] = parents[0]
    return direct_tables, parent_by_table


def _get_buyer_ids(sale_orders: DataFrame) -> DataFrame:
    return sale_orders.where(has_customer()).select(F.col("customer_id").alias("id"))


def _count_row_changes(run: Run, snapshot: Tables, client_id: int | None) -> DataFrame:
    """Count the rows added, updated and removed per ``table_name``, ``client`` and ``month``."""
    refreshed = run.tables.generated_bundles.where(F.col("action") == "refreshed")
    purged = request_log.get_purged_rows(
        snapshot[LIVE_LOG_TABLE], run.tables.purged_batch, client_id
    )
    changes_by_type = {
        "added": {name: run.last_written(name) for name in _GROWING_TABLES},
        "updated": {"bundles": with_partition_columns(snapshot, "bundles", refreshed)},
        "removed": {
            LIVE_LOG_TABLE: with_partition_columns(snapshot, LIVE_LOG_TABLE, purged)
        },
    }
    changed_rows = union_with_label(
        {
            change_type: union_with_label(rows_by_table, "table_name")
            for change_type, rows_by_table in changes_by_type.items()
        },
        "change",
    )
    counts = (
        F.count_if(F.col("change") == change_type).alias(f"rows_{change_type}")
        for change_type in changes_by_type
    )
    return changed_rows.groupBy("table_name", "client", "month").agg(*counts)
