"""Jobs for request log retention, table maintenance and personal data erasure."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.ownership import matches_client
from cartweave.operators import erasure, request_log
from cartweave.operators.entities import ORDER_ID_COL, VISITOR_KEY
from cartweave.operators.relational.changes import union_with_label, truncate
from cartweave.operators.relational.joins import semi_join, anti_join
from cartweave.sources import edits
from cartweave.sources.schemas import FACT_TABLES, STAGING_TABLES
from cartweave.sources.scratch import materialize
from cartweave.sources.warehouse import Run

LIVE_LOG_TABLE = "bundle_requests"
ARCHIVE_TABLE = "archived_requests"

# Default color names for seeding a new installation.
STANDARD_COLORS = (
    "Apricot",
    "Black",
    "Blue",
    "Blue Black",
    "Brown",
    "Dark Blue",
    "Gold",
    "Green",
    "Grey",
    "Ivory",
    "Khaki",
    "Mint Blue",
    "Navy",
    "Navy Blue",
    "Olive Green",
    "Orange Red",
    "Pink",
    "Pink Gold",
    "Platinum",
    "Red",
    "Rose Gold",
    "Silver",
    "Split Leather Black",
    "Split Leather Grey",
    "Violet",
    "White",
    "Wine Red",
)


def purge_anonymous_requests(
    run: Run, client_id: int | None = None, limit: int = 1000
) -> None:
    """Delete each client's ``limit`` latest anonymous requests, recorded in ``purged_batch``."""
    _purge_anonymous_requests(run, LIVE_LOG_TABLE, client_id, limit)


def purge_anonymous_backlog(run: Run, client_id: int | None = None) -> None:
    """Delete all anonymous requests for one or all clients."""
    edits.delete(
        run, LIVE_LOG_TABLE, request_log.is_anonymous() & matches_client(client_id)
    )


def archive_request_log(
    run: Run, before: datetime, client_id: int | None = None
) -> DataFrame:
    """Move requests older than ``before`` to ``archived_requests`` and return the moved rows.

    The archive is partitioned by client and month. If ``client_id`` is omitted, requests without a
    client are archived too.
    """
    should_archive = request_log.is_older_than(before)
    if client_id is not None:
        should_archive &= matches_client(client_id)
    archived = run.tables[LIVE_LOG_TABLE].where(should_archive)
    run.append(ARCHIVE_TABLE, archived)
    edits.delete(run, LIVE_LOG_TABLE, should_archive)
    return archived


def maintain_request_log(
    run: Run, before: datetime, client_id: int | None = None, limit: int = 1000
) -> None:
    """Ingest new log files, archive requests older than ``before``, and purge one archive batch.

    Files are ingested in full, even in a single-client run. ``log_upkeep`` summarizes the run.
    """
    pending = run.tables.stored(LIVE_LOG_TABLE).waiting()
    received = pending.rows if pending else truncate(run.tables[LIVE_LOG_TABLE])
    archived = archive_request_log(run, before, client_id)
    _ingest_pending_inputs(run, LIVE_LOG_TABLE)
    batch = _purge_anonymous_requests(run, ARCHIVE_TABLE, client_id, limit)
    run.replace(
        "log_upkeep", request_log.summarize_log_maintenance(received, archived, batch)
    )


def store_facts_by_client(run: Run) -> None:
    """Ingest pending orders, requests and bundles into their client and month partitions.

    Single-client jobs can then use partition pruning, whereas pending files must all be scanned.
    """
    for name in FACT_TABLES:
        _ingest_pending_inputs(run, name)


def erase_lapsed_customers(run: Run, before: datetime) -> None:
    """Delete customers whose last order is older than ``before`` and anonymize their activity.

    All orders and requests are retained, including archived ones. ``erasure_record`` gets one row
    per customer. Model predictions for these customers and their visitors are deleted, as are the
    copies of their orders in ``merged_orders``. The original values remain in input files,
    unreferenced folders and streaming tables until those are deleted.
    """
    tables = run.tables
    orders = run.tables.sale_orders
    lapsed = materialize(
        erasure.find_lapsed_customers(tables.shop_customers, orders, before)
    )
    visitors = materialize(erasure.get_customer_visitors(lapsed, orders))
    log_tables = [name for name in (LIVE_LOG_TABLE, ARCHIVE_TABLE) if name in tables]
    requests = union_with_label(
        {name: tables[name] for name in log_tables}, label="log"
    )
    run.append("erasure_record", erasure.erasure_record(lapsed, visitors, requests))
    customers_to_delete = lapsed.withColumnRenamed("customer_id", "id")
    run.replace(
        "shop_customers", anti_join(tables.shop_customers, customers_to_delete, "id")
    )
    edits.replace_partitions(
        run,
        "sale_orders",
        holding=lambda df: semi_join(df, lapsed, "customer_id"),
        by=lambda df: erasure.anonymize_orders(df, lapsed),
    )
    for name in log_tables:
        edits.replace_partitions(
            run,
            name,
            holding=lambda df: erasure.flag_requests_for_erasure(df, visitors).where(
                "is_erased"
            ),
            by=lambda df: erasure.anonymize_requests(df, visitors),
        )
    derived_tables = {
        "customer_recommendations": (lapsed, "customer_id"),
        "customer_segments": (lapsed, "customer_id"),
        "bundle_uptake": (visitors, VISITOR_KEY),
        "merged_orders": (semi_join(orders, lapsed, "customer_id"), ORDER_ID_COL),
    }
    for name, (keys_to_delete, join_key) in derived_tables.items():
        if name in tables:
            edits.delete_keys(run, name, keys_to_delete, join_key)


def seed_colors(run: Run, names: Sequence[str] = STANDARD_COLORS) -> None:
    """Append color names to the ``colors`` dimension without deduplicating."""
    colors = run.tables.spark.range(1).select(
        F.explode(F.lit(list(names))).alias("option_text")
    )
    run.append("colors", colors)


def compact_table(run: Run, table: str) -> None:
    """Compact a table's small files into evenly sized ones, preserving its partition layout."""
    run.replace(table, run.tables[table].hint("rebalance"))


def clear_staging(run: Run) -> None:
    """Truncate the staged orders and order lines for all clients."""
    for staging_table in STAGING_TABLES:
        run.replace(staging_table, truncate(run.tables[staging_table]))


def _ingest_pending_inputs(run: Run, table: str) -> None:
    if run.tables.stored(table).waiting():
        run.append(table, run.claim_inputs(table))


def _purge_anonymous_requests(
    run: Run, table: str, client_id: int | None, limit: int
) -> DataFrame:
    requests_to_purge = request_log.select_purge_batch(
        run.tables[table], limit, client_id
    )
    batch = run.replace("purged_batch", requests_to_purge)
    edits.replace_partitions(
        run,
        table,
        holding=lambda df: request_log.get_purged_rows(df, batch, client_id),
        by=lambda df: request_log.apply_purge(df, batch),
    )
    return batch
