"""Queries on the validation, ingestion and repair of uploaded orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.operators import audits
from cartweave.operators.entities import ORDER_ID_COL
from cartweave.operators.relational.ordering import get_max_id
from cartweave.plans import orders as jobs
from cartweave.sources.schemas import CLIENT_ORDER_KEY, primary_key
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import dry_run


def validate_staged_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged order's validation result, from the clean and quarantine tables."""
    after = dry_run(spark, data_dir, jobs.validate_staged_uploads)
    valid_orders = after.clean_orders.withColumn("verdict", F.lit(audits.VERDICT_OK))
    return valid_orders.unionByName(after.quarantined_orders).select(
        "id", *CLIENT_ORDER_KEY, "verdict"
    )


def unknown_staged_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new staged emails under both plain and null-aware anti join semantics."""
    tables = Tables.from_folder(spark, data_dir)
    return audits.flag_new_emails(tables.staged_orders, tables.shop_customers)


def ingest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers inserted from staging."""
    return _get_inserted_rows(
        dry_run(spark, data_dir, jobs.ingest_customers), data_dir, "shop_customers"
    )


def ingest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders inserted from staging for existing customers."""
    return _get_inserted_rows(
        dry_run(spark, data_dir, jobs.ingest_orders), data_dir, "sale_orders"
    )


def ingest_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the line items inserted from staging for existing orders."""
    return _get_inserted_rows(
        dry_run(spark, data_dir, jobs.ingest_order_items), data_dir, "order_items"
    )


def ingest_bulk_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a per-client summary of the rows that the bulk load inserts and drops."""
    return dry_run(spark, data_dir, jobs.ingest_bulk_orders).load_summary


def merge_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its merge action after upserting the staged orders."""
    after = dry_run(spark, data_dir, jobs.merge_staged_orders)
    changes = after.merged_orders.select(ORDER_ID_COL, "action", "staged_id")
    return after.sale_orders.join(changes, ORDER_ID_COL, "left").select(
        F.coalesce("action", F.lit("kept")).alias("action"),
        F.coalesce("staged_id", ORDER_ID_COL).alias("origin_id"),
        ORDER_ID_COL,
        "customer_id",
        *CLIENT_ORDER_KEY,
        "order_status",
        "order_amount",
        "order_time",
        "discount_amount",
    )


def remove_reloaded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows deleted when deduplicating orders that were loaded more than once."""
    return dry_run(spark, data_dir, jobs.remove_reloaded_orders).removed_orders


def merge_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate and order counts per surviving customer after merging customers by email."""
    after = dry_run(spark, data_dir, jobs.merge_duplicate_customers)
    by_survivor = after.merged_customers.groupBy(
        F.col("survivor_id").alias("customer_id")
    )
    return (
        by_survivor.agg(F.count("*").alias("duplicates"))
        .join(after.sale_orders.groupBy("customer_id").count(), "customer_id", "left")
        .select("customer_id", "duplicates", F.zeroifnull("count").alias("order_count"))
    )


def reconcile_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose amount does not reconcile with line items, discount, tax and shipping."""
    tables = Tables.from_folder(spark, data_dir)
    return audits.find_unbalanced_orders(tables.sale_orders, tables.order_items)


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report orphaned foreign keys left by loads, clones and deletes."""
    return audits.check_referential_integrity(Tables.from_folder(spark, data_dir))


def _get_inserted_rows(after: Tables, data_dir: str, table_name: str) -> DataFrame:
    before = Tables.from_folder(after.spark, data_dir)
    previous_max_id = get_max_id(before[table_name].select(primary_key(table_name)))
    return after[table_name].where(F.col(primary_key(table_name)) > previous_max_id)
