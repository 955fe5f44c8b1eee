"""Cleaned and joined views of the base tables, shared across jobs."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.functions.catalog import is_active
from cartweave.functions.money import line_total, total
from cartweave.functions.ownership import matches_client, matches_config
from cartweave.functions.shoppers import (
    PRODUCT_PAGE,
    is_accepted_order,
    is_page_type,
    normalize_visitor_id,
)
from cartweave.functions.text import is_non_empty
from cartweave.operators.relational.joins import (
    broadcast_if_small,
    filter_to_partitions,
    join_with_fan_out_limit,
    skew_join,
)
from cartweave.operators.relational.ordering import AvailableIds
from cartweave.settings import JobScope
from cartweave.sources.footers import get_max_primary_key
from cartweave.sources.layouts import prune_to_client_partitions
from cartweave.sources.schemas import FOREIGN_KEYS, CLIENT_ORDER_KEY
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables

PRODUCT_ID_COL = "internal_product_id"
ORDER_ID_COL = "unique_order_id"
VISITOR_KEY = ["client_id", "visitor_id"]
OFFER_KEY = [*VISITOR_KEY, "bundle_id"]


def filter_to_scope(tables: Tables, scope: JobScope) -> Tables:
    """Filter the tables to the configs in scope and apply the feed override, if any.

    Large tables are filtered by literal IDs so that predicate pushdown skips other clients.
    """
    client_id = scope.client_id
    if scope.config_id is not None:
        in_scope = matches_config(scope.config_id)
        tables = tables.replacing(configs=tables.configs.where(in_scope)).filtering(
            bundles=in_scope
        )
        if client_id is None and (config := tables.configs.first()):
            client_id = config["client_id"]
    if client_id is not None:
        in_scope = matches_client(client_id)
        tables = tables.filtering(
            configs=in_scope, sale_orders=in_scope, bundle_requests=in_scope
        )
        tables = prune_to_client_partitions(tables, client_id)
    if scope.feed_id is not None:
        feed_id = F.lit(scope.feed_id).cast("long")
        tables = tables.replacing(configs=tables.configs.withColumn("feed_id", feed_id))
    return tables


def filter_to_clients(
    df: DataFrame, reference_df: DataFrame, client_id: int | None = None
) -> DataFrame:
    """Filter to ``client_id``, or else to the clients in ``reference_df``, pruning other partitions."""
    if client_id is not None:
        return df.where(matches_client(client_id))
    return filter_to_partitions(
        df, materialize(reference_df.select("client_id").distinct())
    )


def build_config_from_ids(spark: SparkSession, **ids: int) -> DataFrame:
    """Build a single-row substitute for ``configs`` when the caller supplies every required ID."""
    return spark.range(1).select(
        [F.lit(id_).cast("long").alias(name) for name, id_ in ids.items()]
    )


def get_available_ids(tables: Tables, table: str) -> AvailableIds:
    """Return the positive IDs above a table's maximum, excluding any that child rows reference.

    Skipping these prevents new rows from being linked to the orphaned children of deleted rows.
    Reads only file footers and the child row groups that reference such an ID.
    """
    referenced_ids = [
        tables[foreign_key.child].select(foreign_key.column)
        for foreign_key in FOREIGN_KEYS
        if foreign_key.parent == table
        and not foreign_key.optional
        and foreign_key.child in tables
    ]
    max_id = max(get_max_primary_key(tables, table), 0)
    return AvailableIds(
        max_id, reduce(DataFrame.union, referenced_ids) if referenced_ids else None
    )


def select_config_columns(configs: DataFrame, *columns: str) -> DataFrame:
    """Select ``config_id`` and the given columns, with a broadcast hint if the result is small."""
    return broadcast_if_small(configs.select("config_id", *columns))


def members(bundle_items: DataFrame) -> DataFrame:
    """Return each bundle's distinct, non-null member IDs."""
    return bundle_items.where(F.col(PRODUCT_ID_COL).isNotNull()).distinct()


def get_active_members(bundles: DataFrame, bundle_items: DataFrame) -> DataFrame:
    """Return the distinct members of active bundles, with each bundle's config ID."""
    active_bundles = bundles.where(is_active()).select("bundle_id", "config_id")
    return skew_join(members(bundle_items), active_bundles, "bundle_id")


def get_bundled_products(bundles: DataFrame, bundle_items: DataFrame) -> DataFrame:
    """Return the distinct products in each config's bundles, including inactive bundles."""
    bundle_configs = bundles.select("bundle_id", "config_id")
    return (
        skew_join(bundle_items, bundle_configs, "bundle_id")
        .select("config_id", PRODUCT_ID_COL)
        .distinct()
    )


def get_tracked_bundles(tables: Tables) -> DataFrame:
    """Return the checkout tracking rows, enriched with each bundle's config and client IDs."""
    config_clients = select_config_columns(tables.configs, "client_id")
    bundle_configs = tables.bundles.select("bundle_id", "config_id").join(
        config_clients, "config_id"
    )
    return skew_join(tables.bundle_orders, bundle_configs, "bundle_id")


def get_bundle_checkouts(tables: Tables) -> DataFrame:
    """Return the distinct pairs of shop order and tracked bundle."""
    return (
        get_tracked_bundles(tables)
        .select(*CLIENT_ORDER_KEY, "bundle_id")
        .dropna()
        .distinct()
    )


def compute_basket_totals(order_items: DataFrame) -> DataFrame:
    """Compute each order's ``line_count`` and ``basket_total`` (null if every line total is null)."""
    return order_items.groupBy(ORDER_ID_COL).agg(
        F.count("*").alias("line_count"), total(line_total()).alias("basket_total")
    )


def compute_basket_totals_for_orders(
    orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Run :func:`compute_basket_totals` for the given stored orders, filtering before aggregating."""
    return compute_basket_totals(
        order_items.join(orders.select(ORDER_ID_COL), ORDER_ID_COL, "left_semi")
    )


def get_sold_products(
    sale_orders: DataFrame, order_items: DataFrame, *order_columns: str
) -> DataFrame:
    """Return the distinct shop product IDs of each accepted order, with the order's client ID."""
    orders = sale_orders.where(is_accepted_order()).select(
        ORDER_ID_COL, "client_id", *order_columns
    )
    line_items = order_items.where(F.col("product_id").isNotNull()).select(
        ORDER_ID_COL, "product_id"
    )
    return skew_join(line_items.distinct(), orders, ORDER_ID_COL)


def get_product_views(requests: DataFrame) -> DataFrame:
    """Return product page requests from known shops, with unsplit ``product_ids`` as ``product_id``."""
    has_required_ids = F.col("client_id").isNotNull() & F.col("product_ids").isNotNull()
    views = requests.where(is_page_type(PRODUCT_PAGE) & has_required_ids)
    return views.withColumnRenamed("product_ids", "product_id")


def get_visitor_requests(requests: DataFrame) -> DataFrame:
    """Return requests with a known shop and visitor, adding a lowercase ``visitor_id``."""
    identified_requests = requests.where(
        F.col("client_id").isNotNull() & is_non_empty("client_visitor_id")
    )
    return identified_requests.withColumn(
        "visitor_id", F.lower("client_visitor_id")
    ).drop("client_visitor_id")


def get_visitor_orders(sale_orders: DataFrame) -> DataFrame:
    """Return orders with a known visitor, normalizing ``visitor_id`` to lowercase."""
    identified_orders = sale_orders.where(is_non_empty("visitor_id"))
    return identified_orders.withColumn(
        "visitor_id", normalize_visitor_id("visitor_id")
    )


def get_last_order_times(sale_orders: DataFrame) -> DataFrame:
    """Return each known visitor's latest order time as ``last_order``."""
    return (
        get_visitor_orders(sale_orders)
        .groupBy(VISITOR_KEY)
        .agg(F.max("order_time").alias("last_order"))
    )


def get_bundle_purchases(
    sale_orders: DataFrame, tracked_bundles: DataFrame, offers: DataFrame
) -> DataFrame:
    """Return tracked bundle purchases with their visitor and order time, for matching to ``offers``."""
    orders = get_visitor_orders(sale_orders).select(
        *VISITOR_KEY, "client_order_id", "order_time"
    )
    return join_with_fan_out_limit(
        orders, tracked_bundles, CLIENT_ORDER_KEY, offers.select(OFFER_KEY)
    )
