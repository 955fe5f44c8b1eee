"""Load staged uploads into customers, orders and order items, and find duplicates from repeated loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.money import line_total, coalesce_zero, sum_or_zero
from cartweave.functions.ownership import matches_client
from cartweave.functions.text import replace_double_spaces, is_non_empty
from cartweave.operators.entities import ORDER_ID_COL, compute_basket_totals_for_orders
from cartweave.operators.relational.changes import union_with_label
from cartweave.operators.relational.joins import anti_join, skew_join
from cartweave.operators.relational.ordering import (
    AvailableIds,
    assign_surrogate_keys,
    get_latest_per_key,
)
from cartweave.sources.schemas import LINE_ITEM_COLUMNS, ORDER_COLUMNS, CLIENT_ORDER_KEY
from cartweave.sources.scratch import materialize

# Placeholder customer id for orders with no matching customer.
GUEST_CUSTOMER_ID = 0


def with_email_key(df: DataFrame) -> DataFrame:
    """Add ``email_key``, the lowercased email used as a join key."""
    return df.withColumn("email_key", F.lower("email"))


def build_new_customers(
    staged_orders: DataFrame,
    customers: DataFrame,
    ids: AvailableIds,
    client_id: int | None = None,
) -> DataFrame:
    """Build a customer for each new email from its latest staged row, assigning ids in email order.

    Customers are shared, so the latest row is selected across all clients. If it belongs to another
    client, that client's load creates the customer. The result keeps the row's ``client_id``.
    """
    candidates = staged_orders.where(F.col("email").isNotNull())
    candidates = candidates.select(
        "id", "client_id", "email", "name", "first_name", "last_name"
    )
    latest = get_latest_per_key(with_email_key(candidates), "email_key", "id").where(
        matches_client(client_id)
    )
    new_customers = anti_join(latest, with_email_key(customers), "email_key").drop("id")
    cleaned = new_customers.withColumn("name", replace_double_spaces("name"))
    return assign_surrogate_keys(cleaned, "id", ids, ["email_key"]).drop("email_key")


def build_new_orders(
    staged_orders: DataFrame,
    customers: DataFrame,
    ids: AvailableIds,
    client_id: int | None = None,
) -> DataFrame:
    """Join staged orders to every customer with the same email, assigning ids in arrival order.

    Exact duplicates within the batch are removed. Previously loaded orders are added again.
    """
    staged = with_email_key(staged_orders.where(matches_client(client_id)))
    customer_lookup = with_email_key(customers).select(
        "email_key", F.col("id").alias("customer_id")
    )
    orders = (
        skew_join(staged, customer_lookup, "email_key", "left")
        .fillna({"customer_id": GUEST_CUSTOMER_ID})
        .groupBy("customer_id", *ORDER_COLUMNS)
        .agg(F.min("id").alias("arrival"))
    )
    return assign_surrogate_keys(
        orders, ORDER_ID_COL, ids, ["arrival", "customer_id"]
    ).drop("arrival")


def build_new_order_items(
    staged_items: DataFrame,
    sale_orders: DataFrame,
    ids: AvailableIds,
    client_id: int | None = None,
) -> DataFrame:
    """Join each distinct staged line item to every order with the same client order key.

    Line items inherit their order's ``client_id`` and ``order_time``. Their ids only need to be
    unused, so they are assigned per partition, sorted by order id, without a global sort.
    """
    line_items = staged_items.where(matches_client(client_id)).distinct()
    joined = skew_join(
        line_items,
        sale_orders.select(ORDER_ID_COL, *CLIENT_ORDER_KEY, "order_time"),
        CLIENT_ORDER_KEY,
    )
    joined = joined.select(ORDER_ID_COL, *LINE_ITEM_COLUMNS, "client_id", "order_time")
    return assign_surrogate_keys(joined.sortWithinPartitions(ORDER_ID_COL), "id", ids)


def orphan_lines(
    staged_items: DataFrame, sale_orders: DataFrame, client_id: int | None = None
) -> DataFrame:
    """Return the distinct staged line items that have no matching order."""
    line_items = staged_items.where(matches_client(client_id))
    return anti_join(line_items, sale_orders, CLIENT_ORDER_KEY).distinct()


def load_summary(
    customers: DataFrame,
    orders: DataFrame,
    line_items: DataFrame,
    orphan_items: DataFrame,
) -> DataFrame:
    """Summarize a load per client: customers, orders and line items added, and orphans dropped."""
    dfs_by_kind = {
        "customer": customers.select("client_id"),
        "order": orders.select("client_id", "customer_id"),
        "line": line_items.select("client_id", "product_price", "quantity"),
        "orphan": orphan_items.select("client_id"),
    }
    events = union_with_label(dfs_by_kind, label="kind")
    kind = F.col("kind")
    return events.groupBy("client_id").agg(
        F.count_if(kind == "customer").alias("customers_added"),
        F.count_if(kind == "order").alias("orders_added"),
        F.count_if(F.col("customer_id") == GUEST_CUSTOMER_ID).alias("guest_orders"),
        F.count_if(kind == "line").alias("lines_added"),
        sum_or_zero(line_total()).alias("line_value"),
        F.count_if(kind == "orphan").alias("orphan_lines"),
    )


def get_latest_uploads(staged_orders: DataFrame) -> DataFrame:
    """Return the latest staged row per client order key, ignoring rows with a null key column."""
    return get_latest_per_key(
        staged_orders.dropna(subset=CLIENT_ORDER_KEY), CLIENT_ORDER_KEY, "id"
    )


def find_changed_orders(uploads: DataFrame, sale_orders: DataFrame) -> DataFrame:
    """Return the loaded orders that differ from their latest upload, with the uploaded values."""
    order_values = F.struct(*ORDER_COLUMNS)
    return (
        skew_join(
            sale_orders,
            uploads.select(*CLIENT_ORDER_KEY, order_values.alias("upload")),
            CLIENT_ORDER_KEY,
        )
        .where(order_values != F.col("upload"))
        .select(ORDER_ID_COL, "upload.*")
    )


def build_order_inserts(
    uploads: DataFrame, sale_orders: DataFrame, customers: DataFrame, ids: AvailableIds
) -> DataFrame:
    """Build orders from uploads not yet loaded, each linked to the oldest customer with its email."""
    customer_lookup = (
        with_email_key(customers)
        .groupBy("email_key")
        .agg(F.min("id").alias("customer_id"))
    )
    new_uploads = with_email_key(anti_join(uploads, sale_orders, CLIENT_ORDER_KEY))
    orders = (
        skew_join(new_uploads, customer_lookup, "email_key", "left")
        .fillna({"customer_id": GUEST_CUSTOMER_ID})
        .select(F.col("id").alias("staged_id"), "customer_id", *ORDER_COLUMNS)
    )
    return assign_surrogate_keys(orders, ORDER_ID_COL, ids, ["staged_id"])


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Map each duplicate ``customer_id`` to ``survivor_id``, the oldest customer with its email.

    Loading joins an order to every customer with its email, so duplicate customers duplicate orders.
    """
    emails = with_email_key(customers).select(
        "email_key", F.col("id").alias("customer_id")
    )
    survivors = emails.groupBy("email_key").agg(
        F.min("customer_id").alias("survivor_id")
    )
    id_mapping = skew_join(emails, survivors, "email_key").drop("email_key")
    return id_mapping.where(F.col("customer_id") != F.col("survivor_id"))


def find_duplicate_orders(sale_orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Return each duplicate order with its line count, its value and the id of the order to keep."""
    keyed_orders = sale_orders.where(is_non_empty("client_order_id"))
    originals = (
        keyed_orders.groupBy(CLIENT_ORDER_KEY)
        .agg(F.min(ORDER_ID_COL).alias("kept_order_id"), F.count("*").alias("loads"))
        .where(F.col("loads") > 1)
    )
    duplicates = materialize(
        skew_join(keyed_orders, originals, CLIENT_ORDER_KEY)
        .where(F.col(ORDER_ID_COL) != F.col("kept_order_id"))
        .select(ORDER_ID_COL, "client_id", "kept_order_id")
    )
    return duplicates.join(
        compute_basket_totals_for_orders(duplicates, order_items), ORDER_ID_COL, "left"
    ).select(
        *duplicates.columns,
        coalesce_zero("line_count").alias("lines_removed"),
        coalesce_zero("basket_total").alias("value_removed"),
    )
