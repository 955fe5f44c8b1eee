"""Ad hoc queries on orders, customers and staged uploads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.functions.money import line_total, coalesce_zero, order_discount, total
from cartweave.functions.shoppers import is_accepted_order
from cartweave.functions.text import replace_double_spaces, contains_ignore_case
from cartweave.functions.times import business_date, day_label
from cartweave.operators import ingestion
from cartweave.operators.entities import ORDER_ID_COL, compute_basket_totals
from cartweave.operators.relational.changes import (
    delete_where,
    insert_rows,
    union_with_label,
    upsert_rows,
)
from cartweave.operators.relational.joins import skew_join
from cartweave.operators.relational.ordering import (
    assign_surrogate_keys,
    get_latest_per_key,
)
from cartweave.plans import maintenance
from cartweave.queries.season import EXPERIMENT
from cartweave.sources.schemas import (
    LINE_ITEM_COLUMNS,
    CLIENT_ORDER_KEY,
    STAGING_TABLES,
)
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import dry_run


def largest_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 orders by amount."""
    orders = _orders(spark, data_dir).select(
        ORDER_ID_COL, "client_id", "order_amount", "currency_code"
    )
    return orders.orderBy(F.desc("order_amount"), ORDER_ID_COL).limit(100)


def unaccepted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with a non-null status that does not count as a sale."""
    return (
        _orders(spark, data_dir)
        .where(~is_accepted_order())
        .select(ORDER_ID_COL, "client_id", "order_status")
    )


def uncanceled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders except canceled ones. Orders with a null status are kept."""
    return delete_where(_orders(spark, data_dir), F.lower("order_status") == "canceled")


def order_surcharges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's tax and shipping amounts, with nulls replaced by 0."""
    charge_cols = (
        coalesce_zero(col_name).alias(col_name)
        for col_name in ("tax_amount", "shipping_amount")
    )
    return _orders(spark, data_dir).select(ORDER_ID_COL, *charge_cols)


def discount_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's total discount and its count of orders with a negative discount."""
    by_client = _orders(spark, data_dir).groupBy("client_id")
    negative_count = F.count_if(F.col("discount_amount") < 0).alias("negative_orders")
    return by_client.agg(
        total(order_discount()).alias("total_discount"), negative_count
    )


def revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum accepted order revenue by client and currency. Other reports ignore the currency."""
    by_currency = (
        _orders(spark, data_dir)
        .where(is_accepted_order())
        .groupBy("client_id", "currency_code")
    )
    return by_currency.agg(total("order_amount").alias("revenue"))


def orders_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count and day label for each calendar day."""
    by_day = _orders(spark, data_dir).groupBy(
        F.to_date("order_time").alias("order_date")
    )
    return by_day.agg(
        day_label("order_date").alias("day_label"), F.count("*").alias("order_count")
    )


def orders_past_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose business date is the day after their stored date."""
    orders = _orders(spark, data_dir).withColumn(
        "order_date", business_date("order_time")
    )
    next_day_orders = orders.where(F.col("order_date") > F.to_date("order_time"))
    return next_day_orders.select(ORDER_ID_COL, "order_time", "order_date")


def order_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every order with its customer's email, or null if no customer matches."""
    tables = Tables.from_folder(spark, data_dir)
    emails = tables.shop_customers.select(F.col("id").alias("customer_id"), "email")
    orders = tables.sale_orders.join(emails, "customer_id", "left")
    return orders.select(ORDER_ID_COL, "customer_id", "email")


def customer_order_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer with their order count across all clients."""
    tables = Tables.from_folder(spark, data_dir)
    order_counts = tables.sale_orders.groupBy(F.col("customer_id").alias("id")).count()
    customers = tables.shop_customers.join(order_counts, "id", "left")
    return customers.select("id", "email", coalesce_zero("count").alias("order_count"))


def untidy_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored names with double spaces, and the form ingestion now normalizes them to."""
    customers = Tables.from_folder(spark, data_dir).shop_customers
    normalized = customers.select(
        "id", "name", replace_double_spaces("name").alias("tidy_name")
    )
    return normalized.where(F.col("name") != F.col("tidy_name"))


def mailing_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest name per lowercased email. Staged uploads override stored customers."""

    def get_latest_names(df: DataFrame) -> DataFrame:
        contacts = df.select("id", F.lower("email").alias("email"), "name").dropna(
            subset="email"
        )
        return get_latest_per_key(contacts, "email", "id").drop("id")

    tables = Tables.from_folder(spark, data_dir)
    existing = get_latest_names(tables.shop_customers)
    staged = get_latest_names(tables.staged_orders)
    return upsert_rows(existing, staged, "email")


def order_line_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total for each line item."""
    line_items = Tables.from_folder(spark, data_dir).order_items
    return line_items.select(
        F.col("id").alias("line_id"), ORDER_ID_COL, line_total().alias("line_total")
    )


def order_line_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's min and max line id. A wide range indicates lines were added later."""
    by_order = Tables.from_folder(spark, data_dir).order_items.groupBy(ORDER_ID_COL)
    return by_order.agg(
        F.min("id").alias("first_line_id"), F.max("id").alias("last_line_id")
    )


def brand_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line items whose product name contains the experiment's brand, ignoring case."""
    line_items = Tables.from_folder(spark, data_dir).order_items
    brand_items = line_items.where(
        contains_ignore_case("product_name", EXPERIMENT.brand)
    )
    return brand_items.select("id", ORDER_ID_COL, "product_name")


def above_average_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return baskets whose total exceeds the client's average basket total."""
    tables = Tables.from_folder(spark, data_dir)
    basket_totals = compute_basket_totals(tables.order_items).join(
        tables.sale_orders, ORDER_ID_COL
    )
    baskets = materialize(
        basket_totals.select("client_id", ORDER_ID_COL, "basket_total")
    )
    client_totals = baskets.groupBy("client_id").agg(
        total("basket_total").alias("shop_total"),
        F.count("basket_total").alias("baskets"),
    )
    is_above_average = F.col("basket_total") * F.col("baskets") > F.col("shop_total")
    return (
        skew_join(baskets, client_totals, "client_id")
        .where(is_above_average)
        .select(baskets.columns)
    )


def loaded_and_staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union loaded and staged orders. Staged orders have no order or customer id yet."""
    tables = Tables.from_folder(spark, data_dir)
    return insert_rows(tables.sale_orders, tables.staged_orders)


def loaded_and_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union loaded and staged line items, labeling each with its ``stage``."""
    tables = Tables.from_folder(spark, data_dir)
    line_items = union_with_label(
        {"loaded": tables.order_items, "staged": tables.staged_items}, "stage"
    )
    return line_items.select("stage", *LINE_ITEM_COLUMNS)


def latest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest staged version of each client order."""
    return ingestion.get_latest_uploads(
        Tables.from_folder(spark, data_dir).staged_orders
    )


def distinct_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged line items with exact duplicates removed."""
    return Tables.from_folder(spark, data_dir).staged_items.distinct()


def numbered_staged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign deterministic surrogate keys to distinct staged line items, which have no key."""
    line_items = distinct_staged_lines(spark, data_dir)
    return assign_surrogate_keys(
        line_items, "line_number", 0, [*CLIENT_ORDER_KEY, *LINE_ITEM_COLUMNS]
    )


def cleared_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staging table's row count before and after staging is cleared."""
    snapshots = {
        "before": Tables.from_folder(spark, data_dir),
        "after": dry_run(spark, data_dir, maintenance.clear_staging),
    }

    def count_rows(name: str) -> DataFrame:
        df = union_with_label(
            {state: tables[name].select() for state, tables in snapshots.items()},
            "state",
        )
        return df.agg(
            *(
                F.count_if(df.state == state).alias(f"rows_{state}")
                for state in snapshots
            )
        )

    counts = union_with_label(
        {name: count_rows(name) for name in STAGING_TABLES}, "staging_table"
    )
    return counts.select("staging_table", "rows_before", "rows_after")


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables.from_folder(spark, data_dir).sale_orders
