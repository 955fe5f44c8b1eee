"""Market basket analysis using exact counts over the accepted orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.catalog import is_active
from cartweave.functions.text import format_id_list
from cartweave.operators.bundle_upkeep import MIN_BUNDLE_SIZE
from cartweave.operators.entities import (
    ORDER_ID_COL,
    PRODUCT_ID_COL,
    select_config_columns,
    get_sold_products,
)
from cartweave.operators.itemsets import is_oversized
from cartweave.operators.relational.cooccurrence import (
    mine_frequent_sets,
    compute_pair_statistics,
)
from cartweave.operators.relational.joins import skew_join
from cartweave.operators.relational.sets import containment_join, fingerprint
from cartweave.settings import ItemsetLimits
from cartweave.sources.schemas import CLIENT_PRODUCT_KEY
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables


def mine_itemsets(
    tables: Tables, limits: ItemsetLimits = ItemsetLimits(), max_size: int = 3
) -> DataFrame:
    """Mine frequent itemsets over the products in each config's feed.

    Configs that share a client and feed have the same baskets, which are mined only once.
    """
    catalog_key = ["client_id", "feed_id"]
    configs = select_config_columns(tables.configs, *catalog_key)
    items = (
        tables.products.drop("client_id")
        .join(configs, "feed_id")
        .groupBy(*catalog_key, "product_id")
        .agg(F.min(PRODUCT_ID_COL).alias("item"))
    )
    sold_products = get_sold_products(
        tables.sale_orders, tables.order_items
    ).withColumnRenamed(ORDER_ID_COL, "basket")
    baskets = materialize(
        skew_join(sold_products, items, CLIENT_PRODUCT_KEY).select(
            *catalog_key, "basket", "item"
        )
    )
    return (
        mine_frequent_sets(baskets, catalog_key, limits.min_support, max_size)
        .join(configs, catalog_key)
        .select(
            "config_id",
            format_id_list(F.col("items")).alias("frequent_item_set"),
            F.size("items").cast("long").alias("item_count"),
            F.col("support").alias("purchase_count"),
        )
        .where(~is_oversized(limits))
    )


def mine_association_rules(
    sale_orders: DataFrame, order_items: DataFrame, min_support: int = 2
) -> DataFrame:
    """Mine pairwise association rules per client, in both directions for each product pair."""
    sold_products = get_sold_products(sale_orders, order_items).select(
        "client_id", ORDER_ID_COL, "product_id"
    )
    baskets = materialize(sold_products.toDF("client_id", "basket", "item"))
    rules = [
        F.struct(
            F.col(f"item_{antecedent}").alias("antecedent"),
            F.col(f"item_{consequent}").alias("consequent"),
            "support",
            (F.col("support") / F.col(f"support_{antecedent}")).alias("confidence"),
        )
        for antecedent, consequent in ("ab", "ba")
    ]
    pairs = compute_pair_statistics(baskets, "client_id", min_support)
    return pairs.select("client_id", F.inline(F.array(rules)), "lift")


def compute_category_affinity(tables: Tables) -> DataFrame:
    """Compute order co-occurrence counts and lift for category pairs, per client."""
    category = F.explode(F.array_compact("category_ids")).alias("item")
    categories = tables.products.select(*CLIENT_PRODUCT_KEY, category).distinct()
    sold_products = get_sold_products(
        tables.sale_orders, tables.order_items
    ).withColumnRenamed(ORDER_ID_COL, "basket")
    baskets = skew_join(sold_products, categories, CLIENT_PRODUCT_KEY).select(
        "client_id", "basket", "item"
    )
    count_columns = ["orders_both", "orders_a", "orders_b"]
    return (
        compute_pair_statistics(
            materialize(baskets.distinct()), "client_id", min_support=1
        )
        .select(
            "client_id", "item_a", "item_b", "support", "support_a", "support_b", "lift"
        )
        .toDF("client_id", "category_a", "category_b", *count_columns, "lift")
    )


def count_missed_bundle_orders(tables: Tables) -> DataFrame:
    """Count the orders containing all of each active bundle's products, and those not tracked for it.

    Identical product sets are deduplicated, so each is matched against the orders only once.
    """
    bundles, product_sets = _get_shop_product_sets(tables)
    sold_products = materialize(
        get_sold_products(tables.sale_orders, tables.order_items)
    )
    baskets = sold_products.select("client_id", ORDER_ID_COL, "product_id").toDF(
        *product_sets.columns
    )
    client_order_ids = tables.sale_orders.select(
        F.col(ORDER_ID_COL).alias("container_id"), "client_order_id"
    )
    containing_orders = materialize(
        skew_join(
            containment_join(product_sets, baskets), client_order_ids, "container_id"
        )
        .groupBy("set_id", "client_order_id")
        .agg(F.count("*").alias("orders"))
    )
    total_counts = containing_orders.groupBy("set_id").agg(
        F.sum("orders").alias("containing_orders")
    )
    checkouts = tables.bundle_orders.select("bundle_id", "client_order_id").distinct()
    tracked_counts = (
        skew_join(checkouts, bundles, "bundle_id")
        .join(containing_orders, ["set_id", "client_order_id"])
        .groupBy("bundle_id")
        .agg(F.sum("orders").alias("tracked"))
    )
    untracked_count = F.col("containing_orders") - F.zeroifnull("tracked")
    return (
        skew_join(bundles, total_counts, "set_id")
        .join(tracked_counts, "bundle_id", "left")
        .select(
            "bundle_id",
            "config_id",
            "containing_orders",
            untracked_count.alias("untracked_orders"),
        )
    )


def _get_shop_product_sets(tables: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the active bundles with the ``set_id`` of their client product ids, and each set's items."""
    config_clients = select_config_columns(tables.configs, "client_id")
    active_bundles = tables.bundles.where(is_active()).join(config_clients, "config_id")
    client_product_ids = tables.products.select(PRODUCT_ID_COL, "product_id").dropna()
    bundle_key = ["client_id", "config_id", "bundle_id"]
    bundle_products = skew_join(
        skew_join(tables.bundle_items, active_bundles, "bundle_id"),
        client_product_ids,
        PRODUCT_ID_COL,
    )
    bundle_products = materialize(
        bundle_products.select(*bundle_key, "product_id").distinct()
    )
    fingerprints = (
        bundle_products.groupBy(bundle_key)
        .agg(fingerprint("product_id").alias("content"), F.count("*").alias("size"))
        .where(F.col("size") >= MIN_BUNDLE_SIZE)
    )
    set_key = ["client_id", "content"]
    set_ids = fingerprints.groupBy(set_key).agg(F.min("bundle_id").alias("set_id"))
    bundles = materialize(
        skew_join(fingerprints, set_ids, set_key).select(*bundle_key, "set_id")
    )
    canonical_bundles = bundles.where(F.col("bundle_id") == F.col("set_id"))
    product_sets = skew_join(bundle_products, canonical_bundles, bundle_key).select(
        "client_id", "set_id", "product_id"
    )
    return bundles, product_sets.toDF("scope", "set_id", "item")
