"""Cart-level cross-sell recommendations and backtesting against historical orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.logic import null_as_false
from cartweave.functions.money import ratio
from cartweave.functions.shoppers import CART_PAGE, is_accepted_order, is_page_type
from cartweave.functions.text import tokens
from cartweave.operators.entities import (
    ORDER_ID_COL,
    PRODUCT_ID_COL,
    select_config_columns,
)
from cartweave.operators.recommendations import rank_partners
from cartweave.operators.relational.joins import skew_join
from cartweave.operators.relational.ordering import top_k_per_group
from cartweave.settings import CrossSellSettings
from cartweave.sources.schemas import CLIENT_PRODUCT_KEY
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables


def recommend_cart_add_ons(
    tables: Tables, settings: CrossSellSettings = CrossSellSettings()
) -> DataFrame:
    """Return the top add-ons for each cart, ranked by how many of its products recommend them.

    Identical carts are deduplicated, so each is scored only once.
    """
    recommendations = (
        _get_recommendations_by_shop_id(tables, settings)
        .groupBy("config_id", *CLIENT_PRODUCT_KEY, "partner_id", "partner_product_id")
        .agg(F.count("*").alias("votes"), F.max("score").alias("score"))
    )
    cart_key = ["client_id", "product_ids"]
    requests = tables.bundle_requests.where(is_page_type(CART_PAGE))
    cart_items = (
        requests.select(cart_key)
        .distinct()
        .withColumn("in_cart", F.array_distinct(tokens("product_ids")))
        .withColumn("product_id", F.explode("in_cart"))
    )
    candidates = (
        skew_join(cart_items, recommendations, CLIENT_PRODUCT_KEY)
        .where(~null_as_false(F.array_contains("in_cart", F.col("partner_product_id"))))
        .groupBy("config_id", *cart_key, "partner_id")
        .agg(F.sum("votes").alias("votes"), F.max("score").alias("score"))
    )
    order_by = [F.desc("votes"), F.desc("score"), "partner_id"]
    top_add_ons = top_k_per_group(
        candidates, ["config_id", *cart_key], order_by, settings.partners
    )
    return skew_join(requests, top_add_ons, cart_key).select(
        "config_id",
        F.col("id").alias("request_id"),
        "rank",
        "partner_id",
        "votes",
        "score",
    )


def compute_recommendation_hit_rate(
    tables: Tables, settings: CrossSellSettings = CrossSellSettings()
) -> DataFrame:
    """Compute hit rate at ``k`` per config: how often an order has a top-k partner of its first product.

    Only accepted orders with at least two distinct products are included.
    """
    order_pairs = materialize(_get_first_product_pairs(tables))
    recommendations = materialize(
        _get_recommendations_by_shop_id(tables, settings)
        .groupBy("config_id", *CLIENT_PRODUCT_KEY, "partner_product_id")
        .agg(F.min("rank").alias("rank"))
    )
    first_product_counts = order_pairs.groupBy(CLIENT_PRODUCT_KEY).agg(
        F.count_distinct(ORDER_ID_COL).alias("orders")
    )
    order_counts = first_product_counts.groupBy("client_id").agg(
        F.sum("orders").alias("order_count")
    )
    covered_counts = (
        first_product_counts.join(
            recommendations.select("config_id", *CLIENT_PRODUCT_KEY).distinct(),
            CLIENT_PRODUCT_KEY,
        )
        .groupBy("config_id")
        .agg(F.sum("orders").alias("covered_orders"))
    )
    max_k = F.lit(settings.partners)
    hit_counts = (
        skew_join(
            order_pairs, recommendations, [*CLIENT_PRODUCT_KEY, "partner_product_id"]
        )
        .groupBy("config_id", ORDER_ID_COL)
        .agg(F.min("rank").alias("best_rank"))
        .withColumn("k", F.explode(F.sequence("best_rank", max_k)))
        .groupBy("config_id", "k")
        .agg(F.count("*").alias("hit_orders"))
    )
    return (
        tables.configs.withColumn("k", F.explode(F.sequence(F.lit(1), max_k)))
        .join(order_counts, "client_id", "left")
        .join(covered_counts, "config_id", "left")
        .join(hit_counts, ["config_id", "k"], "left")
        .select("config_id", "k", "order_count", "covered_orders", "hit_orders")
        .fillna(0)
        .withColumn("hit_rate", ratio(F.col("hit_orders"), F.col("covered_orders")))
    )


def _get_first_product_pairs(tables: Tables) -> DataFrame:
    """Pair each accepted order's first ``product_id`` with its others, as ``partner_product_id``."""
    line_items = tables.order_items.where(F.isnotnull("product_id"))
    accepted_orders = tables.sale_orders.where(is_accepted_order()).select(
        ORDER_ID_COL, "client_id"
    )
    first_products = line_items.groupBy(ORDER_ID_COL).agg(
        F.min_by("product_id", "id").alias("product_id")
    )
    partner_products = line_items.select(
        ORDER_ID_COL, F.col("product_id").alias("partner_product_id")
    )
    pairs = skew_join(
        partner_products,
        first_products.join(accepted_orders, ORDER_ID_COL),
        ORDER_ID_COL,
    )
    return pairs.where(F.col("partner_product_id") != F.col("product_id"))


def _get_recommendations_by_shop_id(
    tables: Tables, settings: CrossSellSettings
) -> DataFrame:
    """Return ranked partners with the client and shop product ids used by orders and requests."""
    id_mapping = tables.products.select(PRODUCT_ID_COL, "product_id")
    anchors = id_mapping.toDF("anchor_id", "product_id")
    partners = id_mapping.toDF("partner_id", "partner_product_id")
    ranked = rank_partners(tables, settings).join(anchors, "anchor_id")
    clients = select_config_columns(tables.configs, "client_id")
    return skew_join(ranked, partners, "partner_id").join(clients, "config_id")
