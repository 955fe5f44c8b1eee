"""Graph analysis of products linked by bundles and visitors linked by customers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.shoppers import CONTROL, assign_cohort, has_customer
from cartweave.operators.entities import (
    PRODUCT_ID_COL,
    VISITOR_KEY,
    get_active_members,
    get_visitor_orders,
)
from cartweave.operators.relational.graphs import connected_components, count_neighbours
from cartweave.operators.relational.joins import skew_join
from cartweave.operators.relational.pagerank import pagerank
from cartweave.settings import CONTROL_SUFFIXES
from cartweave.sources.scratch import materialize


def find_product_families(bundles: DataFrame, bundle_items: DataFrame) -> DataFrame:
    """Group each config's products into families: connected components of the active bundle graph."""
    return (
        connected_components(_build_bundle_graph(bundles, bundle_items))
        .select("scope", "node", "component", "component_size")
        .toDF("config_id", PRODUCT_ID_COL, "family_id", "family_size")
    )


def compute_product_pagerank(
    bundles: DataFrame,
    bundle_items: DataFrame,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Compute each product's PageRank and neighbour count in its config's active bundle graph."""
    graph = _build_bundle_graph(bundles, bundle_items)
    return (
        pagerank(graph, iterations, damping)
        .join(count_neighbours(graph), ["scope", "node"])
        .select("scope", "node", "neighbours", "pagerank")
        .toDF("config_id", PRODUCT_ID_COL, "neighbours", "pagerank")
    )


def resolve_shopper_identities(
    sale_orders: DataFrame, control_suffixes: Sequence[str] = CONTROL_SUFFIXES
) -> DataFrame:
    """Map each client's visitors to shoppers: connected components of the visitor-customer graph.

    A shopper flagged ``in_both_cohorts`` was exposed to both variants and contaminates the experiment.
    """
    edges = get_visitor_orders(sale_orders.where(has_customer())).select(
        *VISITOR_KEY, "customer_id"
    )
    graph = materialize(edges.distinct().toDF("scope", "group", "node"))
    representative_customers = graph.groupBy("scope", "group").agg(
        F.min("node").alias("node")
    )
    visitors = materialize(
        skew_join(
            representative_customers, connected_components(graph), ["scope", "node"]
        )
        .select("scope", "group", "component", "component_size")
        .toDF(*VISITOR_KEY, "shopper_id", "customers")
    )
    is_control = assign_cohort("visitor_id", control_suffixes) == CONTROL
    shopper_key = ["client_id", "shopper_id"]
    shopper_stats = visitors.groupBy(shopper_key).agg(
        F.count("*").alias("visitors"),
        (F.bool_or(is_control) & F.bool_or(~is_control)).alias("in_both_cohorts"),
    )
    enriched = skew_join(visitors, shopper_stats, shopper_key)
    return enriched.select(*visitors.columns, "visitors", "in_both_cohorts")


def _build_bundle_graph(bundles: DataFrame, bundle_items: DataFrame) -> DataFrame:
    memberships = get_active_members(bundles, bundle_items).select(
        "config_id", "bundle_id", PRODUCT_ID_COL
    )
    return materialize(memberships.toDF("scope", "group", "node"))
