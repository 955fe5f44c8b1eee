"""Market basket analysis and graph queries over orders and bundles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.operators import basket_mining, networks
from cartweave.plans import bundles as jobs
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import dry_run


def mine_frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequent itemsets of two or three products staged for each config."""
    output_tables = dry_run(spark, data_dir, jobs.mine_frequent_itemsets)
    mined_itemsets = output_tables.itemsets.join(
        output_tables.configs, "config_id", "left_semi"
    )
    return mined_itemsets.select(
        "config_id", "frequent_item_set", "item_count", "purchase_count"
    )


def mine_and_publish_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bundles created or refreshed directly from the order history."""
    mined_bundles = dry_run(
        spark, data_dir, jobs.mine_and_publish_bundles
    ).mined_bundles
    members = F.col("frequent_item_set").alias("members")
    return mined_bundles.select(
        "config_id", members, "action", "bundle_id", "purchase_count"
    )


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's association rules with their support, confidence and lift."""
    tables = Tables.from_folder(spark, data_dir)
    return basket_mining.mine_association_rules(tables.sale_orders, tables.order_items)


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categories that are purchased together, per client."""
    return basket_mining.compute_category_affinity(Tables.from_folder(spark, data_dir))


def missed_bundle_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders containing all of an active bundle's products, not bought as that bundle."""
    return basket_mining.count_missed_bundle_orders(Tables.from_folder(spark, data_dir))


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the graph of products linked by active bundles."""
    tables = Tables.from_folder(spark, data_dir)
    return networks.find_product_families(tables.bundles, tables.bundle_items)


def product_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by their PageRank in the bundle graph to find those central to cross-selling."""
    tables = Tables.from_folder(spark, data_dir)
    return networks.compute_product_pagerank(tables.bundles, tables.bundle_items)


def shopper_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve visitor ids to shoppers and flag the shoppers who appeared in both cohorts."""
    return networks.resolve_shopper_identities(
        Tables.from_folder(spark, data_dir).sale_orders
    )
