"""Bundle lifecycle queries: itemset staging, generation, cloning, maintenance and retirement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.operators import (
    audits,
    bundle_generation,
    bundle_upkeep,
    itemsets,
    substitutes,
)
from cartweave.operators.entities import PRODUCT_ID_COL, get_available_ids
from cartweave.operators.relational.changes import update_rows
from cartweave.operators.relational.joins import flag_matches
from cartweave.plans import bundles as jobs
from cartweave.queries.season import AS_OF
from cartweave.settings import GenerationSettings
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import Warehouse, dry_run

# Config of the client that requires every bundle member to be sellable.
STRICT_CONFIG_ID = 27


def prune_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged itemsets that meet the frequency and size thresholds for a bundle."""
    return itemsets.prune_itemsets(Tables.from_folder(spark, data_dir).itemsets)


def bundle_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's signature, the string key used to match itemsets to it."""
    tables = Tables.from_folder(spark, data_dir)
    signatures = itemsets.bundle_signatures(tables.bundle_items)
    bundles_with_signatures = tables.bundles.join(signatures, "bundle_id")
    return bundles_with_signatures.select("bundle_id", "config_id", "signature")


def match_existing_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all staged itemsets, unpruned, tagging those that match an existing bundle."""
    tables = Tables.from_folder(spark, data_dir)
    return itemsets.match_existing_bundles(
        tables.itemsets, tables.bundles, tables.bundle_items
    )


def match_staged_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged itemsets after running the job that prunes and tags them."""
    return dry_run(spark, data_dir, jobs.match_staged_itemsets).itemsets


def apply_config_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged itemsets after applying the sellable-members rule to the strict config."""
    tables = Tables.from_folder(spark, data_dir)
    rules = {STRICT_CONFIG_ID: itemsets.make_sellable_members_rule(tables.products)}
    return itemsets.apply_config_rules(tables.itemsets, rules)


def explode_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the staged itemsets into members and flag those that exist in the catalog."""
    tables = Tables.from_folder(spark, data_dir)
    itemset_members = itemsets.explode_itemsets(tables.itemsets)
    flagged_members = flag_matches(
        itemset_members, tables.products, PRODUCT_ID_COL, "in_catalog"
    )
    return flagged_members.select(*itemset_members.columns, "in_catalog")


def score_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase count that each staged itemset would be assigned as a bundle."""
    tables = Tables.from_folder(spark, data_dir)
    return itemsets.score_itemsets(tables.itemsets, tables).select(
        "fbp_id", "anchor_id", "score"
    )


def refresh_matched_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing bundles with the updates from bundle generation applied."""
    tables = Tables.from_folder(spark, data_dir)
    scored_itemsets = itemsets.score_itemsets(tables.itemsets, tables)
    updates = bundle_generation.build_bundle_updates(
        scored_itemsets, GenerationSettings.bundle_type, AS_OF
    )
    return update_rows(tables.bundles, updates, ["bundle_id", "config_id"])


def create_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bundles that generation would insert, each with its source itemset."""
    tables = Tables.from_folder(spark, data_dir)
    scored_itemsets = itemsets.score_itemsets(
        tables.itemsets.dropna(subset="config_id"), tables
    )
    available_ids = get_available_ids(tables, "bundles")
    return bundle_generation.build_bundles_from_itemsets(
        scored_itemsets, GenerationSettings.bundle_type, available_ids
    )


def generate_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bundle and the action applied to it after upserting the staged itemsets as is."""
    return _summarize_generated_catalog(
        dry_run(spark, data_dir, jobs.generate_bundles, run_time=AS_OF)
    )


def refresh_bundle_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bundle after pruning, matching and upserting the staged itemsets."""
    warehouse = Warehouse.scratch(spark, data_dir)
    return _summarize_generated_catalog(
        jobs.refresh_bundle_catalog(warehouse, "rehearsal", AS_OF)
    )


def publish_recommendation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recommendations that change after generating bundles from the staged itemsets."""
    output_tables = dry_run(
        spark, data_dir, jobs.publish_recommendation_changes, run_time=AS_OF
    )
    return output_tables.recommendation_changes.drop("version")


def clone_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bundles cloned to each target config, with members mapped to that config's feed."""
    output_tables = dry_run(spark, data_dir, jobs.clone_bundles)
    clone_mapping = output_tables.cloned_bundles.select("bundle_id", "source_bundle_id")
    cloned_items = output_tables.bundle_items.join(
        clone_mapping, "bundle_id", "left_semi"
    )
    return _with_member_signatures(
        output_tables.bundles.join(clone_mapping, "bundle_id"), cloned_items
    ).select(
        "config_id",
        "source_bundle_id",
        "bundle_id",
        "bundle_type_id",
        "product_count",
        "purchase_count",
        "status_code",
        "member_count",
        "members",
    )


def feed_catalog_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing, added and repriced products in each clone target's feed versus its source."""
    tables = Tables.from_folder(spark, data_dir)
    return bundle_generation.diff_feed_catalogs(tables.configs, tables.products)


def merge_twin_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate bundle after deduplication, with the id of the surviving bundle."""
    output_tables = dry_run(spark, data_dir, jobs.merge_twin_bundles)
    survivor_mapping = output_tables.merged_twins.select("bundle_id", "survivor_id")
    return output_tables.bundles.join(survivor_mapping, "bundle_id").select(
        output_tables.merged_twins.columns
    )


def recount_bundle_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's purchase count (its ranking weight), recomputed from actual orders."""
    output_tables = dry_run(spark, data_dir, jobs.recount_bundle_purchases)
    purchase_counts = output_tables.bundles.select(
        "bundle_id", "purchase_count", "last_action_date"
    )
    return flag_matches(
        purchase_counts, output_tables.recounted_bundles, "bundle_id", "recounted"
    )


def retire_unsellable_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bundles deactivated for having fewer than two sellable products."""
    return dry_run(
        spark, data_dir, jobs.retire_unsellable_bundles, run_time=AS_OF
    ).retired_bundles


def substitute_bundle_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closest sellable substitute for each unsellable member of an active bundle."""
    return substitutes.member_substitutes(Tables.from_folder(spark, data_dir))


def subsumed_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active bundles whose members are a strict subset of another bundle's."""
    tables = Tables.from_folder(spark, data_dir)
    return bundle_upkeep.find_subsumed_bundles(tables.bundles, tables.bundle_items)


def similar_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of near-duplicate active bundles, which compete for the same page."""
    tables = Tables.from_folder(spark, data_dir)
    return bundle_upkeep.find_similar_bundles(tables.bundles, tables.bundle_items)


def offer_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each client was served inactive, unknown or other clients' bundles."""
    return audits.audit_offer_validity(Tables.from_folder(spark, data_dir))


def _summarize_generated_catalog(output_tables: Tables) -> DataFrame:
    changes = output_tables.generated_bundles.select("bundle_id", "action", "fbp_id")
    catalog = output_tables.bundles.join(changes, "bundle_id", "left")
    return _with_member_signatures(catalog, output_tables.bundle_items).select(
        F.coalesce("action", F.lit("kept")).alias("action"),
        F.coalesce("fbp_id", "bundle_id").alias("origin_id"),
        *output_tables.bundles.columns,
        "members",
    )


def _with_member_signatures(bundles: DataFrame, bundle_items: DataFrame) -> DataFrame:
    signatures = itemsets.bundle_signatures(bundle_items).withColumnRenamed(
        "signature", "members"
    )
    return bundles.join(signatures, "bundle_id", "left").fillna(
        {"members": "", "member_count": 0}
    )
