"""Jobs that create, refresh and retire bundles."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.catalog import INACTIVE
from cartweave.functions.ownership import matches_config
from cartweave.functions.times import audit_time
from cartweave.operators import (
    basket_mining,
    bundle_generation,
    bundle_upkeep,
    itemsets,
)
from cartweave.operators.entities import (
    get_available_ids,
    build_config_from_ids,
    filter_to_scope,
)
from cartweave.operators.recommendations import recommendation_changes
from cartweave.operators.relational.changes import union_with_label
from cartweave.operators.relational.ordering import assign_surrogate_keys
from cartweave.plans.reporting import publish_recommendations
from cartweave.settings import (
    CrossSellSettings,
    GenerationSettings,
    ItemsetLimits,
    JobScope,
)
from cartweave.sources import edits
from cartweave.sources.layouts import with_partition_columns
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import Run, Warehouse

_MINED_ITEMSET_KEY = ["config_id", "frequent_item_set"]


def mine_frequent_itemsets(
    run: Run, config_id: int | None = None, limits: ItemsetLimits = ItemsetLimits()
) -> None:
    """Mine frequent itemsets from orders into ``itemsets``, replacing the configs' earlier rows."""
    tables = filter_to_scope(run.tables, JobScope(config_id=config_id))
    has_staged = "itemsets" in tables
    ids = get_available_ids(tables, "itemsets") if has_staged else 0
    mined = basket_mining.mine_itemsets(tables, limits)
    if has_staged:
        edits.delete_configs(run, "itemsets", tables.configs)
    run.append(
        "itemsets", assign_surrogate_keys(mined, "fbp_id", ids, _MINED_ITEMSET_KEY)
    )


def match_staged_itemsets(
    run: Run,
    config_id: int | None = None,
    limits: ItemsetLimits = ItemsetLimits(),
    rules: Mapping[int, itemsets.ItemsetRule] | None = None,
) -> None:
    """Prune the staged itemsets, tag those that match existing bundles, and apply config rules.

    If a rule raises, the error propagates and the staged itemsets are left unchanged.
    """
    scoped_tables = filter_to_scope(run.tables, JobScope(config_id=config_id))
    scoped_rules = {
        rule_config_id: rule
        for rule_config_id, rule in (rules or {}).items()
        if config_id in (None, rule_config_id)
    }

    def prune_and_match(staged: DataFrame) -> DataFrame:
        pruned = itemsets.prune_itemsets(
            staged.select(scoped_tables.itemsets.columns), limits
        )
        tagged = itemsets.match_existing_bundles(
            pruned, scoped_tables.bundles, scoped_tables.bundle_items
        )
        return (
            itemsets.apply_config_rules(materialize(tagged), scoped_rules)
            if scoped_rules
            else tagged
        )

    if config_id is None:
        run.replace("itemsets", prune_and_match(scoped_tables.itemsets))
    else:
        needs_rewrite = matches_config(config_id) | itemsets.is_pruned(limits)
        edits.replace_partitions(
            run,
            "itemsets",
            lambda staged: staged.where(needs_rewrite),
            by=prune_and_match,
        )


def generate_bundles(
    run: Run,
    run_time: datetime | None = None,
    config_id: int | None = None,
    generation: GenerationSettings = GenerationSettings(),
) -> None:
    """Upsert a bundle for each staged itemset, then delete the processed itemsets.

    New bundles are appended, and existing ones are rewritten only for clients with a refreshed
    bundle. ``generated_bundles`` records each bundle's ``action``, plus the itemset of new bundles.
    """
    upsert_itemsets(
        run.tables.itemsets.where(matches_config(config_id)), run, run_time, generation
    )
    edits.delete(run, "itemsets", matches_config(config_id), few_stay=config_id is None)


def upsert_itemsets(
    staged: DataFrame,
    run: Run,
    run_time: datetime | None,
    generation: GenerationSettings,
) -> None:
    """Run the upsert step of :func:`generate_bundles` on the given itemsets."""
    tables = run.tables
    bundle_type = generation.bundle_type
    scored = materialize(itemsets.score_itemsets(staged, tables, generation))
    updates = bundle_generation.build_bundle_updates(scored, bundle_type, run_time)
    ids = get_available_ids(tables, "bundles")
    created = bundle_generation.build_bundles_from_itemsets(scored, bundle_type, ids)

    join_key = ["bundle_id", "config_id"]
    refreshed = updates.join(tables.bundles, join_key, "left_semi")
    actions = {"refreshed": refreshed, "created": created}
    changes = run.replace(
        "generated_bundles", union_with_label(actions, label="action")
    )
    _publish_bundles(run, changes, refreshed_columns=updates.columns)


def refresh_bundle_catalog(
    warehouse: Warehouse,
    run_id: str,
    /,
    run_time: datetime | None = None,
    config_id: int | None = None,
    limits: ItemsetLimits = ItemsetLimits(),
    generation: GenerationSettings = GenerationSettings(),
    rules: Mapping[int, itemsets.ItemsetRule] | None = None,
) -> Tables:
    """Match the staged itemsets, then generate bundles from them, committing after each stage.

    Resubmitting with the same run id resumes from the unfinished stage. Itemsets that arrived
    after the first stage are matched before they are used.
    """
    warehouse.execute(
        match_staged_itemsets, run_id, config_id=config_id, limits=limits, rules=rules
    )

    def generate_matched(run: Run, **kwargs) -> None:
        pending = run.tables.stored("itemsets").waiting()
        if pending and not pending.rows.where(matches_config(config_id)).isEmpty():
            match_staged_itemsets(run, config_id, limits, rules)
        generate_bundles(run, **kwargs)

    return warehouse.execute(
        generate_matched,
        run_id,
        run_time=run_time,
        config_id=config_id,
        generation=generation,
    )


def publish_recommendation_changes(
    run: Run,
    run_time: datetime | None = None,
    config_id: int | None = None,
    limits: ItemsetLimits = ItemsetLimits(),
    generation: GenerationSettings = GenerationSettings(),
    rules: CrossSellSettings = CrossSellSettings(),
) -> None:
    """Update ``top_recommendations`` from the staged itemsets and export the changes.

    Changes are appended to ``recommendation_changes`` with the run's ``version``, so a client that
    applies them in version order stays in sync with the serving table.
    """
    if "top_recommendations" not in run.tables:
        publish_recommendations(run, rules=rules)
    previous = run.tables.top_recommendations.where(matches_config(config_id))
    match_staged_itemsets(run, config_id, limits)
    generate_bundles(run, run_time, config_id, generation)
    current = publish_recommendations(run, JobScope(config_id=config_id), rules)
    version = F.lit(run.version).cast("long").alias("version")
    run.append(
        "recommendation_changes",
        recommendation_changes(previous, current).select("*", version),
    )


def mine_and_publish_bundles(
    run: Run,
    config_id: int | None = None,
    limits: ItemsetLimits = ItemsetLimits(),
    bundle_type: int = GenerationSettings.bundle_type,
) -> None:
    """Mine frequent itemsets and upsert each as an active bundle, weighted by purchase count.

    ``mined_bundles`` records the ``action`` taken for each itemset.
    """
    tables = filter_to_scope(run.tables, JobScope(config_id=config_id))
    mined = basket_mining.mine_itemsets(tables, limits)
    matched = bundle_generation.match_mined_itemsets(
        mined, tables.bundles, tables.bundle_items
    )
    bundle_rows = materialize(
        bundle_generation.add_mined_bundle_values(matched, bundle_type)
    )
    unmatched = bundle_rows.where(F.isnull("bundle_id")).drop("bundle_id")
    ids = get_available_ids(run.tables, "bundles")
    actions = {
        "refreshed": bundle_rows.where(F.isnotnull("bundle_id")),
        "created": assign_surrogate_keys(
            unmatched, "bundle_id", ids, _MINED_ITEMSET_KEY
        ),
    }
    changes = run.replace("mined_bundles", union_with_label(actions, label="action"))
    _publish_bundles(
        run, changes, refreshed_columns=bundle_rows.drop("frequent_item_set").columns
    )


def clone_bundles(
    run: Run,
    config_id: int | None = None,
    source_config_id: int | None = None,
    feed_id: int | None = None,
) -> None:
    """Copy the active bundles of a source config to a target config, using the target's feed.

    By default, every config that has a source is a target; ``config_id`` selects a single one. If
    ``source_config_id`` and ``feed_id`` are also given, ``configs`` is not read. ``cloned_bundles``
    records the source of each clone.
    """
    tables = run.tables
    ids = {
        "config_id": config_id,
        "source_config_id": source_config_id,
        "feed_id": feed_id,
    }
    if source_config_id is None and feed_id is None:
        targets = tables.configs.where(matches_config(config_id))
    elif None in ids.values():
        raise ValueError("give config_id, source_config_id and feed_id together")
    else:
        targets = build_config_from_ids(tables.spark, **ids)
    ids = get_available_ids(tables, "bundles")
    clones = bundle_generation.cloned_bundles(tables.bundles, targets, ids)
    clones = run.replace("cloned_bundles", clones)
    members = bundle_generation.clone_bundle_members(
        clones, tables.bundle_items, tables.products
    )
    _append_bundles(run, clones, members)


def merge_twin_bundles(run: Run, config_id: int | None = None) -> None:
    """Deactivate duplicate bundles, keeping the oldest, and record them in ``merged_twins``."""
    scoped_tables = filter_to_scope(run.tables, JobScope(config_id=config_id))
    updates = run.replace(
        "merged_twins",
        bundle_upkeep.build_duplicate_bundle_updates(
            scoped_tables.bundles, scoped_tables.bundle_items
        ),
    )
    _update_bundles(
        run, updates.select("bundle_id", "status_code", "purchase_count"), scoped_tables
    )


def recount_bundle_purchases(run: Run, config_id: int | None = None) -> None:
    """Reweight purchased bundles by actual orders and record them in ``recounted_bundles``."""
    scoped_tables = filter_to_scope(run.tables, JobScope(config_id=config_id))
    recounts = run.replace(
        "recounted_bundles", bundle_upkeep.recount_purchases(scoped_tables)
    )
    _update_bundles(run, recounts, scoped_tables)


def retire_unsellable_bundles(
    run: Run, run_time: datetime | None = None, config_id: int | None = None
) -> None:
    """Deactivate bundles with fewer than two sellable products, recorded in ``retired_bundles``."""
    scoped_tables = filter_to_scope(run.tables, JobScope(config_id=config_id))
    unsellable = bundle_upkeep.find_unsellable_bundles(
        scoped_tables.bundles, scoped_tables.bundle_items, scoped_tables.products
    )
    retired = run.replace("retired_bundles", unsellable).select("bundle_id")
    values = {"status_code": F.lit(INACTIVE), "last_action_date": audit_time(run_time)}
    _update_bundles(run, retired.withColumns(values), scoped_tables)


def _update_bundles(
    run: Run, changes: DataFrame, scoped_tables: Tables | None = None
) -> None:
    edits.update(run, "bundles", changes, "bundle_id", scoped_tables)


def _append_bundles(run: Run, bundles: DataFrame, members: DataFrame) -> None:
    """Append bundles and members. Members carry their config, so partitioning reads no bundles."""
    run.append("bundles", bundles)
    run.append("bundle_items", with_partition_columns(run.tables, "bundles", members))


def _publish_bundles(
    run: Run, changes: DataFrame, refreshed_columns: list[str]
) -> None:
    refreshed = changes.where(F.col("action") == "refreshed").select(refreshed_columns)
    created = changes.where(F.col("action") == "created")
    _update_bundles(run, refreshed)
    _append_bundles(run, created, bundle_generation.get_itemset_members(created))
