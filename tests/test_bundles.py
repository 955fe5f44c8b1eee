"""Tests for bundle generation from itemsets and bundle maintenance, with hand-computed results."""

import pytest

from cartweave.operators import itemsets
from cartweave.plans import bundles as jobs
from cartweave.queries import bundles
from cartweave.settings import GenerationSettings
from tests.support.results import column, collect_tables, rows
from tests.support.shop import CONFIG, NOON, line


def members(tables, bundle_id):
    return column(
        tables.bundle_items.where(f"bundle_id = {bundle_id}"), "internal_product_id"
    )


def test_pruning_keeps_itemsets_with_null_counts(shop):
    cases = [
        (4, 1, 2),
        (4, None, 2),
        (4, 2, 3),
        (17, 2, 3),
        (17, 2, None),
        (None, 2, 3),
    ]
    for fbp_id, (config_id, purchase_count, item_count) in enumerate(cases):
        shop.itemset(
            fbp_id,
            "1,2",
            config_id=config_id,
            purchase_count=purchase_count,
            item_count=item_count,
        )
    assert column(shop.ask(bundles.prune_itemsets), "fbp_id") == [1, 2, 4, 5]


def test_matching_requires_exact_signature_and_picks_oldest_duplicate(shop):
    shop.bundle(8, [10, 2])
    shop.bundle(7, [10, None, 2], status_code=0)
    shop.bundle(6, [2, 10, 10])
    shop.bundle(5, [-1, 0])
    expected_matches = {"2,10": 7, "2,10,10": 6, "-1,0": 5}
    unmatched_signatures = ["10,2", "2,10,", "2, 10", "02,10", "2,x,10", "", None]
    for fbp_id, signature in enumerate([*expected_matches, *unmatched_signatures]):
        shop.itemset(fbp_id, signature, existing_bundle_id=99)
    staged_df = shop.ask(bundles.match_staged_itemsets)
    actual = rows(staged_df, "frequent_item_set", "existing_bundle_id")
    assert dict(actual) == expected_matches | dict.fromkeys(unmatched_signatures, 99)


def test_matching_one_config_skips_other_configs_and_their_rules(shop):
    for config_id in (CONFIG, 101):
        shop.bundle(config_id, [1, 2], config_id=config_id)
        shop.itemset(config_id, "1,2", config_id=config_id)
    shop.itemset(1, "3,4")
    drop_unmatched_rules = dict.fromkeys([CONFIG, 101], lambda df: df.dropna())
    tables = shop.run(
        jobs.match_staged_itemsets, config_id=CONFIG, rules=drop_unmatched_rules
    )
    assert rows(tables.itemsets, "fbp_id", "existing_bundle_id") == [
        (CONFIG, CONFIG),
        (101, None),
    ]


def test_failing_rule_leaves_itemsets_unchanged(shop):
    shop.itemset(1, "1,2", purchase_count=1)
    warehouse = shop.warehouse()

    def failing_rule(_):
        raise ValueError("no such brand")

    with pytest.raises(ValueError, match="no such brand"):
        warehouse.execute(
            jobs.match_staged_itemsets, "test", rules={CONFIG: failing_rule}
        )
    assert column(warehouse.tables().itemsets, "fbp_id") == [1]


def test_sellable_members_rule_filters_invalid_itemsets(shop):
    shop.products(1, 2)
    shop.products(3, excluded_config_ids=[CONFIG])
    for fbp_id, signature in enumerate(["1,2", "1,3", "1,2,99", "1,1", ""]):
        shop.itemset(fbp_id, signature)
    tables = shop.tables()
    assert column(
        itemsets.make_sellable_members_rule(tables.products)(tables.itemsets), "fbp_id"
    ) == [0]


def test_generation_refreshes_and_creates_bundles_from_pre_run_snapshot(shop):
    shop.products(*range(1, 7))
    shop.bundle(1, [1, 2], purchase_count=10, status_code=0)
    shop.bundle(2, [3, 4], purchase_count=20)
    shop.bundle(3, [5, 6], purchase_count=30, bundle_type_id=13)
    shop.bundle(4, [1, 99], purchase_count=40, config_id=101)
    shop.itemset(1, "1,2", existing_bundle_id=1)
    shop.itemset(2, "3,4", existing_bundle_id=2)
    shop.itemset(3, "5,6", existing_bundle_id=3)
    shop.itemset(4, "1,3", existing_bundle_id=4)
    shop.itemset(5, "1,4,4,x", existing_bundle_id=0)
    shop.itemset(6, ",1,5")
    catalog_df = shop.ask(bundles.generate_bundles)
    assert rows(
        catalog_df, "bundle_id", "action", "purchase_count", "status_code", "members"
    ) == [
        (1, "refreshed", 15, 1, "1,2"),
        (2, "refreshed", 25, 1, "3,4"),
        (3, "kept", 30, 1, "5,6"),
        (4, "kept", 40, 1, "1,99"),
        (5, "created", None, 1, "5,6"),
        (6, "created", 15, 1, "1,4,4"),
        (7, "created", 15, 1, "1,5"),
    ]


def test_generation_for_one_config_consumes_only_its_itemsets_and_updates_timestamp(
    shop,
):
    shop.products(1, 2)
    shop.bundle(1, [1, 2])
    shop.itemset(1, "1,2", existing_bundle_id=1)
    shop.itemset(2, "1,2", config_id=101)
    shop.itemset(3, "1,2", config_id=None)
    settings = GenerationSettings(bundle_type=8, increment=100)
    tables = shop.run(jobs.generate_bundles, config_id=CONFIG, generation=settings)
    assert column(tables.itemsets, "fbp_id") == [2, 3]
    (bundle,) = tables.bundles.collect()
    assert (bundle.bundle_type_id, bundle.purchase_count) == (8, 101)
    assert bundle.last_action_date > NOON


def test_new_bundle_does_not_reuse_id_of_orphaned_bundle_items(shop):
    shop.bundle(1, [1, 2])
    shop.add("bundle_items", bundle_id=2, internal_product_id=77)
    shop.itemset(1, "3,4")
    tables = shop.run(jobs.generate_bundles)
    assert column(tables.bundles, "bundle_id") == [1, 3]
    assert members(tables, 3) == [3, 4]


def test_outlier_bundle_id_does_not_affect_id_allocation(shop):
    shop.bundle(1, [1, 2])
    shop.checkout(1, bundle_id=2**63 - 1)
    shop.itemset(1, "3,4")
    assert column(shop.run(jobs.generate_bundles).bundles, "bundle_id") == [1, 2]


def test_clone_drops_unmatched_members_but_preserves_product_count(shop):
    shop.products(1, 2, 3)
    shop.products(11, 12, feed_id=11, product_id="P1")
    shop.bundle(1, [1, 1, 2, 3])
    shop.bundle(2, [2, 3])
    shop.bundle(3, [1, 2], status_code=0)
    tables = shop.run(
        jobs.clone_bundles, config_id=101, source_config_id=CONFIG, feed_id=11
    )
    clones_df = tables.bundles.where("config_id = 101")
    assert rows(clones_df, "bundle_id", "product_count") == [(4, 4), (5, 2)]
    assert (members(tables, 4), members(tables, 5)) == ([11, 12], [])


def test_clone_from_source_config_requires_target_config(shop):
    with pytest.raises(ValueError, match="config_id"):
        shop.run(jobs.clone_bundles, source_config_id=CONFIG)


def test_mining_one_config_replaces_only_its_staged_itemsets(shop):
    shop.config(101)
    shop.products(2, 10)
    shop.itemset(1, "7,8")
    shop.itemset(2, "8,9", config_id=101)
    for order_id in (1, 2):
        shop.order(order_id, line(10), line(2), line(2))
    tables = shop.run(jobs.mine_frequent_itemsets, config_id=CONFIG)
    assert rows(tables.itemsets) == [
        (2, 101, "8,9", 2, 2, None),
        (3, CONFIG, "2,10", 2, 2, None),
    ]


def test_mined_bundle_ids_start_after_max_id_across_all_configs(shop):
    shop.products(1, 2)
    shop.bundle(50, [], config_id=101)
    for order_id in (1, 2):
        shop.order(order_id, line(1), line(2))
    tables = shop.run(jobs.mine_and_publish_bundles, config_id=CONFIG)
    assert rows(tables.bundles) == [
        (50, 101, 1, 0, 1, 1, None),
        (51, CONFIG, 5, 2, 2, 1, None),
    ]
    assert members(tables, 51) == [1, 2]


@pytest.mark.parametrize(
    "job",
    [
        jobs.match_staged_itemsets,
        jobs.mine_and_publish_bundles,
        jobs.merge_twin_bundles,
        jobs.recount_bundle_purchases,
        jobs.retire_unsellable_bundles,
    ],
)
def test_job_is_idempotent(shop, job):
    shop.products(1, 2, 3)
    shop.bundle(1, [1, 2], purchase_count=7)
    shop.bundle(2, [2, 1, 1], purchase_count=9)
    shop.bundle(3, [3, 99])
    shop.itemset(1, "1,2")
    shop.checkout(1, 1)
    for order_id in (1, 2):
        shop.order(order_id, line(1), line(2), line(3))
    warehouse = shop.warehouse()
    table_names = ["bundles", "bundle_items", "itemsets"]
    initial_state = collect_tables(warehouse.tables(), table_names)
    first_run_state = collect_tables(warehouse.execute(job, "first"), table_names)
    assert first_run_state != initial_state
    assert (
        collect_tables(warehouse.execute(job, "second"), table_names) == first_run_state
    )


def test_substitute_is_closest_priced_product_not_already_in_bundle(shop):
    shop.products(1, price=10, product_status=0, category_ids=[1, 1, 2, None])
    shop.products(2, product_status=0, category_ids=[None])
    for product, price in {3: 10, 4: 11, 5: 9, 7: 12, 8: 8}.items():
        shop.products(product, price=price)
    shop.products(6, price=99, special_price=8, category_ids=[2])
    shop.products(9, excluded_config_ids=[CONFIG])
    shop.products(10, feed_id=11)
    shop.bundle(1, [1, 1, 2, 3, 4, 5])
    shop.bundle(2, [1, 4])
    shop.bundle(3, [1], status_code=0)
    actual = rows(shop.ask(bundles.substitute_bundle_members).drop("config_id"))
    assert actual == [(1, 1, 6, -2), (1, 2, None, None), (2, 1, 3, 0)]
