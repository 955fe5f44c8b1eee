"""Test that jobs scoped to one client succeed when another client's files are unreadable."""

import pytest

from cartweave.plans import bundles, clients, maintenance, orders, reporting
from cartweave.settings import CrossSellSettings, JobScope
from tests.support.results import column, corrupt_files, rows
from tests.support.shop import CLIENT, CONFIG, NOON, line
from tests.test_clients import get_rewritten_partitions

OTHER_CLIENT = 2
OTHER_CONFIG = 101
SECOND_CONFIG = 102
REPORTS = [
    "top_recommendations",
    "recommendation_url_report",
    "recommendation_name_report",
    "revenue_coverage_report",
]


def collect_client_rows(tables, table_name, *columns):
    return rows(tables.stored(table_name).written.where(f"client = {CLIENT}"), *columns)


def test_bundle_maintenance_is_scoped_to_one_config(shop, tmp_path):
    shop.config(OTHER_CONFIG, client_id=OTHER_CLIENT)
    shop.config(SECOND_CONFIG)
    shop.products(1, 2)
    client_by_config = {
        CONFIG: CLIENT,
        OTHER_CONFIG: OTHER_CLIENT,
        SECOND_CONFIG: CLIENT,
    }
    for config_id, client_id in client_by_config.items():
        for offset, product_ids in enumerate([[1, 2], [2, 1], [1, 9]]):
            shop.bundle(
                10 * config_id + offset,
                product_ids,
                config_id=config_id,
                purchase_count=7,
            )
        shop.order(config_id, line(1), client_id=client_id)
        shop.checkout(config_id, 10 * config_id)
    warehouse = shop.warehouse()
    before = warehouse.execute(maintenance.store_facts_by_client, "once")
    corrupt_files(tmp_path.glob(f"*/data/*/*/client={OTHER_CLIENT}/**/*.parquet"))

    warehouse.execute(bundles.merge_twin_bundles, "tonight", config_id=CONFIG)
    warehouse.execute(bundles.recount_bundle_purchases, "tonight", config_id=CONFIG)
    after = warehouse.execute(
        bundles.retire_unsellable_bundles, "tonight", config_id=CONFIG
    )
    expected_updated = [(1000, 1, 1), (1001, 0, 7), (1002, 0, 7)]
    expected_unchanged = [(1020, 1, 7), (1021, 1, 7), (1022, 1, 7)]
    actual = collect_client_rows(
        after, "bundles", "bundle_id", "status_code", "purchase_count"
    )
    assert actual == expected_updated + expected_unchanged
    assert get_rewritten_partitions(before, after, ["bundles"]) == {"bundles/client=1"}


def test_order_maintenance_is_scoped_to_one_client(shop, tmp_path):
    for client_id in (CLIENT, OTHER_CLIENT):
        for offset in (1, 2):
            shop.order(
                10 * client_id + offset,
                line(1),
                client_id=client_id,
                client_order_id="O1",
            )
        shop.upload("O1", client_id=client_id, order_amount=15)
    warehouse = shop.warehouse()
    table_names = ["sale_orders", "order_items"]
    warehouse.execute(maintenance.store_facts_by_client, "once")
    before = warehouse.execute(reporting.build_daily_revenue, "once")
    after_merge = warehouse.execute(
        orders.merge_staged_orders, "tonight", client_id=CLIENT
    )
    assert column(after_merge.merged_orders, "unique_order_id") == [11, 12]
    corrupt_files(tmp_path.glob(f"*/data/*/*/client={OTHER_CLIENT}/**/*.parquet"))

    warehouse.execute(reporting.refresh_daily_revenue, "tonight", client_id=CLIENT)
    after = warehouse.execute(
        orders.remove_reloaded_orders, "tonight", client_id=CLIENT
    )
    order_date = NOON.date()
    assert rows(after.daily_revenue) == [
        (CLIENT, order_date, 1, 15),
        (OTHER_CLIENT, order_date, 1, 10),
    ]
    assert [
        collect_client_rows(after, name, "unique_order_id") for name in table_names
    ] == [[(11,)], [(11,)]]
    assert get_rewritten_partitions(before, after, table_names) == {
        f"{name}/client=1/month=2016-12-01" for name in table_names
    }


@pytest.fixture
def reported(shop):
    """Return a warehouse with cross-sell reports for two clients, with two partners per product."""
    other_client_fields = {"client_id": OTHER_CLIENT, "feed_id": 11}
    shop.config(OTHER_CONFIG, **other_client_fields)
    shop.products(1, 2, 3)
    shop.products(4, 5, 6, **other_client_fields)
    shop.bundle(1, [1, 2, 3])
    shop.bundle(2, [4, 5, 6], config_id=OTHER_CONFIG)
    shop.order(1, line(1))
    shop.order(2, line(4), client_id=OTHER_CLIENT)
    warehouse = shop.warehouse()
    warehouse.execute(reporting.publish_cross_sell_reports, "all")
    return warehouse


def test_reports_for_one_client_overwrite_only_its_partitions(reported, tmp_path):
    before = reported.tables()
    job = reporting.publish_cross_sell_reports
    corrupt_files(tmp_path.glob(f"*/data/*/*/config={OTHER_CONFIG}/*.parquet"))
    after = reported.execute(
        job, "one", scope=JobScope(CLIENT), rules=CrossSellSettings(partners=1)
    )
    assert get_rewritten_partitions(before, after, REPORTS) == {
        f"{name}/config={CONFIG}" for name in REPORTS
    }
    report_df = after.recommendation_url_report.where(f"config_id = {CONFIG}")
    assert column(report_df, "bundle_list") == ["/1", "/1", "/2"]


def test_reading_recommendation_changes_prunes_other_config_partitions(shop, tmp_path):
    other_client_fields = {"client_id": OTHER_CLIENT, "feed_id": 11}
    shop.config(OTHER_CONFIG, **other_client_fields)
    shop.products(1, 2)
    shop.products(3, 4, **other_client_fields)
    shop.itemset(1, "1,2")
    shop.itemset(2, "3,4", config_id=OTHER_CONFIG)
    after = shop.run(bundles.publish_recommendation_changes)
    corrupt_files(
        tmp_path.glob(
            f"*/data/recommendation_changes/*/config={OTHER_CONFIG}/*.parquet"
        )
    )
    changes_df = after.recommendation_changes.where(f"config_id = {CONFIG}")
    assert rows(changes_df, "anchor_id", "partner_id") == [(1, 2), (2, 1)]


def test_offboarding_exports_and_deletes_client_reports(reported):
    before = reported.execute(reporting.build_daily_revenue, "once")
    after = reported.execute(clients.offboard_client, "once", client_id=CLIENT)
    filters_by_table = dict.fromkeys(REPORTS, f"config_id = {CONFIG}") | {
        "daily_revenue": "client_id = 1"
    }
    for name, client_filter in filters_by_table.items():
        assert rows(after[clients.get_export_table_name(CLIENT, name)]) == rows(
            before[name].where(client_filter)
        )
        assert (
            rows(after[name]) == rows(before[name].where(f"NOT {client_filter}")) != []
        )
