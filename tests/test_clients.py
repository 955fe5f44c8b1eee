"""Client-scoped jobs read and rewrite only that client's partitions. All emails are synthetic."""

import re
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame

from cartweave import Tables
from cartweave.operators.entities import filter_to_clients
from cartweave.plans import bundles, clients, maintenance, orders
from cartweave.queries import clients as queries
from cartweave.sources.footers import get_max_primary_key
from cartweave.sources.schemas import FACT_TABLES
from tests.support.results import column, corrupt_files, get_writes_by_partition, rows
from tests.support.shop import CONFIG, at, line

OWN, OTHER = queries.PILOT_CLIENT_ID, 2
NOVEMBER = date(2016, 11, 1)
DECEMBER = date(2016, 12, 1)
JANUARY = date(2017, 1, 1)


@pytest.fixture
def two_shops(shop):
    """Give two clients each an order, an upload, bundles to refresh and create, and a row to purge."""
    shop.products(1, 2, 3)
    for number, (client, config) in enumerate([(OWN, CONFIG), (OTHER, 101)], start=1):
        shop.config(config, client_id=client)
        shop.add("shop_customers", id=number)
        shop.order(number, line(1), client_id=client, customer_id=number)
        shop.upload(
            "N1", line(2), client_id=client, order_time=at(days=30), email="new@x"
        )
        shop.add(
            "staged_items", client_id=client, client_order_id=f"O{number}", **line(3)
        )
        shop.bundle(number, [1, 2], config_id=config, purchase_count=10 * number)
        shop.checkout(number, number)
        shop.itemset(10 * number, "1,2", config_id=config)
        shop.itemset(10 * number + 1, "1,3", config_id=config)
        shop.view(1, "", client_id=client)
        shop.view(1, time=at(days=-30), client_id=client)
    shop.order(3, client_id=OWN, customer_id=2)
    shop.add("order_items", unique_order_id=4, **line(1))
    shop.add("bundle_items", bundle_id=3, internal_product_id=1)
    return shop


@pytest.fixture
def warehouse(two_shops):
    partitioned = two_shops.warehouse()
    partitioned.execute(maintenance.store_facts_by_client, "once")
    return partitioned


def get_rewritten_partitions(
    before: Tables, after: Tables, table_names=FACT_TABLES
) -> set[str]:
    """Return the partitions in which previously written files were replaced or removed."""
    snapshots = {
        name: (
            get_writes_by_partition(before, name),
            get_writes_by_partition(after, name),
        )
        for name in table_names
    }
    return {
        f"{name}/{partition}"
        for name, (old, new) in snapshots.items()
        for partition, writes in old.items()
        if writes - new.get(partition, set())
    }


def test_reports_changes_for_single_client_run_then_full_run(two_shops):
    def build_expected_changes(client, order_count):
        return [
            ("bundle_items", client, None, 2, 0, 0, 4),
            ("bundle_orders", client, None, 0, 0, 0, 1),
            ("bundle_requests", client, NOVEMBER, 0, 0, 0, 1),
            ("bundle_requests", client, DECEMBER, 0, 0, 1, 0),
            ("bundles", client, None, 1, 1, 0, 2),
            ("order_items", client, DECEMBER, 1, 0, 0, 2),
            ("order_items", client, JANUARY, 1, 0, 0, 1),
            ("sale_orders", client, DECEMBER, 0, 0, 0, order_count),
            ("sale_orders", client, JANUARY, 1, 0, 0, 1),
        ]

    own_changes = build_expected_changes(OWN, 2)
    other_changes = build_expected_changes(OTHER, 1)
    other_pending = [
        (*key, 0, 0, 0, stored - added + deleted)
        for *key, added, _, deleted, stored in other_changes
    ]
    own_unchanged = [(*row[:3], 0, 0, 0, row[-1]) for row in own_changes]
    orphans = [
        (name, None, None, 0, 0, 0, 1) for name in ("bundle_items", "order_items")
    ]
    runs = enumerate(
        [
            own_changes + other_pending + orphans,
            own_unchanged + other_changes + orphans,
        ],
        start=1,
    )
    expected = {
        (run_number, *row)
        for run_number, report in runs
        for row in report
        if any(row[3:])
    }
    assert set(rows(two_shops.ask(queries.run_client_jobs))) == expected


def test_client_run_rewrites_only_partitions_with_updates_or_deletes(
    warehouse, tmp_path
):
    before = warehouse.tables()
    corrupt_files(tmp_path.glob(f"*/data/bundle_requests/*/client={OTHER}/*/*.parquet"))
    after = warehouse.execute(clients.run_client_jobs, "tonight", client_id=OWN)
    expected_partitions = {
        "bundles/client=5",
        "bundle_requests/client=5/month=2016-12-01",
    }
    assert get_rewritten_partitions(before, after) == expected_partitions
    assert rows(after.bundles, "bundle_id", "purchase_count") == [
        (1, 25),
        (2, 20),
        (4, 25),
    ]
    assert column(after.itemsets, "fbp_id") == [20, 21]
    assert column(after.staged_orders, "client_id") == [OTHER]
    assert column(after.shop_customers, "id") == [1, 2]


def test_bundle_generation_appends_and_refresh_rewrites_only_its_client(warehouse):
    before = warehouse.tables()
    table_names = ["bundles", "bundle_items"]
    generated = warehouse.execute(bundles.generate_bundles, "new", config_id=101)
    assert (
        generated.bundles.count() == 4
        and get_rewritten_partitions(before, generated, table_names) == set()
    )
    refreshed = bundles.refresh_bundle_catalog(warehouse, "refresh", config_id=CONFIG)
    assert get_rewritten_partitions(generated, refreshed, table_names) == {
        "bundles/client=5"
    }
    assert refreshed.bundles.count() == 5 and refreshed.itemsets.isEmpty()


def test_offboarding_exports_client_rows_and_preserves_other_partitions(warehouse):
    before = warehouse.tables()
    for run_id in ("first", "again"):
        after = warehouse.execute(clients.offboard_client, run_id, client_id=OWN)
    assert {
        partition.split("/")[1] for partition in get_rewritten_partitions(before, after)
    } == {"client=5"}
    exported_df = after[clients.get_export_table_name(OWN, "sale_orders")]
    assert rows(exported_df) == rows(before.sale_orders.where(f"client_id = {OWN}"))
    assert column(
        after[clients.get_export_table_name(OWN, "shop_customers")], "id"
    ) == [1, 2]
    assert column(after.shop_customers, "id") == [2]
    assert column(after.order_items, "unique_order_id") == [2, 4]


def test_merge_moves_order_and_its_lines_to_new_month_partition(shop):
    shop.order(1, line(1))
    shop.order(2, line(1), order_time=at(days=-30))
    shop.upload("O1", order_time=at(days=30))
    warehouse = shop.warehouse()
    table_names = ["sale_orders", "order_items"]
    before = warehouse.execute(maintenance.store_facts_by_client, "once")
    after = warehouse.execute(orders.merge_staged_orders, "tonight")
    assert get_rewritten_partitions(before, after, table_names) == {
        f"{n}/client=1/month=2016-12-01" for n in table_names
    }
    for name in table_names:
        order_months = rows(after.stored(name).written, "unique_order_id", "month")
        assert order_months == [(1, JANUARY), (2, NOVEMBER)]


def test_staged_items_dynamically_prune_order_partitions(
    spark, warehouse, tmp_path, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    corrupt_files(tmp_path.glob(f"*/data/sale_orders/*/client={OTHER}/*/*.parquet"))
    tables = warehouse.tables()
    filtered_df = filter_to_clients(
        tables.sale_orders, tables.staged_items.where(f"client_id = {OWN}")
    )
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"data/sale_orders.*PartitionFilters: \[[^]]*dynamicpruning", plan)
    assert column(filtered_df, "unique_order_id") == [1, 3]
    after = warehouse.execute(orders.ingest_order_items, "tonight", client_id=OWN)
    assert column(after.order_items, "unique_order_id") == [1, 1, 2, 4]


def test_max_primary_key_uses_parquet_footer_statistics(
    warehouse, monkeypatch, configure
):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    tables = warehouse.tables()
    original_collect = DataFrame.collect
    plans = []

    def collect_and_record_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_collect(df)

    monkeypatch.setattr(DataFrame, "collect", collect_and_record_plan)
    assert get_max_primary_key(tables, "sale_orders") == 3
    max_plan, validation_plan = (plan for plan in plans if "data/sale_orders/" in plan)
    assert "PushedAggregation: [MAX(unique_order_id)]" in max_plan
    assert "GreaterThan(unique_order_id,3)" in validation_plan


@pytest.mark.parametrize("has_statistics", [True, False])
def test_max_primary_key_handles_reordered_columns(spark, tmp_path, has_statistics):
    input_table = pa.table({"config_id": [1, 2], "bundle_id": [70, 7]})
    pq.write_table(
        input_table, tmp_path / "bundles.parquet", write_statistics=has_statistics
    )
    assert get_max_primary_key(Tables.from_folder(spark, tmp_path), "bundles") == 70
