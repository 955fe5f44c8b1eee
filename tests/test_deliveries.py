"""Files that land between runs are ingested exactly once, and tables keep their partitioning."""

import os
from datetime import datetime

import pytest

from cartweave import Warehouse
from cartweave.plans import bundles, maintenance, orders, reporting
from cartweave.queries.season import EXPERIMENT
from cartweave.settings import JobScope
from cartweave.sources.history import RUNS_SCHEMA
from cartweave.sources.layouts import filter_client_facts
from cartweave.sources.schemas import FACT_TABLES, SCHEMAS
from tests.support.results import (
    column,
    corrupt_files,
    get_writes_by_partition,
    frame,
    rows,
)
from tests.support.shop import CLIENT, CONFIG, CONTROLLED, NOON, at, line, write_table


@pytest.fixture
def night(spark, shop, tmp_path):
    """Return a function that writes rows added since its last call as input files and runs a job."""
    written_counts = {}

    def run_job(job, run_id, **parameters):
        for table, records in shop.rows.items():
            if len(records) > written_counts.get(table, -1):
                path = (
                    tmp_path
                    / "in"
                    / f"{table}.parquet"
                    / f"up to {len(records)}.parquet"
                )
                write_table(path, table, records[written_counts.get(table, 0) :])
                written_counts[table] = len(records)
        warehouse = Warehouse(spark, tmp_path / "warehouse", tmp_path / "in")
        return warehouse.execute(job, run_id, **parameters)

    return run_job


def test_new_upload_is_ingested_once_and_only_under_new_run_id(shop, night):
    shop.upload("N1", line(1))
    shop.upload("N0", client_id=None)
    night(orders.ingest_bulk_orders, "monday")
    shop.upload("N2", line(2))
    assert column(
        night(orders.ingest_bulk_orders, "monday").order_items, "product_id"
    ) == ["P1"]
    after = night(orders.ingest_bulk_orders, "tuesday")
    assert rows(after.order_items, "id", "unique_order_id") == [(1, 1), (2, 2)]
    assert column(after.staged_orders, "client_order_id") == ["N0"]


def test_file_ledger_skips_ingested_files_and_detects_backdated_files(
    shop, night, tmp_path
):
    shop.upload("N1", line(1))
    night(orders.ingest_bulk_orders, "monday")
    backdated_file = tmp_path / "in" / "staged_orders.parquet" / "copied late.parquet"
    write_table(
        backdated_file,
        "staged_orders",
        [{"id": 9, "client_id": CLIENT, "client_order_id": "N9"}],
    )
    os.utime(backdated_file, (0, 0))
    corrupt_files(tmp_path.glob("in/staged_items.parquet/*"))
    shop.upload("N2", line(2))
    after = night(orders.ingest_bulk_orders, "tuesday")
    assert column(after.sale_orders, "client_order_id") == ["N1", "N2", "N9"]
    assert (after.staged_orders_files.count(), after.staged_items_files.count()) == (
        3,
        2,
    )
    assert not list(tmp_path.glob("warehouse/**/*.json"))


def test_ingests_log_file_that_lands_after_purge(shop, night):
    shop.view(1, "")
    shop.view(1)
    night(maintenance.purge_anonymous_backlog, "monday")
    shop.view(1, "")
    shop.view(1, "")
    after = night(maintenance.purge_anonymous_requests, "tuesday", limit=1)
    assert column(after.bundle_requests, "id") == [2, 3]


def test_run_ids_stay_idempotent_with_long_run_history(shop):
    applied_versions = []
    warehouse = Warehouse.scratch(shop.spark)

    def job(run):
        applied_versions.append(run.version)

    history = [
        (number + 1, f"job {number}", "{}", None, []) for number in range(20_000)
    ]
    frame(shop.spark, history, RUNS_SCHEMA).write.parquet(f"{warehouse.root}/runs")
    for run_id in ("new", "0", "19999", "new"):
        warehouse.execute(job, run_id)
    assert applied_versions == [20_001]


def test_rejects_changed_input_directory_and_modified_input_files(
    spark, shop, night, tmp_path
):
    night(maintenance.clear_staging, "monday")
    with pytest.raises(ValueError, match="takes its inputs from"):
        Warehouse(spark, tmp_path / "warehouse", shop.folder()).tables()
    (input_file,) = (tmp_path / "in" / "staged_orders.parquet").iterdir()
    os.utime(input_file, (0, 0))
    with pytest.raises(ValueError, match="changed after it was taken in"):
        night(orders.ingest_bulk_orders, "tuesday")


def test_request_log_maintenance_purges_and_archives_across_runs(shop, night):
    for visitor, days in [("", -30), ("", -1), ("a0", 1)]:
        shop.view(1, visitor, at(days=days))
    job = maintenance.maintain_request_log
    assert rows(night(job, "1", before=NOON, limit=1).log_upkeep) == [
        (CLIENT, 3, 2, 1, 2)
    ]
    shop.view(1, "", at(days=-2), client_id=2)
    after = night(job, "2", before=at(days=2), limit=1, client_id=CLIENT)
    assert rows(after.log_upkeep) == [(CLIENT, 0, 1, 1, 1), (2, 1, 0, 0, None)]
    assert column(after.bundle_requests, "id") == [4]
    assert column(after.archived_requests, "id") == [3]


def test_late_arriving_itemsets_are_published_to_serving_table_once(shop, night):
    shop.products(1, 2, 3)
    shop.bundle(1, [1, 2])
    job = bundles.publish_recommendation_changes
    assert night(job, "1").recommendation_changes.isEmpty()
    shop.itemset(1, "1,3")
    after = night(job, "2", config_id=CONFIG)
    changes = rows(after.recommendation_changes, "anchor_id", "partner_id", "change")
    assert changes == [(1, 2, "moved"), (1, 3, "added"), (3, 1, "added")]
    assert after.itemsets.isEmpty() and after.top_recommendations.count() == 4


def test_writes_preserve_partitioning_and_reads_prune_other_clients(
    shop, night, tmp_path
):
    shop.config(101, client_id=2)
    shop.products(1, 2)
    for number, (client, config) in enumerate([(CLIENT, CONFIG), (2, 101)]):
        shop.bundle(number, [1, 2], config_id=config)
        shop.order(number, line(1), client_id=client, visitor_id=CONTROLLED)
        shop.view(1, CONTROLLED, client_id=client)
        shop.checkout(number, number)
    night(maintenance.store_facts_by_client, "once")
    shop.upload("O0", line(2), order_time=at(days=30))
    night(orders.ingest_bulk_orders, "append")
    assert list(
        tmp_path.glob(
            "warehouse/data/order_items/*/client=1/month=2017-01-01/*.parquet"
        )
    )
    after = night(orders.remove_reloaded_orders, "delete")
    partitions = [
        partition.split("/")
        for partition in sorted(get_writes_by_partition(after, "order_items"))
    ]
    assert partitions == [
        ["client=1", "month=2016-12-01"],
        ["client=2", "month=2016-12-01"],
    ]

    # The other client's files are deliberately corrupted, so opening any of them fails.
    for path in tmp_path.glob("warehouse/data/*/*/client=2/**/*.parquet"):
        path.write_bytes(b"corrupted")
    job = reporting.publish_control_report
    scope = JobScope(config_id=CONFIG)
    after = night(job, "report", experiment=EXPERIMENT, scope=scope)
    assert column(after.daily_control_report, "total_order_amount") == [10]
    facts = filter_client_facts(
        after, CLIENT, datetime(2016, 12, 5), datetime(2016, 12, 20)
    )
    counts = {name: facts[name].count() for name in FACT_TABLES}
    assert counts == dict.fromkeys(counts, 1) | {"order_items": 2, "bundle_items": 2}
    assert all(facts[name].schema == SCHEMAS[name] for name in counts)


def test_lapsed_customer_erasure_cascades_and_is_idempotent(shop, night):
    for customer, order_times in {1: [at(days=-30)], 2: [at(days=-30), None]}.items():
        shop.add("shop_customers", id=customer)
        for order_time in order_times:
            identifiers = {
                "customer_id": customer,
                "visitor_id": f"V{customer}",
                "user_ip": "x",
            }
            shop.order(
                len(shop.rows["sale_orders"]), order_time=order_time, **identifiers
            )
    for visitor, days, client in [
        ("v1", -30, 1),
        ("v1", 5, 1),
        ("v1", 5, 2),
        ("v2", 5, 1),
    ]:
        shop.view(1, visitor, at(days=days), client_id=client)
    night(maintenance.archive_request_log, "1", before=NOON)
    for run_id in "12":
        after = night(maintenance.erase_lapsed_customers, run_id, before=NOON)
    assert rows(after.erasure_record) == [(1, at(days=-30), 1, 1, 2)]
    assert column(after.shop_customers, "id") == [2]
    identifiers = rows(after.sale_orders, "customer_id", "visitor_id", "user_ip")
    assert identifiers == [(0, "", None), (2, "V2", "x"), (2, "V2", "x")]
    assert column(after.bundle_requests, "client_visitor_id") == ["", "v1", "v2"]
    assert column(after.archived_requests, "client_visitor_id") == [""]
