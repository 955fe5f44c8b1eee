"""Test order ingestion, validation and cleanup. All names and emails are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from cartweave.plans import reporting
from cartweave.plans import orders as jobs
from cartweave.queries import orders, sales
from tests.support.results import column, collect_tables, rows
from tests.support.shop import CLIENT, at, line


def test_existing_null_email_does_not_block_new_customers(shop):
    shop.add("shop_customers", id=7, email=None)
    shop.add("shop_customers", id=3, email="Known@example.com")
    names_by_email = {
        "b@x": "old",
        "B@x": "B   Two",
        "a@x": None,
        "known@example.com": "K",
    }
    for email, name in names_by_email.items():
        shop.upload("N1", email=email, name=name)
    new_customers = rows(shop.ask(orders.ingest_customers), "id", "email", "name")
    assert new_customers == [(8, "a@x", None), (9, "B@x", "B  Two")]


def test_single_client_ingest_assigns_foreign_keys_and_leaves_other_clients_staged(
    shop,
):
    shop.upload("N1", line(1, 5, 2), line(1, 5, 2), email="own@x")
    shop.upload("N1", email="own@x")
    shop.upload("N2", line(2, 7), email="shared@x")
    shop.upload("N1", line(3), email="shared@x", client_id=2)
    shop.upload("N3", line(4), client_id=None)
    shop.add("staged_items", client_id=CLIENT, client_order_id="nowhere", **line(5))
    after = shop.run(jobs.ingest_bulk_orders, client_id=CLIENT)
    assert rows(after.shop_customers, "id", "email") == [(1, "own@x")]
    loaded_orders = rows(
        after.sale_orders, "unique_order_id", "client_order_id", "customer_id"
    )
    assert loaded_orders == [(1, "N1", 1), (2, "N2", 0)]
    line_items = rows(after.order_items, "id", "unique_order_id", "product_id")
    assert line_items == [(1, 1, "P1"), (2, 2, "P2")]
    assert rows(after.load_summary) == [(CLIENT, 1, 2, 1, 2, 17, 1)]
    assert column(after.staged_orders, "client_id") == [None, 2]
    assert column(after.staged_items, "client_id") == [None, 2]


def test_line_items_attach_to_every_loaded_copy_of_their_order(shop):
    shop.order(1)
    shop.add("order_items", unique_order_id=2, **line(9))
    shop.upload("O1", line(1))
    after = shop.run(jobs.ingest_bulk_orders)
    line_items = rows(after.order_items, "unique_order_id", "product_id")
    assert line_items == [(1, "P1"), (2, "P9"), (3, "P1")]


def test_upload_validation_reports_first_matching_rule(shop):
    shop.order(1)
    shop.upload("", client_id=None)
    shop.upload("", order_time=None)
    shop.upload("N1", order_time=None, order_amount=-1)
    shop.upload("N1", order_amount=None)
    shop.upload("N1")
    shop.upload("O1")
    shop.upload("N2")
    shop.upload("N3", line(1), line(2, quantity=None))
    shop.upload("N1", line(1, price=0))
    validation_results = rows(shop.ask(orders.validate_staged_uploads), "id", "verdict")
    verdicts = [verdict for _, verdict in validation_results]
    expected = "no_client no_order_id no_time bad_amount superseded loaded_before no_lines bad_line ok"
    assert verdicts == expected.split()


def test_merge_updates_order_in_place_including_null_values(shop):
    shop.order(1, customer_id=5, coupon_code="HELLO")
    shop.order(2, customer_id=6)
    for client_order_id in ("O1", "O2", "N1", "N1", None):
        shop.upload(client_order_id)
    columns = ["unique_order_id", "action", "origin_id", "customer_id"]
    merged = rows(shop.ask(orders.merge_staged_orders), *columns)
    assert merged == [(1, "updated", 1, 5), (2, "kept", 2, 6), (3, "inserted", 4, 0)]


def test_deduplication_removes_only_reloaded_orders_and_their_line_items(shop):
    for order_id, client_order_id in enumerate(["A", "A", "", "", None, None], start=1):
        shop.order(order_id, line(1), client_order_id=client_order_id)
    shop.add("order_items", unique_order_id=99, **line(1))
    after = shop.run(jobs.remove_reloaded_orders)
    assert column(after.sale_orders, "unique_order_id") == [1, 3, 4, 5, 6]
    assert column(after.order_items, "unique_order_id") == [1, 3, 4, 5, 6, 99]


@pytest.mark.parametrize(
    "job",
    [jobs.ingest_customers, jobs.merge_staged_orders, jobs.remove_reloaded_orders],
)
def test_job_is_idempotent(shop, job):
    shop.order(1, line(1))
    shop.order(2, line(1), client_order_id="O1")
    shop.upload("O1", order_status="closed")
    shop.upload("N1", email="new@x")
    warehouse = shop.warehouse()
    table_names = ["shop_customers", "sale_orders", "order_items"]
    before = collect_tables(warehouse.tables(), table_names)
    after_first_run = collect_tables(warehouse.execute(job, "first"), table_names)
    assert after_first_run != before
    assert (
        collect_tables(warehouse.execute(job, "second"), table_names) == after_first_run
    )


def test_revenue_refresh_applies_updates_and_cancellations_idempotently(shop):
    shop.order(1)
    shop.order(2, order_amount=20)
    shop.order(3, order_time=at(days=-3))
    shop.order(4, order_time=at(days=-9))
    shop.upload("O1", order_time=at(hours=11), order_amount=15)
    shop.upload("O3", order_status="canceled")
    warehouse = shop.warehouse()
    warehouse.execute(reporting.build_daily_revenue, "first")
    expected = [
        (date(2016, 12, 1), 10),
        (date(2016, 12, 10), 20),
        (date(2016, 12, 11), 15),
    ]
    for run_id in ("first", "second"):
        after = warehouse.execute(reporting.refresh_daily_revenue, run_id)
        assert rows(after.daily_revenue, "order_date", "revenue") == expected


def test_line_discounts_sum_to_order_discount(shop):
    shop.order(1, line(1), line(2, quantity=-1), line(3), line(4), discount_amount=-1)
    shop.order(2, line(1, price=None), discount_amount=5)
    line_items = rows(
        shop.ask(sales.line_discount_allocation), "line_id", "line_discount"
    )
    discounts = [discount for _, discount in line_items]
    assert discounts == [Decimal("0.3333"), 0, Decimal("0.3334"), Decimal("0.3333"), 0]


def test_revenue_classes_split_exactly_at_cumulative_share_thresholds(shop):
    shop.order(1, line(1, 80), line(2, 15), line(3, 5), line(4, 0))
    classes = rows(shop.ask(sales.revenue_concentration), "product_id", "revenue_class")
    assert classes == [("P1", "A"), ("P2", "B"), ("P3", "C")]
