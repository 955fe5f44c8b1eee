"""Test reports on small datasets against hand-calculated values and explicit column types."""

from datetime import date
from decimal import Decimal

import pytest

from cartweave.queries import (
    baskets,
    bundles,
    cross_sell,
    discovery,
    experiment,
    orders,
    sales,
)
from cartweave.queries.lookups import catalog, order_book
from cartweave.queries.maintenance import late_arrival_profile
from tests.support.results import sort_rows, rows
from tests.support.shop import CONFIG, CONTROLLED, at, line

MONDAY = date(2016, 12, 5)


def assert_result_matches(result, expected_types: str, *expected: tuple) -> None:
    type_aliases = {
        "bigint": "long",
        "decimal(28,4)": "total",
        "decimal(12,4)": "money",
    }
    assert [
        type_aliases.get(dtype, dtype) for _, dtype in result.dtypes
    ] == expected_types.split()
    approx_rows = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in sort_rows(expected)
    ]
    assert rows(result) == approx_rows


def test_bundle_conversion(shop):
    shop.bundle(1, [1, 2])
    shop.bundle(2, [1, 3])
    for visitor_id, bundle_ids in [
        ("a0", "1, 1"),
        ("A0", "1"),
        ("b0", "1"),
        ("", "1"),
        ("c0", "01"),
    ]:
        shop.view(1, visitor_id, bundle_id_list=bundle_ids)
    shop.order(1)
    shop.order(2, visitor_id="b0", order_time=at(seconds=-1))
    shop.checkout(1, 1)
    shop.checkout(2, 1)
    result = shop.ask(sales.bundle_conversion)
    assert_result_matches(
        result,
        "long " * 5 + "double",
        (1, CONFIG, 4, 2, 1, 0.5),
        (2, CONFIG, 0, 0, 0, None),
    )


def test_bundle_attach_rate(shop):
    shop.bundle(1, [1, 2])
    shop.order(1, order_amount=30)
    shop.order(2, order_amount=None)
    shop.order(3, order_time=at(days=1, hours=11))
    shop.order(4, order_status="canceled")
    shop.checkout(1, 1)
    shop.checkout(1, 1)
    assert_result_matches(
        shop.ask(sales.bundle_attach_rate),
        "string long date long long total total double",
        ("week", 1, MONDAY, 2, 1, 30, 30, 0.5),
        ("week", 1, date(2016, 12, 12), 1, 0, 10, 0, 0.0),
        ("client", 1, None, 3, 1, 40, 30, 1 / 3),
        ("all", None, None, 3, 1, 40, 30, 1 / 3),
    )


def test_coupon_discount_report(shop):
    shop.bundle(1, [1, 2])
    shop.order(1, line(1, 10, 2), coupon_code=" xmas ", discount_amount=-5)
    shop.order(2, line(1), coupon_code="XMAS", discount_amount=1)
    shop.order(3)
    for order_id, discount in [(1, 2), (1, 2), (2, 3)]:
        shop.checkout(order_id, 1, discount)
    assert_result_matches(
        shop.ask(sales.coupon_discount_report),
        "long string long" + " total" * 5,
        (1, "XMAS", 2, 30, 6, 7, 1, Decimal("3.3333")),
        (1, "", 1, 0, 0, 0, 0, None),
    )


def test_repeat_purchase_cohorts(shop):
    shop.bundle(1, [1, 2])
    for order_id, (customer_id, days) in enumerate(
        [(1, 0), (1, 2), (2, 0), (3, 0), (3, 0), (0, 0)]
    ):
        shop.order(order_id, customer_id=customer_id, order_time=at(days=days))
    shop.checkout(1, 1)
    shop.checkout(3, 1)
    assert_result_matches(
        shop.ask(sales.repeat_purchase_cohorts),
        "long date boolean int long long double",
        (1, MONDAY, False, 0, 2, 2, 1.0),
        (1, MONDAY, False, 1, 1, 2, 0.5),
        (1, MONDAY, True, 0, 1, 1, 1.0),
    )


def test_experiment_conversion_test(shop):
    for order_id, (visitor_id, hours) in enumerate(
        {"a0": 0, "b0": 1, "a7": 1, "b7": -1}.items()
    ):
        shop.view(1, visitor_id)
        shop.order(order_id, visitor_id=visitor_id.upper(), order_time=at(hours=hours))
    z_score = (1 - 0.5) / (0.75 * 0.25 * (1 / 2 + 1 / 2)) ** 0.5
    result = shop.ask(experiment.experiment_conversion_test)
    assert_result_matches(result, "long " * 5 + "double", (1, 2, 2, 2, 1, z_score))


def test_cohort_split_check(shop):
    for visitor_id in ("a7", "A7", "a8", "a9", "af", ""):
        shop.view(1, visitor_id, bundle_id_list="1" if visitor_id == "A7" else None)
    shop.view(1, time=at(days=1))
    assert_result_matches(
        shop.ask(experiment.cohort_split_check),
        "long date long long long double boolean",
        (1, date(2016, 12, 10), 4, 4, 1, 12.0, True),
        (1, date(2016, 12, 11), 1, 0, 0, 1 / 3, False),
    )


@pytest.fixture
def attributed(shop):
    shop.products(1, 2)
    shop.bundle(1, [1, 2])
    shop.view(1)
    shop.view(1, CONTROLLED)
    shop.order(1, line(1, 30), line(3, 10, product_name="Other"), discount_amount=4)
    shop.order(2, line(1, 10))
    shop.order(3, line(1, 8, 2), visitor_id=CONTROLLED, order_time=at(days=1))
    shop.order(4, line(2))
    return shop


def test_daily_order_values(attributed):
    assert_result_matches(
        attributed.ask(experiment.daily_order_values),
        "long date long total long total",
        (CONFIG, date(2016, 12, 10), 2, Decimal("18.5"), None, None),
        (CONFIG, date(2016, 12, 11), None, None, 1, 16),
    )


def test_attributed_baskets(attributed):
    assert_result_matches(
        attributed.ask(experiment.attributed_baskets),
        "long string long long string total boolean total",
        (CONFIG, "treatment", 1, 1, "P1", 30, True, 40),
        (CONFIG, "treatment", 2, 1, "P3", 10, False, 40),
        (CONFIG, "treatment", 3, 2, "P1", 10, True, 10),
        (CONFIG, "control", 4, 3, "P1", 16, True, 16),
    )


def test_shopper_identities(shop):
    edges = [(5, "a0"), (5, "b0"), (3, "B0"), (3, "c7"), (9, "d0"), (0, "d0"), (9, "")]
    for order_id, (customer_id, visitor_id) in enumerate(edges):
        shop.order(order_id, customer_id=customer_id, visitor_id=visitor_id)
    assert_result_matches(
        shop.ask(baskets.shopper_identities),
        "long string long long long boolean",
        *((1, visitor_id, 3, 2, 3, True) for visitor_id in ("a0", "b0", "c7")),
        (1, "d0", 9, 1, 1, False),
    )


def test_association_rules(shop):
    for order_id, product_ids in enumerate([(1, 2, 2), (1, 2, 3), (1,), (3,), (None,)]):
        shop.order(order_id, *map(line, product_ids))
    assert_result_matches(
        shop.ask(baskets.association_rules),
        "long string string long double double",
        (1, "P1", "P2", 2, 2 / 3, 4 / 3),
        (1, "P2", "P1", 2, 1.0, 4 / 3),
    )


def test_category_affinity(shop):
    for product_id, category_ids in {
        1: [7, 8, 7],
        2: [8, None],
        3: [9],
        4: None,
    }.items():
        shop.products(product_id, category_ids=category_ids)
    for order_id, product_ids in enumerate([(1, 2), (2, 3), (3,), (4,)]):
        shop.order(order_id, *map(line, product_ids))
    result = shop.ask(baskets.category_affinity)
    assert_result_matches(
        result,
        "long " * 6 + "double",
        (1, 7, 8, 1, 1, 2, 1.5),
        (1, 8, 9, 1, 2, 2, 0.75),
    )


def test_missed_bundle_orders(shop):
    shop.products(1, 2, 3)
    shop.bundle(1, [1, 2, 99])
    shop.bundle(2, [1, 99])
    for order_id, product_ids in enumerate([(1, 2), (3, 2, 1), (1, 3)]):
        shop.order(order_id, *map(line, product_ids))
    shop.checkout(0, 1)
    assert_result_matches(
        shop.ask(baskets.missed_bundle_orders), "long " * 4, (1, CONFIG, 2, 1)
    )


def test_recommendation_hit_rate(shop):
    shop.products(1, 2, 3, 4)
    shop.bundle(1, [1, 2], purchase_count=9)
    shop.bundle(2, [1, 3])
    for order_id, product_ids in enumerate(
        [(1, 2), (None, 1, 3), (1, 4), (4, 1), (1, 1)]
    ):
        shop.order(order_id, *map(line, product_ids))
    assert_result_matches(
        shop.ask(cross_sell.recommendation_hit_rate),
        "long int long long long double",
        (CONFIG, 1, 4, 3, 1, 1 / 3),
        *((CONFIG, k, 4, 3, 2, 2 / 3) for k in range(2, 6)),
    )


def test_abandoned_products(shop):
    for visitor_id, hours, cart in [
        ("a0", -1, "P3"),
        ("a0", 0, "P1"),
        ("b0", 0, "P1, P2,P2"),
    ]:
        shop.view(
            1, visitor_id, at(hours=hours), page_type="checkout_cart", product_ids=cart
        )
    shop.order(1)
    shop.order(2, visitor_id="b0", order_time=at(hours=-1))
    result = shop.ask(discovery.abandoned_products)
    assert_result_matches(
        result, "long string long long", (1, "P1", 2, 1), (1, "P2", 1, 1)
    )


@pytest.fixture
def nested(shop):
    shop.bundle(1, [1, 2])
    shop.bundle(2, [2, 1, 1])
    shop.bundle(3, [1, 2, 3], purchase_count=None)
    shop.bundle(4, [1, 2, 3, 4, 5])
    shop.bundle(5, [1, 2, 6], status_code=0)
    return shop


def test_subsumed_bundles(nested):
    result = nested.ask(bundles.subsumed_bundles)
    assert_result_matches(
        result, "long " * 4, (1, CONFIG, 2, 4), (2, CONFIG, 2, 4), (3, CONFIG, 1, 4)
    )


def test_similar_bundles(nested):
    jaccard_by_pair = {(1, 2): 1.0, (1, 3): 2 / 3, (2, 3): 2 / 3, (3, 4): 0.6}
    expected = ((*pair, CONFIG, jaccard) for pair, jaccard in jaccard_by_pair.items())
    assert_result_matches(
        nested.ask(bundles.similar_bundles), "long long long double", *expected
    )


def test_feed_catalog_diff(shop):
    shop.config(101, feed_id=11, source_config_id=CONFIG)
    shop.products(1, 2, 3)
    shop.products(11, feed_id=11, product_id="P1", price=12, special_price=10)
    shop.products(12, feed_id=11, product_id="P2")
    shop.products(13, feed_id=11, product_id="P2", price=None)
    shop.products(14, feed_id=11)
    assert_result_matches(
        shop.ask(bundles.feed_catalog_diff),
        "long string long long money money string",
        (101, "P1", 1, 11, 10, 10, "same"),
        (101, "P2", 2, 13, 10, 0, "price_differs"),
        (101, "P3", 3, None, 10, None, "only_source"),
        (101, "P14", None, 14, None, 10, "only_target"),
    )


def test_offer_validity(shop):
    shop.config(101, client_id=2)
    shop.bundle(1, [1, 2])
    shop.bundle(2, [1, 2], status_code=0)
    shop.bundle(3, [1, 2], config_id=101)
    shop.view(1, bundle_id_list="1, 1,2,3,4,x")
    shop.view(1)
    counts_by_state = {
        "active": (1, 2),
        "inactive": (1, 1),
        "foreign": (1, 1),
        "unknown": (2, 2),
    }
    expected = ((1, state, *counts) for state, counts in counts_by_state.items())
    assert_result_matches(
        shop.ask(bundles.offer_validity), "long string long long", *expected
    )


def test_recommendation_changes(shop):
    shop.products(*range(1, 8))
    for product_id in range(2, 7):
        shop.bundle(product_id, [1, product_id], purchase_count=10 - product_id)
    shop.itemset(1, "1,2")
    shop.itemset(2, "1,7")
    assert_result_matches(
        shop.ask(bundles.publish_recommendation_changes),
        "long long long string int int long long",
        (CONFIG, 1, 2, "rescored", 1, 1, 8, 13),
        (CONFIG, 1, 7, "added", None, 2, None, 13),
        *((CONFIG, 1, n, "moved", n - 1, n, 10 - n, 10 - n) for n in (3, 4, 5)),
        (CONFIG, 1, 6, "removed", 5, None, 4, None),
        (CONFIG, 2, 1, "rescored", 1, 1, 8, 13),
        (CONFIG, 7, 1, "added", None, 1, None, 13),
    )


def test_merge_duplicate_customers(shop):
    # These email addresses are synthetic test data.
    for email in ("a@example.com", "A@example.com", "a@example.com ", None, None):
        shop.add("shop_customers", email=email)
    for order_id, customer_id in enumerate([1, 2, 2, 3]):
        shop.order(order_id, customer_id=customer_id)
    assert_result_matches(
        shop.ask(orders.merge_duplicate_customers), "long long long", (1, 1, 3)
    )


def test_customer_ids_increment_from_negative_max_id(shop):
    shop.add("shop_customers", id=-5)
    shop.upload("N1", email="made-up@example.com")
    assert rows(shop.ask(orders.ingest_customers), "id") == [(-4,)]


def test_reconcile_order_totals(shop):
    shop.order(
        1, line(1, 10, 2), order_amount="20.01", discount_amount=-3, tax_amount=3
    )
    shop.order(2, line(1), line(2, None), order_amount="14.98", shipping_amount=5)
    shop.order(3, order_amount=None)
    assert_result_matches(
        shop.ask(orders.reconcile_order_totals),
        "long long long total total total",
        (2, 1, 2, 10, 15, Decimal("-0.02")),
        (3, 1, 0, 0, 0, None),
    )


def test_referential_integrity_audit(shop):
    shop.products(1)
    shop.bundle(1, [1, 0, 0, None], config_id=7)
    shop.itemset(1, "1,2", existing_bundle_id=0)
    shop.order(1, line(1), customer_id=4)
    assert_result_matches(
        shop.ask(orders.referential_integrity_audit),
        "string long long long long",
        ("bundles.config_id", 1, 0, 1, 1),
        ("bundle_items.bundle_id", 4, 0, 0, 0),
        ("bundle_items.internal_product_id", 4, 1, 2, 1),
        ("bundle_orders.bundle_id", 0, 0, 0, 0),
        ("itemsets.existing_bundle_id", 1, 1, 0, 0),
        ("order_items.unique_order_id", 1, 0, 0, 0),
        ("sale_orders.customer_id", 1, 0, 1, 1),
    )


def test_late_arrival_profile(shop):
    shop.view(1, client_id=None)
    for event_time in (at(seconds=-60), None, at(seconds=-60.5), at(hours=1)):
        shop.view(1, time=event_time)
    thresholds = (1, 60, 1440, 10080)
    assert_result_matches(
        shop.ask(late_arrival_profile),
        "string long int long long long",
        *(("bundle_requests", None, threshold, 1, 0, 0) for threshold in thresholds),
        *(
            ("bundle_requests", 1, threshold, 3, int(threshold == 1), 60)
            for threshold in thresholds
        ),
    )


def test_cleared_staging_includes_empty_tables(shop):
    shop.upload("N1")
    result = shop.ask(order_book.cleared_staging)
    assert_result_matches(
        result, "string long long", ("staged_items", 0, 0), ("staged_orders", 1, 0)
    )


def test_bundles_are_sorted_by_popularity(shop):
    for bundle_id, (config_id, purchase_count) in enumerate(
        [(2, 9), (1, None), (1, 3), (1, 5), (1, 3)]
    ):
        shop.bundle(bundle_id, [], config_id=config_id, purchase_count=purchase_count)
    result_rows = shop.ask(catalog.bundles_by_popularity).collect()
    assert [row.bundle_id for row in result_rows] == [3, 2, 4, 1, 0]
