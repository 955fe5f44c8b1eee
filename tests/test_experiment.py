"""Test attribution and experiment statistics against hand-computed results."""

from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest

from cartweave.plans import reporting
from cartweave.queries import experiment
from cartweave.queries.season import EXPERIMENT
from cartweave.settings import JobScope
from tests.support.results import column, rows
from tests.support.shop import CONFIG, CONTROLLED, TREATED, at, line

DAILY_AMOUNT_COLUMNS = [
    "total_order_amount",
    "bundle_order_amount",
    "core_product_price",
]


@pytest.fixture(autouse=True)
def bundled_products(shop):
    shop.products(1, 2, 3)
    shop.bundle(1, [1, 2])
    shop.bundle(2, [1, 3], status_code=0)


def test_attribution_includes_post_order_views_but_not_multi_product_views(shop):
    shop.order(1, line(1), line(2), visitor_id=TREATED.upper())
    shop.view(1, time=at(days=5))
    shop.view(2, product_ids="P2,P3")
    assert column(shop.ask(experiment.view_attributed_lines), "product_id") == ["P1"]


def test_only_control_cohort_requires_matching_config_feed(shop):
    shop.products(4, feed_id=11)
    shop.bundle(3, [4])
    for order, visitor in enumerate([TREATED, CONTROLLED]):
        shop.order(order, line(4), visitor_id=visitor)
        shop.view(4, visitor)
    assert column(shop.ask(experiment.view_attributed_lines), "cohort") == ["treatment"]


def test_discounts_are_split_and_prorated_at_the_rounded_percentage(shop):
    shop.view(1)
    shop.view(1, CONTROLLED)
    shop.order(1, line(1, 200), line(9, 100, product_name="Other"), discount_amount=-15)
    shop.order(2, line(1), discount_amount=2)
    shop.order(3, line(1, 0), discount_amount=2)
    shop.order(4, line(1), discount_amount=6, visitor_id=CONTROLLED)
    for order in (1, 2, 4):
        shop.checkout(order, 1, discount=5)
    amounts_df = shop.ask(experiment.attributed_order_amounts)
    columns = [
        "unique_order_id",
        "cohort",
        "bundle_discount",
        "other_pct",
        "other_discount",
    ]
    assert rows(amounts_df, *columns) == [
        (1, "treatment", 5, Decimal("3.3333"), Decimal("6.6666")),
        (2, "treatment", 5, -30, 0),
        (3, "treatment", 0, None, 0),
        (4, "control", 0, 60, 6),
        (4, "treatment", 5, 10, 1),
    ]


def test_unviewed_line_is_counted_once_per_bundle(shop):
    shop.order(1, line(1, 10, quantity=3))
    shop.checkout(1, 1)
    shop.checkout(1, 2)
    labelled_df = shop.ask(experiment.core_item_labels)
    labels = rows(labelled_df, "bundle_label", "quantity", "is_core_product")
    assert labels == [("1", 1, "Yes")] * 2 + [("2", 1, "Yes")] * 2
    assert rows(shop.ask(experiment.daily_treatment_report), *DAILY_AMOUNT_COLUMNS) == [
        (20, 20, 40)
    ]


def test_duplicate_order_loads_fan_out_in_treatment_report(shop):
    for order in (1, 2):
        shop.order(order, line(1, 10), line(2, 5), client_order_id="O1")
    shop.checkout(1, 1)
    report_df = shop.ask(experiment.daily_treatment_report)
    assert rows(report_df, *DAILY_AMOUNT_COLUMNS, "no_of_transactions") == [
        (60, 60, 80, 4)
    ]


def test_custom_brand_experiment_reports_final_hour_on_next_business_date(shop):
    shop.config(101)
    shop.bundle(3, [1], config_id=101)
    shop.view(1, CONTROLLED)
    brand_line = line(1, product_name="New VELMO soap")
    shop.order(
        1,
        brand_line,
        line(1),
        visitor_id=CONTROLLED,
        order_time=datetime(2016, 12, 31, 23, 30),
    )
    shop.order(2, brand_line, visitor_id=CONTROLLED, order_time=datetime(2017, 1, 1))
    brand_experiment = replace(EXPERIMENT, brand="Velmo")
    scope = JobScope(config_id=CONFIG)
    after = shop.run(
        reporting.publish_control_report, experiment=brand_experiment, scope=scope
    )
    report = rows(
        after.daily_control_report, "config_id", "day_label", "total_order_amount"
    )
    assert report == [(CONFIG, "01 Jan 17", 10)]


def test_last_view_attribution_uses_inclusive_seven_day_lookback(shop):
    shop.order(1, line(1), line(2), line(3))
    shop.view(1, time=at(days=-7))
    shop.view(1, time=at(microseconds=1))
    shop.view(2, time=at(days=-7, microseconds=-1))
    shop.view(3)
    shop.view(3, bundle_id_list=None)
    lines_df = shop.ask(experiment.last_view_attribution)
    attributions = rows(lines_df, "line_id", "request_id", "bundles_shown")
    assert attributions == [(1, 1, True), (2, None, None), (3, 5, False)]


def test_zero_variance_yields_lift_but_null_t_statistic(shop, many_tasks):
    for order in range(14):
        visitor, amount = [(TREATED, "0.3"), (CONTROLLED, "0.1")][order % 2]
        shop.order(order, visitor_id=visitor, order_amount=amount)
    comparison_df = shop.ask(experiment.experiment_aov_lift)
    assert rows(comparison_df, "lift", "welch_t") == [(pytest.approx(2), None)]


def test_funnel_counts_steps_only_in_chronological_order(shop):
    journeys = {"a0": (0, 1, 2), "b0": (1, 0, 2), "c0": (0, 2, 1), "d0": (0, 0, 0)}
    for order, (visitor, (view_hour, cart_hour, order_hour)) in enumerate(
        journeys.items()
    ):
        shop.view(1, visitor, at(hours=view_hour))
        shop.view(1, visitor, at(hours=cart_hour), page_type="checkout_cart")
        shop.order(order, visitor_id=visitor, order_time=at(hours=order_hour))
    assert rows(
        shop.ask(experiment.purchase_funnel), "viewed", "carted", "ordered"
    ) == [(4, 3, 2)]
