"""Test the discovery of bundle candidates against hand-computed results."""

from datetime import date

from cartweave.operators.discovery import new_unbundled_products
from cartweave.plans import reporting
from cartweave.queries import discovery
from cartweave.settings import JobScope
from tests.support.results import column, rows
from tests.support.shop import CLIENT, CONFIG, FEED, NOON, at


def test_new_product_requires_allowed_category_and_no_exclusion_or_bundle(shop):
    shop.config(CONFIG, excluded_category_ids=[9, None])
    shop.products(1, category_ids=[9, 1])
    shop.products(2, category_ids=[9, None])
    shop.products(3, category_ids=None)
    shop.products(4, excluded_config_ids=[555])
    shop.products(5, 7)
    shop.products(6, created_date=at(seconds=-1))
    shop.bundle(1, [5], status_code=0)
    for product in range(1, 7):
        shop.view(product)
    shop.view(7, product_ids="P7,P1")
    assert column(new_unbundled_products(shop.tables(), NOON), "product_name") == ["N1"]


def test_config_flag_controls_eligible_product_types(shop):
    for config, flag in {101: 1, 102: 2, 103: None}.items():
        shop.config(config, configurable_product_bundles_allowed=flag)
    for product, product_type in enumerate(["Simple", "configurable", "grouped"]):
        shop.products(product, product_type=product_type)
        shop.view(product)
    actual = rows(
        new_unbundled_products(shop.tables(), NOON), "config_id", "product_name"
    )
    assert actual == [(CONFIG, "N0"), (101, "N0"), (101, "N1")]


def test_config_scoped_report_keeps_most_viewed_products(shop):
    shop.config(101)
    shop.products(1, 2, 3)
    for product in (1, 2, 3, 3):
        shop.view(product, visitor=None)
    scope = JobScope(CLIENT, CONFIG, FEED)
    after = shop.run(
        reporting.publish_new_products, created_since=NOON, scope=scope, limit=2
    )
    report = rows(after.new_unbundled_products)
    assert report == [(CONFIG, 1, "N3", "/3", 2), (CONFIG, 2, "N1", "/1", 1)]


def test_trend_compares_against_previous_calendar_week(shop):
    for weeks in (0, 0, 1, 3):
        shop.view(1, time=at(weeks=weeks))
    trends = rows(
        shop.ask(discovery.trending_products), "week_start", "previous_count", "gain"
    )
    assert trends == [(date(2016, 12, 5), 0, 2), (date(2016, 12, 26), 0, 1)]


def test_next_viewed_counts_only_consecutive_views_within_30_minutes(shop):
    for product, seconds in [(1, 0), (1, 60), (2, 1860), (3, 3661), (4, 3661)]:
        shop.view(product, time=at(seconds=seconds))
    transitions = rows(
        shop.ask(discovery.next_viewed_products), "product_id", "next_product_id"
    )
    assert transitions == [("P1", "P2"), ("P3", "P4")]
