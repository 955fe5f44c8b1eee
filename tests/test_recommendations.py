"""Test cross-sell recommendations and their reports against hand-computed results."""

import random

import pytest

from cartweave.operators.recommendations import rank_partners
from cartweave.plans import reporting
from cartweave.queries import cross_sell
from cartweave.settings import CrossSellSettings, JobScope
from tests.support.results import assert_matches_sql, column, rows
from tests.support.shop import CLIENT, CONFIG, FEED, line


def get_ranked_partners(anchor_id, ranked_df):
    anchor_df = ranked_df.where(f"anchor_id = {anchor_id}")
    return [partner_id for _, partner_id in rows(anchor_df, "rank", "partner_id")]


def test_price_limit_boundary_is_exact(shop):
    shop.config(CONFIG, affordability_upsell_price_limit=10)
    for product_id, price in {
        1: "100",
        2: "110",
        3: "110.0001",
        4: "100.0009",
        5: "110.001",
    }.items():
        shop.products(product_id, price=price)
    shop.bundle(1, [1, 2, 3])
    shop.bundle(2, [4, 3, 5])
    ranked_df = rank_partners(shop.tables())
    assert get_ranked_partners(1, ranked_df) == [2]
    assert get_ranked_partners(4, ranked_df) == [3]


def test_large_bundle_contributes_partners_but_not_anchors(shop):
    shop.products(1, 2, 3, 4, 5)
    shop.bundle(1, [1, 2])
    shop.bundle(2, [1, 3, 4, 5])
    pairs = rows(shop.ask(cross_sell.affordable_partners), "anchor_id", "partner_id")
    assert pairs == [(1, 2), (1, 3), (1, 4), (1, 5), (2, 1)]


def test_partners_rank_by_max_bundle_purchase_count_then_id(shop):
    shop.products(*range(1, 9))
    shop.bundle(1, [1, 7], purchase_count=3)
    shop.bundle(2, [1, 7], purchase_count=9)
    shop.bundle(3, [1, 2], purchase_count=None)
    shop.bundle(4, [1, 3, 4, 5, 6, 8], purchase_count=5)
    report_df = shop.ask(cross_sell.recommendation_url_report).where(
        "internal_product_id = 1"
    )
    assert column(report_df, "bundle_list") == ["/7,/3,/4,/5,/6"]


def test_duplicate_listings_merge_to_min_id_and_max_score(shop):
    shop.products(1)
    shop.products(2, 3, product_url=None, product_name="same")
    shop.products(4, product_url="same", product_name=None)
    shop.bundle(1, [1, 2, 4], purchase_count=1)
    shop.bundle(2, [1, 3], purchase_count=8)
    ranked_df = rank_partners(shop.tables()).where("anchor_id = 1")
    assert rows(ranked_df, "rank", "partner_id", "score") == [(1, 2, 8), (2, 4, 1)]


@pytest.mark.parametrize(
    ("query", "limit"),
    [
        (cross_sell.top_recommendations, "12.5"),
        (cross_sell.top_recommendations, "-30"),
        (cross_sell.price_limit_sweep, None),
    ],
)
def test_large_bundle_optimizations_match_reference_sql(spark, shop, query, limit):
    rng = random.Random(1)
    shop.config(CONFIG, affordability_upsell_price_limit=limit)
    for product_id in range(300):
        product_url = f"/{rng.randrange(250)}"
        price = rng.choice([10, 20, rng.randint(1, 10**6) / 10**4, "99999999.9999"])
        shop.products(
            product_id, price=price, product_url=product_url, product_name=None
        )
    for bundle_id, size in enumerate([2] * 20 + [70, 100, 150, 290]):
        purchase_count = rng.choice([None, 1, 2, 3])
        shop.bundle(
            bundle_id,
            rng.sample(range(300), size),
            product_count=2,
            purchase_count=purchase_count,
        )
    assert assert_matches_sql(spark, query, shop.folder()) > 0


def test_coverage_reports_first_matching_reason(shop):
    shop.products(1, product_status=None, price=0)
    shop.products(2, price=None, special_price=5)
    shop.products(3, excluded_config_ids=[None, CONFIG])
    shop.products(4, 5, 6)
    shop.products(7, price=20)
    shop.bundle(1, [5, 3, 5])
    shop.bundle(2, [6, 7])
    reasons = rows(
        shop.ask(cross_sell.catalog_coverage), "internal_product_id", "reason"
    )
    expected = "inactive unpriced excluded unbundled no_partner unaffordable covered"
    assert [reason for _, reason in reasons] == expected.split()


def test_cart_recommendations_rank_by_number_of_recommending_cart_products(shop):
    shop.products(1, 2, 3, 4)
    shop.bundle(1, [1, 2, 3])
    shop.bundle(2, [1, 4], purchase_count=50)
    shop.view(1, page_type="CHECKOUT_CART", product_ids=" P1,P2,,P1")
    recommendations = rows(
        shop.ask(cross_sell.cart_recommendations), "rank", "partner_id", "votes"
    )
    assert recommendations == [(1, 3, 2), (2, 4, 1)]


@pytest.fixture
def selling_shop(shop):
    shop.products(1, 2, 3)
    shop.products(4, visibility="NOT VISIBLE INDIVIDUALLY")
    shop.bundle(1, [1, 2, 4])
    shop.order(
        1, line(1, 10, 2), line(3, 50), line(4), line(2, None), order_status="canceled"
    )
    return shop


def test_single_run_publishes_all_three_reports_for_one_config(selling_shop):
    selling_shop.config(101)
    scope = JobScope(config_id=CONFIG)
    rules = CrossSellSettings(partners=1)
    after = selling_shop.run(
        reporting.publish_cross_sell_reports, scope=scope, rules=rules
    )
    assert column(after.recommendation_url_report, "bundle_list") == ["/1", "/1", "/2"]
    assert column(after.recommendation_name_report, "bundle_list") == ["N1", "N1", "N2"]
    columns = ["revenue_rank", "product_id", "revenue", "bundle_list"]
    report_rows = rows(after.revenue_coverage_report, *columns)
    assert report_rows == [
        (1, "P3", 50, None),
        (2, "P1", 20, "N2"),
        (3, "P2", None, "N1"),
    ]


def test_unknown_config_has_revenue_but_no_recommendations(selling_shop):
    selling_shop.rows["configs"].clear()
    scope = JobScope(CLIENT, CONFIG, FEED)
    after = selling_shop.run(reporting.publish_cross_sell_reports, scope=scope)
    assert after.top_recommendations.isEmpty()
    assert column(after.revenue_coverage_report, "bundle_list") == [None, None, None]


def test_scoped_publish_preserves_rows_of_other_configs(shop):
    shop.config(101, client_id=2)
    shop.products(1, 2, 3)
    for config_id in (CONFIG, 101):
        shop.bundle(config_id, [1, 2, 3], config_id=config_id)
    warehouse = shop.warehouse()

    def publish_and_count_rows(scope, max_partners):
        job = reporting.publish_recommendations
        rules = CrossSellSettings(partners=max_partners)
        after = warehouse.execute(job, repr(scope), scope=scope, rules=rules)
        return dict(rows(after.top_recommendations.groupBy("config_id").count()))

    assert publish_and_count_rows(JobScope(), 2) == {CONFIG: 6, 101: 6}
    assert publish_and_count_rows(JobScope(config_id=CONFIG), 1) == {CONFIG: 3, 101: 6}
    assert publish_and_count_rows(JobScope(client_id=2), 1) == {CONFIG: 3, 101: 3}


def test_scope_can_override_config_feed(shop):
    shop.products(1)
    shop.products(2, feed_id=11)
    shop.bundle(1, [1, 2])
    after = shop.run(
        reporting.publish_recommendations, scope=JobScope(config_id=CONFIG, feed_id=11)
    )
    assert rows(after.top_recommendations, "anchor_id", "partner_id") == [(2, 1)]
