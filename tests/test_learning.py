"""Test that the models beat simple baselines on held-out data and handle small or unusual inputs."""

from collections import defaultdict
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cartweave import Tables
from cartweave.learning import cold_start
from cartweave.queries import models
from tests.support.results import column, connect_duckdb, rows
from tests.support.shop import CONFIG, NOON, at, line


def run_on_full_sample(spark, samples, query) -> pd.DataFrame:
    return query(spark, str(samples / "sf0.1")).toArrow().to_pandas()


def grouped(triples) -> dict:
    groups = defaultdict(set)
    for config_id, anchor_id, partner_id in triples:
        groups[config_id, anchor_id].add(partner_id)
    return groups


def random_hit_probability(num_candidates: int, num_relevant: int, k: int = 5) -> float:
    k = min(k, num_candidates)
    return 1 - comb(num_candidates - num_relevant, k) / comb(num_candidates, k)


OFFERS_SQL = """
    WITH offers AS (
        SELECT client_id, lower(client_visitor_id) AS visitor, bundle_id, min(search_date) AS since
        FROM bundle_requests, unnest(string_split(bundle_id_list, ',')) AS listed(token)
        JOIN bundles ON CAST(bundle_id AS VARCHAR) = trim(token, ' ')
        WHERE client_id IS NOT NULL AND client_visitor_id <> ''
        GROUP BY ALL
    )
    SELECT *, EXISTS (SELECT 1 FROM sale_orders s JOIN bundle_orders t USING (client_order_id)
                      WHERE s.client_id = o.client_id AND lower(s.visitor_id) = o.visitor
                        AND t.bundle_id = o.bundle_id
                        AND s.order_time BETWEEN since AND since + INTERVAL 24 HOUR)
    FROM offers o WHERE since >= DATE '2017-01-01'
"""
CUSTOMERS_SQL = """
    SELECT client_id, customer_id, DATE '2017-01-15' - CAST(max(order_time) AS DATE), count(*),
           coalesce(sum(order_amount), 0)
    FROM sale_orders
    WHERE customer_id > 0 AND order_time < DATE '2017-01-15'
      AND lower(order_status) IN ('complete', 'processing')
    GROUP BY ALL
"""
WEEKLY_ORDERS_SQL = """
    SELECT client_id, product_id, count(DISTINCT unique_order_id) FILTER (day BETWEEN -7 AND -1),
           count(DISTINCT unique_order_id) FILTER (day BETWEEN 0 AND 6)
    FROM (SELECT *, CAST(order_time AS DATE) - DATE '2017-01-08' AS day FROM sale_orders)
    JOIN order_items USING (unique_order_id)
    WHERE product_id IS NOT NULL AND lower(order_status) IN ('complete', 'processing')
    GROUP BY ALL HAVING min(day) < 0
"""


@pytest.mark.parametrize(
    ("query", "facts"),
    [
        (models.learn_bundle_uptake, OFFERS_SQL),
        (models.learn_customer_segments, CUSTOMERS_SQL),
        (models.forecast_product_demand, WEEKLY_ORDERS_SQL),
    ],
    ids=["uptake", "segments", "demand"],
)
def test_output_matches_sql_and_has_valid_predictions_on_dirty_data(
    spark, rough_tables, query, facts
):
    actual = rows(query(spark, str(rough_tables)))
    assert [row[:-1] for row in actual] == sorted(
        connect_duckdb(rough_tables).execute(facts).fetchall()
    )
    assert all(0 <= row[-1] < np.inf for row in actual)


def test_uptake_model_auc_exceeds_threshold(spark, samples):
    offers = run_on_full_sample(spark, samples, models.learn_bundle_uptake)
    assert offers["probability"].between(0, 1).all()
    num_positives = offers["bought"].sum()
    num_negatives = (~offers["bought"]).sum()
    mean_rank = offers["probability"].rank()[offers["bought"]].mean()
    auc = (mean_rank - (num_positives + 1) / 2) / num_negatives
    assert auc > 0.65


def test_offer_is_labeled_bought_only_within_24_hours_of_first_impression(shop):
    shop.bundle(1, [1, 2])
    for order_id, (visitor_id, hours) in enumerate(
        {"a0": 24, "b0": 25, "c0": -1}.items()
    ):
        shop.view(1, visitor_id, at(days=30), bundle_id_list=" 1,01,99")
        shop.view(1, visitor_id, at(days=30, hours=5))
        shop.order(
            order_id, visitor_id=visitor_id.upper(), order_time=at(days=30, hours=hours)
        )
        shop.checkout(order_id, 1)
    offers = rows(shop.ask(models.learn_bundle_uptake), "visitor_id", "bought")
    assert offers == [("a0", True), ("b0", False), ("c0", False)]


def test_category_model_held_out_accuracy_exceeds_threshold(spark, samples):
    products = run_on_full_sample(spark, samples, models.learn_product_categories)
    held_out = products[products["split"] == "test"]
    assert products["predicted_category"].notna().all()
    assert (held_out["label"] == held_out["predicted_category"]).mean() > 0.75


def test_category_model_predicts_only_training_labels(shop):
    shop.products(1, 2, 3, 4, product_name="Soft Lamp", category_ids=[9, 7])
    shop.products(11, 12, 13, product_name="Soft Tent", category_ids=[8])
    shop.products(5, product_name="TENT", category_ids=[99])
    shop.products(6, product_name="?", category_ids=[None])
    shop.products(7, product_name=None)
    predictions_df = shop.ask(models.learn_product_categories).where("split <> 'train'")
    assert rows(predictions_df) == [(5, "test", 99, 8), (6, "unlabelled", None, 7)]


def test_segments_explain_most_of_the_variance(spark, samples):
    customers = run_on_full_sample(spark, samples, models.learn_customer_segments)
    log_features = np.log1p(
        customers[["recency_days", "order_count", "spend"]].astype(float).clip(lower=0)
    )
    features = (log_features - log_features.mean()) / log_features.std()
    residuals = features - features.groupby(customers["segment"]).transform("mean")
    assert set(customers["segment"]) == set(range(5))
    assert (residuals**2).sum().sum() < 0.35 * (features**2).sum().sum()


def test_identical_customers_share_a_segment(shop):
    for customer_id in (1, 2):
        shop.order(customer_id, customer_id=customer_id, order_amount=-5)
    assert len(set(column(shop.ask(models.learn_customer_segments), "segment"))) == 1


def test_forecast_beats_last_week_and_zero_baselines(spark, samples):
    products = run_on_full_sample(spark, samples, models.forecast_product_demand)

    def compute_msle(forecast):
        return ((np.log1p(forecast) - np.log1p(products["actual_orders"])) ** 2).mean()

    assert (products["forecast"] >= 0).all()
    assert compute_msle(products["forecast"]) < min(
        compute_msle(products["last_week_orders"]), compute_msle(0)
    )


def test_forecast_has_no_data_leakage_from_target_week(shop):
    for order_id, days in enumerate([0, 10, 20, 25]):
        shop.order(order_id, line(1), line(order_id % 2), order_time=at(days=days))
    before = rows(shop.ask(models.forecast_product_demand), "product_id", "forecast")
    shop.order(9, line(1), line(5), order_time=at(days=30))
    assert (
        rows(shop.ask(models.forecast_product_demand), "product_id", "forecast")
        == before
    )


def test_cold_start_hit_rate_on_held_out_partners_beats_random_baseline(spark, samples):
    tables = Tables.from_folder(spark, str(samples / "sf0.1"))
    is_held_out = F.col("internal_product_id") % 10 == 0
    train_tables = tables.replacing(
        bundle_items=tables.bundle_items.where(~is_held_out)
    )
    proposals_df = cold_start.cold_start_bundles(
        train_tables, created_since=at(days=-10_000)
    )
    proposed_partners = grouped(
        rows(proposals_df, "config_id", "anchor_id", "partner_id")
    )
    ground_truth = connect_duckdb(samples / "sf0.1").execute("""
        SELECT config_id, a.internal_product_id, list(DISTINCT b.internal_product_id),
               (SELECT count(*) FROM products p WHERE p.feed_id = c.feed_id)
        FROM configs c JOIN bundles USING (config_id)
        JOIN bundle_items a USING (bundle_id) JOIN bundle_items b USING (bundle_id)
        WHERE a.internal_product_id % 10 = 0 AND a.internal_product_id <> b.internal_product_id
        GROUP BY config_id, c.feed_id, a.internal_product_id
        """)
    hits = random_hits = 0
    for config_id, anchor_id, partners, feed_size in ground_truth.fetchall():
        hits += bool(proposed_partners[config_id, anchor_id] & set(partners))
        random_hits += random_hit_probability(
            feed_size, len(partners), len(proposed_partners[config_id, anchor_id])
        )
    assert hits > 5 * random_hits > 0


def test_cold_start_proposes_only_sellable_and_affordable_similar_products(shop):
    shop.config(CONFIG, affordability_upsell_price_limit=10)
    shop.products(1, 2, product_name="Velmo Lamp", created_date=None)
    shop.products(3, product_name="VELMO Shade")
    shop.products(4, product_name="Velmo Bulb", price="11.01", created_date=None)
    shop.products(5, product_name="Velmo Cord", product_status=0)
    shop.products(6, product_name=None, category_ids=None)
    shop.bundle(1, [1, 2])
    proposals_df = cold_start.cold_start_bundles(shop.tables(), NOON)
    assert rows(proposals_df, "anchor_id", "partner_id") == [(3, 1), (3, 2)]
