"""Fan-out from large bundles, hot items and hot visitors is bounded and spread across tasks."""

from datetime import timedelta
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartweave.learning import categories
from cartweave.operators import recommendation_coverage, recommendations
from cartweave.operators.experiment_statistics import bootstrap_order_value_interval
from cartweave.operators.relational import graphs, sets
from cartweave.queries.season import EXPERIMENT
from cartweave.streaming import sales
from tests.support.results import column, frame, rows
from tests.support.shop import CONFIG, at

SETS_SCHEMA = "scope long, set_id long, item long"


@pytest.fixture
def watch(monkeypatch):
    """Return a helper that spies on a module's function and records its return values in a list."""

    def install_spy(module, name):
        results, original = [], getattr(module, name)

        def spy(*args, **kwargs):
            results.append(original(*args, **kwargs))
            return results[-1]

        monkeypatch.setattr(module, name, spy)
        return results

    return install_spy


@pytest.mark.parametrize(
    "other_config", [CONFIG, 101], ids=["same config", "another config"]
)
def test_duplicate_listings_in_large_bundle_yield_bounded_candidate_pairs(
    shop, watch, other_config
):
    shop.config(101, feed_id=11)
    prices = np.random.default_rng(0).integers(1, 50, 2000)
    for product, price in enumerate(prices.tolist()):
        shop.products(product, price=price)
        listing = {"product_url": f"/{product}", "product_name": f"N{product}"}
        shop.products(2000 + product, feed_id=11, price=price, **listing)
    shop.bundle(1, range(2000), product_count=2)
    shop.bundle(2, range(2000, 4000), config_id=other_config)
    pair_dfs = watch(recommendations, "candidate_pairs")
    ranked = rows(
        recommendations.rank_partners(shop.tables()), "anchor_id", "rank", "partner_id"
    )
    eligible_mask = (prices <= prices[:, None]) & ~np.eye(2000, dtype=bool)
    top_partners = (enumerate(np.flatnonzero(row)[:5], 1) for row in eligible_mask)
    assert ranked == [
        (anchor, *entry)
        for anchor, entries in enumerate(top_partners)
        for entry in entries
    ]
    assert pair_dfs[0].count() < 2000 * 40


def test_duplicate_large_bundles_are_not_joined_to_each_other(spark, shop, watch):
    shop.products(*range(300))
    for bundle_id in (1, 2):
        shop.bundle(bundle_id, range(300), product_count=2)
    sweep_joins = watch(recommendation_coverage, "tiled_join")
    graph_joins = watch(graphs, "tiled_join")
    sweep_df = recommendation_coverage.sweep_price_limits(shop.tables(), limits=[0])
    memberships = [(0, group, node) for group in (1, 2) for node in range(300)]
    counts_df = graphs.count_neighbours(
        frame(spark, memberships, "scope long, group long, node long")
    )
    assert (column(sweep_df, "pairs"), set(column(counts_df, "neighbours"))) == (
        [300 * 299],
        {299},
    )
    assert sweep_joins[0].isEmpty() and graph_joins[0].isEmpty()


@pytest.mark.parametrize(
    "join",
    [
        lambda df: sets.containment_join(df, df),
        lambda df: sets.similarity_join(df, Fraction(1)),
    ],
    ids=["containment", "similarity"],
)
def test_set_join_tiles_hot_key_across_partitions(spark, watch, many_tasks, join):
    candidate_dfs = watch(sets, "tiled_join")
    join(frame(spark, [(0, set_id, 7) for set_id in range(1500)], SETS_SCHEMA))
    partition_sizes = column(
        candidate_dfs[0].groupBy(F.spark_partition_id()).count(), "count"
    )
    assert max(partition_sizes) < 0.6 * sum(partition_sizes)


def test_category_prediction_avoids_per_category_fan_out(shop, watch):
    for product in range(1, 200):
        shop.products(
            product, product_name=f"Lamp {'abc'[product % 3]}", category_ids=[product]
        )
    joined_dfs = watch(categories, "skew_join")
    assert categories.predict_categories(shop.tables().products).count() == 199
    (scored_words_df,) = [df for df in joined_dfs if "scores" in df.columns]
    assert scored_words_df.count() <= 3 * 3


def test_hot_visitor_events_are_spread_across_join_keys(shop, watch):
    for minute in range(0, 1440, 10):
        shop.view(1, time=at(minutes=-minute))
    shop.order(1)
    tables = shop.tables()
    join_inputs = watch(sales, "with_event_time")
    one_day = timedelta(days=1)
    assert (
        sales.match_offers(tables.bundle_requests, tables.sale_orders, one_day).count()
        == 144
    )
    assert join_inputs[0].select("slot", "salt").distinct().count() >= 8


def test_bootstrap_clusters_orders_by_visitor_at_scale(spark):
    # Each of 40,000 visitors orders the same amount four times; the repeats must not narrow the interval.
    visitor = F.floor(F.col("id") / 4)
    orders_df = spark.range(160_000).select(
        F.lit(1).alias("client_id"),
        F.concat(visitor, F.when(visitor < 20_000, "0").otherwise("7")).alias(
            "visitor_id"
        ),
        F.lit("complete").alias("order_status"),
        F.lit("2016-12-10").cast("timestamp_ntz").alias("order_time"),
        (visitor % 2 * 20).cast("decimal(12,4)").alias("order_amount"),
    )
    ((_, difference, *bounds),) = rows(
        bootstrap_order_value_interval(orders_df, EXPERIMENT, resamples=600)
    )
    margin = 1.96 * 10 * (2 / 20_000) ** 0.5
    assert difference == 0 and bounds == pytest.approx([-margin, margin], rel=0.15)
