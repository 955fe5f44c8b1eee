"""Estimates stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartweave.functions.times import timestamp_ntz_lit
from cartweave.operators import experiment_statistics, sketches
from cartweave.plans import maintenance, reporting
from cartweave.queries import estimates
from cartweave.queries.season import EXPERIMENT
from cartweave.sources.tables import Tables
from tests.support.results import connect_duckdb, rows
from tests.support.shop import NOON, at


def generate_requests(spark, num_rows, visitor_expr):
    """Generate views of one product, deriving visitor IDs from a SQL expression over ``id``."""
    return spark.range(num_rows).select(
        "id",
        F.lit(1).alias("client_id"),
        F.expr(f"concat({visitor_expr}, 'a')").alias("client_visitor_id"),
        F.lit("P1").alias("product_ids"),
        F.lit("catalog_product_view").alias("page_type"),
    )


@pytest.mark.parametrize(
    ("query", "exact"),
    [
        (
            estimates.approx_product_reach,
            """SELECT client_id, product_ids, count(*), count(DISTINCT visitor) FROM known
               WHERE lower(page_type) = 'catalog_product_view' AND product_ids <> ''
               GROUP BY ALL""",
        ),
        (
            estimates.approx_rolling_visitors,
            """SELECT DISTINCT client_id, cohort, day,
                      count(DISTINCT visitor) OVER (days RANGE CURRENT ROW),
                      count(DISTINCT visitor) OVER (days RANGE INTERVAL 6 DAY PRECEDING)
               FROM known WHERE day IS NOT NULL
               WINDOW days AS (PARTITION BY client_id, cohort ORDER BY day)""",
        ),
        (
            estimates.approx_heavy_visitors,
            """SELECT client_id, visitor, count(*) AS n, sum(n) OVER (PARTITION BY client_id) AS m
               FROM known GROUP BY client_id, visitor QUALIFY 100 * n >= m""",
        ),
    ],
    ids=["reach", "rolling", "heavy"],
)
def test_sketches_are_exact_at_low_cardinality(spark, rough_tables, query, exact):
    known_visitors_sql = """
        SELECT *, lower(client_visitor_id) AS visitor, CAST(search_date AS DATE) AS day,
               if(regexp_matches(visitor, '[789f]$'), 'control', 'treatment') AS cohort
        FROM bundle_requests WHERE client_id IS NOT NULL AND client_visitor_id <> ''
    """
    expected = (
        connect_duckdb(rough_tables)
        .execute(f"WITH known AS ({known_visitors_sql}) {exact}")
        .fetchall()
    )
    assert rows(query(spark, str(rough_tables))) == sorted(expected)


def test_reach_is_within_tolerance_and_ignores_duplicates_case_and_order(spark):
    views_df = generate_requests(spark, 100_000, "id")
    ((estimate,),) = rows(sketches.estimate_product_reach(views_df), "visitors")
    assert estimate == pytest.approx(100_000, rel=0.04)
    uppercase_df = views_df.withColumn(
        "client_visitor_id", F.upper("client_visitor_id")
    )
    reach_df = sketches.estimate_product_reach(
        views_df.union(uppercase_df).repartition(5)
    )
    assert rows(reach_df, "view_count", "visitors") == [(200_000, estimate)]


def test_rolling_week_deduplicates_visitors_and_skips_empty_days(spark):
    day = F.expr("CAST(id DIV 20000 AS INT)")
    views_df = generate_requests(spark, 200_000, "id - 10000 * (id DIV 20000)").where(
        day != 8
    )
    dated_df = views_df.withColumn(
        "search_date", timestamp_ntz_lit(NOON) + F.make_dt_interval(day)
    )
    rolling_df = sketches.rolling_visitors(
        sketches.build_daily_visitor_sketches(dated_df)
    )
    dates, daily, weekly = zip(
        *rows(rolling_df, "request_date", "day_visitors", "week_visitors")
    )
    assert list(dates) == [
        NOON.date() + timedelta(days) for days in range(10) if days != 8
    ]
    assert daily == pytest.approx([20_000] * 9, rel=0.04)
    assert weekly == pytest.approx(
        [n * 10_000 for n in (2, 3, 4, 5, 6, 7, 8, 8, 8)], rel=0.04
    )


def test_visitor_sketches_are_retained_after_log_archival(shop):
    for visitor, days in [("a0", -2), ("b0", -2), ("A0", 0), ("", 0)]:
        shop.view(1, visitor, at(days=days))
    warehouse = shop.warehouse()
    warehouse.execute(reporting.summarize_visitors, "first")
    warehouse.execute(maintenance.archive_request_log, "first", before=NOON)
    after = warehouse.execute(reporting.summarize_visitors, "second")
    assert rows(after.rolling_visitors, "day_visitors", "week_visitors") == [
        (1, 2),
        (2, 2),
    ]


def test_detects_heavy_hitters_in_long_tail_distribution(spark):
    visitor_expr = "CASE WHEN id % 100 = 0 THEN 'edge' WHEN id % 250 = 1 THEN 'light' "
    visitor_expr += "WHEN id % 5 = 2 THEN 'crawler' ELSE string(id) END"
    heavy_hitters_df = sketches.find_heavy_hitter_visitors(
        generate_requests(spark, 300_000, visitor_expr)
    )
    actual = rows(heavy_hitters_df, "visitor_id", "requests")
    assert dict(actual) == pytest.approx(
        {"crawlera": 60_000, "edgea": 3_000}, abs=1_500
    )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, samples):
    groups = connect_duckdb(samples / "sf0.1").execute("""
        SELECT client_id,
               CASE WHEN coalesce(visitor_id, '') = '' THEN 'none'
                    WHEN regexp_matches(visitor_id, '[789fF]$') THEN 'control' ELSE 'treatment' END,
               list(order_amount ORDER BY order_amount)
        FROM sale_orders
        WHERE lower(order_status) IN ('complete', 'processing') AND order_amount IS NOT NULL
        GROUP BY ALL
        """)
    amounts_by_group = {
        (client, cohort): amounts for client, cohort, amounts in groups.fetchall()
    }
    actual = rows(estimates.approx_order_value_quantiles(spark, str(samples / "sf0.1")))
    assert [row[:2] for row in actual] == sorted(amounts_by_group)
    for client, cohort, count, *quantiles in actual:
        amounts, tolerance = amounts_by_group[client, cohort], 0.01 * count + 1
        assert count == len(amounts)
        for probability, value in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            min_rank = bisect_left(amounts, value) + 1
            max_rank = bisect_right(amounts, value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_interval_approximates_visitor_level_bootstrap_and_is_deterministic(
    spark, samples
):
    arms = connect_duckdb(samples / "sf0.1").execute("""
        SELECT client_id, regexp_matches(visitor, '[789f]$'), list(amount), list(orders)
        FROM (SELECT client_id, lower(visitor_id) AS visitor,
                     CAST(sum(order_amount) AS DOUBLE) AS amount, count(*) AS orders
              FROM sale_orders
              WHERE lower(order_status) IN ('complete', 'processing') AND order_amount IS NOT NULL
                AND visitor_id <> '' AND strftime(order_time, '%Y-%m') = '2016-12'
              GROUP BY ALL)
        GROUP BY ALL
        HAVING count(*) >= 100
        """)
    rng, means = np.random.default_rng(1), {}
    for client, is_control, amounts, order_counts in arms.fetchall():
        weights = rng.multinomial(
            len(order_counts),
            np.full(len(order_counts), 1 / len(order_counts)),
            size=4000,
        )
        draws = weights @ amounts / (weights @ order_counts)
        means[client, is_control] = sum(amounts) / sum(order_counts), draws

    actual = rows(estimates.bootstrap_aov_interval(spark, str(samples / "sf0.1")))
    large_sample_rows = [row for row in actual if (row[0], True) in means]
    assert large_sample_rows
    for client, difference, *bounds in large_sample_rows:
        treatment_mean, treatment_draws = means[client, False]
        control_mean, control_draws = means[client, True]
        low, high = np.quantile(treatment_draws - control_draws, [0.025, 0.975])
        assert difference == pytest.approx(treatment_mean - control_mean)
        assert bounds == pytest.approx([low, high], abs=0.1 * (high - low))

    repartitioned_df = Tables.from_folder(
        spark, str(samples / "sf0.1")
    ).sale_orders.repartition(5)
    assert (
        rows(
            experiment_statistics.bootstrap_order_value_interval(
                repartitioned_df, EXPERIMENT
            )
        )
        == actual
    )
