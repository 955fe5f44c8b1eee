"""Test physical plans for column pruning, predicate pushdown and single-partition bottlenecks."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from cartweave.operators import request_log
from cartweave.plans import reporting
from cartweave.queries import (
    baskets,
    bundles,
    cross_sell,
    discovery,
    experiment,
    maintenance,
    orders,
    sales,
)
from cartweave.queries.season import EXPERIMENT
from cartweave.settings import JobScope
from cartweave.sources.warehouse import Warehouse, dry_run
from tests.support.results import frame, get_output_row_counts
from tests.support.shop import CONFIG

# A single-partition exchange is allowed only for a global aggregate, which gets one row per task.
SINGLE_PARTITION_PATTERN = r"Exchange SinglePartition.*\n(?!.*Aggregate\(keys?=\[\])"
UNSCALABLE_PLAN_PATTERN = (
    f"CartesianProduct|BroadcastNestedLoopJoin|EvalPython|{SINGLE_PARTITION_PATTERN}"
)


@pytest.fixture
def plans_of(spark, samples, configure, monkeypatch):
    """Return a function that runs a query and returns the physical plans of its writes and result."""
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())

    def capture_plan_and_write(writer, path):
        capture_plan(writer._df)
        original_write(writer, path)

    def run_query(query) -> str:
        capture_plan(query(spark, str(samples / "sf0.001")))
        return "\n".join(plans)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return run_query


def find_table_scans(plans: str, table_name: str) -> list[str]:
    return [line for line in plans.splitlines() if f"/{table_name}.parquet" in line]


@pytest.mark.parametrize(
    "query",
    [
        orders.ingest_bulk_orders,
        orders.unknown_staged_emails,
        cross_sell.revenue_coverage_report,
        bundles.generate_bundles,
        baskets.association_rules,
        sales.revenue_concentration,
    ],
)
def test_plan_has_no_cross_join_python_udf_or_single_partition_exchange(
    plans_of, query
):
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plans_of(query))


def test_experiment_scans_requests_and_orders_once_with_date_filter_pushdown(plans_of):
    plans = plans_of(experiment.daily_treatment_report)
    (log_scan,), (order_scan,) = find_table_scans(
        plans, "bundle_requests"
    ), find_table_scans(plans, "sale_orders")
    assert "GreaterThanOrEqual(search_date,2016-11-24" in log_scan
    assert "LessThan(order_time,2017-01-01" in order_scan
    assert "user_agent" not in order_scan
    assert not re.search(UNSCALABLE_PLAN_PATTERN, plans)


def test_single_config_report_pushes_down_client_filter(plans_of):
    def run_single_config_report(spark, data_dir):
        job = reporting.publish_control_report
        scope = JobScope(config_id=4)
        after = dry_run(spark, data_dir, job, experiment=EXPERIMENT, scope=scope)
        return after.daily_control_report

    plans = plans_of(run_single_config_report)
    (log_scan,), (order_scan,) = find_table_scans(
        plans, "bundle_requests"
    ), find_table_scans(plans, "sale_orders")
    assert "EqualTo(client_id,5)" in log_scan
    assert "EqualTo(client_id,5)" in order_scan


def test_new_product_report_prunes_log_columns_and_limits_rows_before_shuffle(plans_of):
    plans = plans_of(discovery.new_unbundled_products)
    (log_scan,) = find_table_scans(plans, "bundle_requests")
    assert log_scan.endswith(
        "struct<client_id:bigint,product_ids:string,page_type:string>"
    )
    assert re.search(r"WindowGroupLimit .* 100, Partial", plans)


def test_purge_shuffles_request_log_only_to_rebalance_partitions(plans_of, many_tasks):
    plans = plans_of(maintenance.purge_anonymous_requests).split("AdaptiveSparkPlan")
    (rewrite_plan,) = [plan for plan in plans if "page_type" in plan]
    (shuffle,) = re.findall("Exchange hashpartitioning.*", rewrite_plan)
    assert "REBALANCE_PARTITIONS_BY_COL" in shuffle


def test_purge_pushes_filters_down_to_scan(spark, samples, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    tables = Warehouse.scratch(spark, samples / "sf0.001").tables()
    requests_df = tables.bundle_requests
    batch_df = frame(spark, [(5, 1)], "client_id long, lowest_removed_id long")
    plan = (
        request_log.get_purged_rows(requests_df, batch_df, client_id=5)
        ._jdf.queryExecution()
        .executedPlan()
    )
    (scan,) = find_table_scans(plan.toString(), "bundle_requests")
    assert "EqualTo(client_visitor_id,)" in scan and "EqualTo(client_id,5)" in scan


@pytest.mark.parametrize(
    "query", [experiment.daily_control_report, orders.remove_reloaded_orders]
)
def test_line_items_are_semi_joined_to_orders_before_aggregation(plans_of, query):
    partial_agg_pattern = (
        r"HashAggregate\(keys=\[unique_order_id#\d+L\], functions=\[partial_.*\n"
    )
    assert re.search(
        partial_agg_pattern + r"(.*Project.*\n)?.*LeftSemi", plans_of(query)
    )


@pytest.mark.parametrize(
    "query", [bundles.match_existing_bundles, bundles.score_itemsets]
)
def test_aggregates_only_bundles_relevant_to_itemsets(shop, configure, query):
    configure({"spark.sql.adaptive.enabled": "false"})
    shop.products(*range(100))
    shop.itemset(1, "0,1")
    for bundle_id in range(50):
        shop.bundle(
            bundle_id, [2 * bundle_id, 2 * bundle_id + 1], config_id=CONFIG + bundle_id
        )
    result_df = shop.ask(query)
    assert len(result_df.collect()) == 1
    assert set(
        get_output_row_counts(result_df, r"HashAggregate\(keys=\[bundle_id#")
    ) == {1}
