"""Queries for the bundle A/B test: attribution steps, daily reports and significance tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.functions.money import TOTAL_TYPE, total
from cartweave.functions.shoppers import assign_cohort
from cartweave.operators import (
    attribution,
    attribution_reports,
    entities,
    experiment_statistics,
)
from cartweave.operators.entities import ORDER_ID_COL, VISITOR_KEY
from cartweave.plans import reporting
from cartweave.queries.season import EXPERIMENT
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import dry_run

_ATTRIBUTED_ORDER_KEY = ["config_id", "cohort", ORDER_ID_COL]


def visitor_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's distinct visitors with their experiment cohort."""
    requests = entities.get_visitor_requests(
        Tables.from_folder(spark, data_dir).bundle_requests
    )
    return (
        requests.select(VISITOR_KEY)
        .distinct()
        .withColumn("cohort", assign_cohort("visitor_id"))
    )


def cohort_exposures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product page requests that count as treatment or control exposures."""
    requests = Tables.from_folder(spark, data_dir).bundle_requests
    return attribution.get_cohort_exposures(requests, EXPERIMENT)


def view_attributed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the experiment brand's order lines where the buyer viewed the bundled product."""
    tables = Tables.from_folder(spark, data_dir)
    lines = attribution.get_qualifying_lines(tables, EXPERIMENT)
    value_cols = ["product_id", "product_price", "quantity", "total_price"]
    view_lines = attribution.get_view_attributed_lines(lines, tables, EXPERIMENT)
    return view_lines.select(
        "config_id", "line_id", "cohort", ORDER_ID_COL, *value_cols
    )


def bundle_purchase_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the experiment brand's order lines bought via a tracked bundle, flagging core lines."""
    tables = Tables.from_folder(spark, data_dir)
    lines = attribution.get_qualifying_lines(tables, EXPERIMENT)
    return attribution.get_bundle_purchase_lines(lines, tables).select(
        "config_id",
        "line_id",
        "bundle_id",
        ORDER_ID_COL,
        "product_id",
        "product_price",
        "is_core",
    )


def core_bundle_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order line for the core product of each purchased bundle."""
    return attribution.get_core_bundle_lines(bundle_purchase_lines(spark, data_dir))


def bundle_order_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the unit prices of the lines bought through bundles, per order."""
    lines_by_order = bundle_purchase_lines(spark, data_dir).groupBy(
        "config_id", ORDER_ID_COL
    )
    return lines_by_order.agg(total("product_price").alias("bundle_amount"))


def treatment_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order lines attributed to treatment through a view or a bundle purchase."""
    source_dfs = attribution.get_treatment_sources(
        Tables.from_folder(spark, data_dir), EXPERIMENT
    )
    return attribution.build_treatment_lines(*source_dfs).select(
        "config_id",
        "line_id",
        ORDER_ID_COL,
        "viewed",
        "copies",
        "quantity",
        "total_price",
    )


def core_item_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each treatment line with its bundle and whether it is that bundle's core item."""
    tables = Tables.from_folder(spark, data_dir)
    view_lines, bundle_lines = attribution.get_treatment_sources(tables, EXPERIMENT)
    lines = attribution.build_treatment_lines(view_lines, bundle_lines)
    return attribution.label_core_items(lines, bundle_lines)


def basket_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attributed order's line count and total value, used to prorate its discount."""
    tables = Tables.from_folder(spark, data_dir)
    order_ids = materialize(
        attribution_reports.get_attributed_lines(tables, EXPERIMENT).select(
            ORDER_ID_COL
        )
    )
    return entities.compute_basket_totals_for_orders(order_ids, tables.order_items)


def attributed_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every line of the attributed orders, including lines that were not attributed."""
    output_tables = dry_run(
        spark, data_dir, reporting.publish_attributed_baskets, experiment=EXPERIMENT
    )
    return output_tables.attributed_baskets


def discount_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each attributed order's total discount into the bundle discount and the remainder."""
    tables = Tables.from_folder(spark, data_dir)
    orders = attribution_reports.get_attributed_order_amounts(tables, EXPERIMENT)
    remaining_discount = (F.col("total_discount") - F.col("bundle_discount")).cast(
        TOTAL_TYPE
    )
    return orders.select(
        *_ATTRIBUTED_ORDER_KEY,
        "total_discount",
        "bundle_discount",
        remaining_discount.alias("rest"),
        "other_pct"
    )


def attributed_order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each attributed order's amount, with its discount split and prorated to that amount."""
    tables = Tables.from_folder(spark, data_dir)
    orders = attribution_reports.get_attributed_order_amounts(tables, EXPERIMENT)
    discount_cols = ["bundle_discount", "other_pct", "other_discount"]
    return orders.select(
        *_ATTRIBUTED_ORDER_KEY, "order_amount", "basket_total", *discount_cols
    )


def daily_treatment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily treatment revenue, bundle revenue, core prices, transactions and discounts."""
    output_tables = dry_run(
        spark, data_dir, reporting.publish_treatment_report, experiment=EXPERIMENT
    )
    return output_tables.daily_treatment_report


def daily_control_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily control revenue, transactions and discounts."""
    output_tables = dry_run(
        spark, data_dir, reporting.publish_control_report, experiment=EXPERIMENT
    )
    return output_tables.daily_control_report


def daily_order_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cohorts' daily attributed order value per transaction, net of discounts."""
    treatment_report = daily_treatment_report(spark, data_dir)
    return attribution_reports.compare_daily_order_values(
        treatment_report, daily_control_report(spark, data_dir)
    )


def last_view_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order line to the buyer's last view of the product in the preceding week."""
    return attribution.attribute_to_last_view(Tables.from_folder(spark, data_dir))


def experiment_aov_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cohorts' average order values on a like-for-like basis, with Welch's t-statistic."""
    orders = Tables.from_folder(spark, data_dir).sale_orders
    return experiment_statistics.compute_order_value_lift(orders, EXPERIMENT)


def experiment_conversion_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a z-test of whether treatment has a higher conversion rate than control."""
    tables = Tables.from_folder(spark, data_dir)
    requests = tables.bundle_requests
    orders = tables.sale_orders
    return experiment_statistics.run_conversion_z_test(requests, orders, EXPERIMENT)


def cohort_split_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each day for sample ratio mismatch (25% control) and bundles shown to control visitors."""
    requests = Tables.from_folder(spark, data_dir).bundle_requests
    return experiment_statistics.check_cohort_split(requests)


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each cohort's visitors at each funnel stage: product page, cart and order."""
    tables = Tables.from_folder(spark, data_dir)
    return experiment_statistics.compute_purchase_funnel(
        tables.bundle_requests, tables.sale_orders
    )
