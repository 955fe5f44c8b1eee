"""Revenue and cost reports for bundles, coupons and products."""

from pyspark.sql import DataFrame, SparkSession

from cartweave.operators import sales_reports
from cartweave.operators.daily_revenue import SHOP_DAY_KEY
from cartweave.plans import reporting
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import Warehouse


def refresh_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily revenue table before and after applying the staged uploads."""
    warehouse = Warehouse.scratch(spark, data_dir)
    before = warehouse.execute(reporting.build_daily_revenue, "rehearsal").daily_revenue
    after = warehouse.execute(
        reporting.refresh_daily_revenue, "rehearsal"
    ).daily_revenue
    before = before.toDF(*SHOP_DAY_KEY, "orders_before", "revenue_before")
    return before.join(after, SHOP_DAY_KEY, "full").fillna(0)


def bundle_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the offers, visitors reached and converted visitors for each bundle."""
    return sales_reports.compute_bundle_conversion(Tables.from_folder(spark, data_dir))


def bundle_attach_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of orders and revenue involving a bundle by client and week, with subtotals."""
    return sales_reports.compute_bundle_attach_rate(Tables.from_folder(spark, data_dir))


def coupon_discount_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of each coupon code, separate from bundle discounts on the same orders."""
    return sales_reports.build_coupon_discount_report(
        Tables.from_folder(spark, data_dir)
    )


def line_discount_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line item's revenue net of its exact share of the order discount."""
    tables = Tables.from_folder(spark, data_dir)
    return sales_reports.allocate_line_discounts(tables.sale_orders, tables.order_items)


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each client's products to ABC classes by cumulative revenue share."""
    tables = Tables.from_folder(spark, data_dir)
    return sales_reports.compute_revenue_concentration(
        tables.sale_orders, tables.order_items
    )


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer retention by cohort, split by whether the first order included a bundle."""
    return sales_reports.compute_cohort_retention(Tables.from_folder(spark, data_dir))
