"""Revenue and discount reports for bundles, coupons and products."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartweave.functions.money import (
    TOTAL_TYPE,
    line_total,
    coalesce_zero,
    order_discount,
    percentage,
    prorate,
    ratio,
    total,
    sum_or_zero,
)
from cartweave.functions.shoppers import (
    bundles_shown,
    has_customer,
    is_accepted_order,
    offered_bundle_ids,
    normalize_visitor_id,
)
from cartweave.functions.times import business_date, week_start
from cartweave.operators.entities import (
    OFFER_KEY,
    ORDER_ID_COL,
    compute_basket_totals,
    get_bundle_purchases,
    get_bundle_checkouts,
    select_config_columns,
    get_tracked_bundles,
)
from cartweave.operators.recommendation_reports import compute_shop_product_revenue
from cartweave.operators.relational.changes import union_with_label
from cartweave.operators.relational.joins import flag_matches, skew_join
from cartweave.operators.relational.ordering import rank_within_group, running_total
from cartweave.sources.schemas import CLIENT_ORDER_KEY
from cartweave.sources.tables import Tables

# ABC analysis: upper bounds of classes A and B, as a cumulative percentage of revenue.
CLASS_A_PERCENT = 80
CLASS_B_PERCENT = 95


def compute_bundle_conversion(tables: Tables) -> DataFrame:
    """Count each bundle's ``offers``, the ``visitors`` who saw it and the ``buyers`` among them."""
    bundle_key = ["client_id", "bundle_id"]
    offers = (
        tables.bundle_requests.where(bundles_shown())
        .withColumn("visitor_id", normalize_visitor_id("client_visitor_id"))
        .withColumn("bundle_id", F.explode(offered_bundle_ids()))
        .groupBy(OFFER_KEY)
        .agg(F.count("*").alias("offers"), F.min("search_date").alias("first_offer"))
    )
    purchases = (
        get_bundle_purchases(
            tables.sale_orders.where(is_accepted_order()),
            get_bundle_checkouts(tables),
            offers,
        )
        .groupBy(OFFER_KEY)
        .agg(F.max("order_time").alias("last_order"))
    )
    counts = (
        offers.join(purchases, OFFER_KEY, "left")
        .groupBy(bundle_key)
        .agg(
            F.sum("offers").alias("offers"),
            F.count("visitor_id").alias("visitors"),
            F.count_if(F.col("last_order") >= F.col("first_offer")).alias("buyers"),
        )
    )
    metric_cols = ["offers", "visitors", "buyers"]
    return (
        tables.bundles.join(
            select_config_columns(tables.configs, "client_id"), "config_id", "left"
        )
        .join(counts, bundle_key, "left")
        .select("bundle_id", "config_id", *metric_cols)
        .fillna(0, metric_cols)
        .withColumn("conversion", ratio(F.col("buyers"), F.col("visitors")))
    )


def compute_bundle_attach_rate(tables: Tables) -> DataFrame:
    """Compute the bundle attach rate and revenue per shop and week, per shop, and overall."""
    orders = tables.sale_orders.where(is_accepted_order() & F.isnotnull("order_time"))
    has_bundle = F.col("has_bundle")
    weekly = (
        flag_matches(
            orders, get_tracked_bundles(tables), CLIENT_ORDER_KEY, "has_bundle"
        )
        .groupBy(
            "client_id", week_start(business_date("order_time")).alias("week_start")
        )
        .agg(
            F.count("*").alias("order_count"),
            F.count_if(has_bundle).alias("bundle_order_count"),
            sum_or_zero("order_amount").alias("revenue"),
            sum_or_zero(F.when(has_bundle, F.col("order_amount"))).alias(
                "bundle_revenue"
            ),
        )
    )
    sums = [
        coalesce_zero(F.sum(name)).cast(dtype).alias(name)
        for name, dtype in weekly.dtypes[2:]
    ]
    # Unlike a rollup, this produces the grand total row even if there are no orders.
    per_client = weekly.groupBy("client_id").agg(*sums)
    overall = weekly.agg(*sums)
    attach_rate = ratio(F.col("bundle_order_count"), F.col("order_count")).alias(
        "attach_rate"
    )
    all_levels = union_with_label(
        {"week": weekly, "client": per_client, "all": overall}, "level"
    )
    return all_levels.select("level", *weekly.columns, attach_rate)


def build_coupon_discount_report(tables: Tables) -> DataFrame:
    """Aggregate discounts per shop and coupon code, split into bundle and other discounts."""
    bundle_discounts = (
        get_tracked_bundles(tables)
        .groupBy(CLIENT_ORDER_KEY)
        .agg(total("discount_amount").alias("bundle_discount"))
    )
    orders = tables.sale_orders.where(is_accepted_order())
    orders = orders.join(
        compute_basket_totals(tables.order_items), ORDER_ID_COL, "left"
    )
    coupon = F.coalesce(F.upper(F.trim("coupon_code")), F.lit(""))
    other_discount = F.greatest(
        order_discount() - coalesce_zero("bundle_discount"), F.lit(0)
    )
    return (
        skew_join(orders, bundle_discounts, CLIENT_ORDER_KEY, "left")
        .groupBy("client_id", coupon.alias("coupon"))
        .agg(
            F.count("*").alias("order_count"),
            sum_or_zero("basket_total").alias("basket_total"),
            total(order_discount()).alias("total_discount"),
            sum_or_zero("bundle_discount").alias("bundle_discount"),
            total(other_discount).alias("other_discount"),
        )
        .withColumn(
            "other_pct", percentage(F.col("other_discount"), F.col("basket_total"))
        )
    )


def allocate_line_discounts(
    sale_orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Prorate each order's discount across its lines and compute each line's net total.

    The cumulative share is rounded rather than each line's share, so the allocations sum exactly.
    """
    lines = order_items.select(
        F.col("id").alias("line_id"),
        ORDER_ID_COL,
        coalesce_zero(line_total()).alias("line_total"),
        F.greatest(line_total(), F.lit(0)).alias("weight"),
    )
    discounts = sale_orders.select(ORDER_ID_COL, order_discount().alias("discount"))
    cum_weight = F.col("running_total")
    total_weight = F.col("group_total")
    cum_shares = {
        "share_after": prorate(F.col("discount"), cum_weight, total_weight),
        "share_before": prorate(
            F.col("discount"), cum_weight - F.col("weight"), total_weight
        ),
    }
    line_discount = coalesce_zero(F.col("share_after") - F.col("share_before")).cast(
        TOTAL_TYPE
    )
    return (
        skew_join(
            running_total(lines, ORDER_ID_COL, "line_id", "weight"),
            discounts,
            ORDER_ID_COL,
        )
        .withColumns(cum_shares)
        .select(
            "line_id", ORDER_ID_COL, "line_total", line_discount.alias("line_discount")
        )
        .withColumn(
            "net_total", (F.col("line_total") - F.col("line_discount")).cast(TOTAL_TYPE)
        )
    )


def compute_revenue_concentration(
    sale_orders: DataFrame, order_items: DataFrame
) -> DataFrame:
    """Rank each shop's products by descending revenue and assign ABC classes.

    A product's class depends on the cumulative revenue share of the products ranked above it.
    """
    product_revenue = compute_shop_product_revenue(sale_orders, order_items).where(
        F.col("revenue") > 0
    )
    ranked = rank_within_group(
        product_revenue, "client_id", [F.desc("revenue"), "product_id"], "revenue_rank"
    )
    cum_revenue = F.col("running_total")
    total_revenue = F.col("group_total")
    scaled_prior_revenue = (cum_revenue - F.col("revenue")) * 100
    revenue_class = (
        F.when(scaled_prior_revenue < total_revenue * CLASS_A_PERCENT, "A")
        .when(scaled_prior_revenue < total_revenue * CLASS_B_PERCENT, "B")
        .otherwise("C")
    )
    return running_total(ranked, "client_id", "revenue_rank", "revenue").select(
        *ranked.columns,
        ratio(cum_revenue, total_revenue).alias("cumulative_share"),
        revenue_class.alias("revenue_class"),
    )


def compute_cohort_retention(tables: Tables) -> DataFrame:
    """Compute weekly retention by first-order week and whether that order included a bundle."""
    customer_key = ["client_id", "customer_id"]
    orders = tables.sale_orders.where(
        has_customer() & is_accepted_order() & F.isnotnull("order_time")
    )
    # Pre-aggregate to at most one row per customer and week, regardless of order count.
    active_weeks = orders.groupBy(
        *customer_key, week_start(F.to_date("order_time")).alias("week")
    ).agg(F.min(F.struct("order_time", ORDER_ID_COL, "client_order_id")).alias("first"))
    customer_window = Window.partitionBy(customer_key)
    with_first_order = active_weeks.withColumns(
        {
            "first_week": F.min("week").over(customer_window),
            "client_order_id": F.min("first").over(customer_window)["client_order_id"],
        }
    )
    cohort_key = ["client_id", "first_week", "with_bundle"]
    week_offset = (
        (F.datediff("week", "first_week") / 7).cast("int").alias("week_offset")
    )
    return (
        flag_matches(
            with_first_order,
            get_tracked_bundles(tables),
            CLIENT_ORDER_KEY,
            "with_bundle",
        )
        .groupBy(*cohort_key, week_offset)
        .agg(F.count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy(cohort_key)),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
    )
