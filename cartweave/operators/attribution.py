"""Attribution of a brand's sales to the treatment and control groups of a bundle experiment.

An order line is *viewed* if its buyer saw the product page variant intended for their cohort, and
*bundled* if a bundle tracked on its order contains the product. Control is credited with its viewed
lines. Treatment is credited with its viewed lines and the bundled lines of all visitors. The arms
are therefore asymmetric, and an order can be in both; :mod:`.experiment_statistics` provides a
like-for-like comparison.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.catalog import has_product_type
from cartweave.functions.money import (
    line_total,
    coalesce_zero,
    order_discount,
    multiply_amount,
)
from cartweave.functions.shoppers import (
    CONTROL,
    PRODUCT_PAGE,
    TREATMENT,
    bundles_shown,
    assign_cohort,
    in_cohort,
    is_accepted_order,
    is_page_type,
    normalize_visitor_id,
)
from cartweave.functions.text import contains_ignore_case
from cartweave.functions.times import in_time_range
from cartweave.operators.entities import (
    ORDER_ID_COL,
    PRODUCT_ID_COL,
    VISITOR_KEY,
    get_bundled_products,
    get_bundle_checkouts,
    select_config_columns,
    get_product_views,
    get_visitor_requests,
)
from cartweave.operators.relational.joins import (
    join_with_fan_out_limit,
    semi_join,
    skew_join,
)
from cartweave.operators.relational.temporal import as_of_join
from cartweave.settings import CONTROL_SUFFIXES, Experiment
from cartweave.sources.schemas import CLIENT_ORDER_KEY, CLIENT_PRODUCT_KEY
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables

ORDER_COLUMNS = [ORDER_ID_COL, "client_order_id", "order_time", "total_discount"]
_LINE_COLUMNS = ["line_id", "product_id", "product_name", "product_price", "quantity"]


def filter_exposure_requests(
    requests: DataFrame, control_suffixes: Sequence[str] = CONTROL_SUFFIXES
) -> DataFrame:
    """Return the product page requests that showed bundles to treatment or none to control.

    Also supports streaming DataFrames.
    """
    no_bundles_shown = F.col("bundle_id_list") == ""
    return (
        get_visitor_requests(requests.where(is_page_type(PRODUCT_PAGE)))
        .withColumn("cohort", assign_cohort("visitor_id", control_suffixes))
        .where(in_cohort(CONTROL) == no_bundles_shown)
        .select("id", *VISITOR_KEY, "search_date", "product_ids", "cohort")
    )


def get_cohort_exposures(requests: DataFrame, experiment: Experiment) -> DataFrame:
    """Return the distinct :func:`filter_exposure_requests` rows in the experiment's request period."""
    in_period = in_time_range(
        "search_date", experiment.requests_from, experiment.requests_until
    )
    exposures = filter_exposure_requests(
        requests.where(in_period), experiment.control_suffixes
    )
    return exposures.drop("id").distinct()


def get_experiment_orders(sale_orders: DataFrame, experiment: Experiment) -> DataFrame:
    """Return the accepted orders in the order period with their ``cohort`` (null if anonymous)."""
    in_period = in_time_range(
        "order_time", experiment.orders_from, experiment.orders_until
    )
    return sale_orders.where(
        in_period & is_accepted_order(experiment.statuses)
    ).withColumns(
        {
            "visitor_id": normalize_visitor_id("visitor_id"),
            "cohort": assign_cohort("visitor_id", experiment.control_suffixes),
        }
    )


def get_qualifying_lines(tables: Tables, experiment: Experiment) -> DataFrame:
    """Return the experiment's order lines for the brand under test."""
    orders = get_experiment_orders(tables.sale_orders, experiment)
    brand_lines = tables.order_items.where(
        contains_ignore_case("product_name", experiment.brand)
    )
    return (
        brand_lines.withColumnRenamed("id", "line_id")
        .join(orders.withColumn("total_discount", order_discount()), ORDER_ID_COL)
        .select(*VISITOR_KEY, "cohort", *ORDER_COLUMNS, *_LINE_COLUMNS)
    )


def get_view_attributed_lines(
    lines: DataFrame, tables: Tables, experiment: Experiment
) -> DataFrame:
    """Return, per config, the qualifying ``lines`` for bundled simple products the buyer viewed.

    A view counts even if it came after the order. Only control requires the product to be in the
    config's own feed.
    """
    simple_products = tables.products.where(has_product_type("simple")).select(
        PRODUCT_ID_COL, "feed_id", *CLIENT_PRODUCT_KEY
    )
    configs = select_config_columns(tables.configs, "client_id", "feed_id")
    eligible_products = (
        get_bundled_products(tables.bundles, tables.bundle_items)
        .join(configs.withColumnRenamed("feed_id", "own_feed_id"), "config_id")
        .join(simple_products, [PRODUCT_ID_COL, "client_id"])
        .groupBy("config_id", *CLIENT_PRODUCT_KEY)
        .agg(F.bool_or(F.col("feed_id") == F.col("own_feed_id")).alias("in_own_feed"))
    )
    exposures = get_cohort_exposures(tables.bundle_requests, experiment)
    exposures = exposures.withColumnRenamed("product_ids", "product_id")
    viewed_lines = semi_join(lines, exposures, [*VISITOR_KEY, "product_id"])
    return (
        skew_join(viewed_lines, eligible_products, CLIENT_PRODUCT_KEY)
        .where(in_cohort(TREATMENT) | F.col("in_own_feed"))
        .select("config_id", "cohort", *ORDER_COLUMNS, *_LINE_COLUMNS)
        .withColumn("total_price", line_total())
    )


def get_bundle_purchase_lines(lines: DataFrame, tables: Tables) -> DataFrame:
    """Join the qualifying ``lines`` to each tracked bundle containing their product, per config.

    ``is_core`` flags the bundle's core line, which is its first line in the order.
    """
    catalog_key = ["client_id", "feed_id"]
    config_bundles = tables.bundles.join(
        select_config_columns(tables.configs, *catalog_key), "config_id"
    )
    bundle_items = skew_join(tables.bundle_items, config_bundles, "bundle_id")
    feed_items = skew_join(
        bundle_items, tables.products, [PRODUCT_ID_COL, *catalog_key]
    )
    bundle_product_key = ["bundle_id", *CLIENT_PRODUCT_KEY]
    bundle_products = feed_items.select("config_id", *bundle_product_key).distinct()
    tracked_lines = join_with_fan_out_limit(
        lines,
        get_bundle_checkouts(tables),
        CLIENT_ORDER_KEY,
        bundle_products.select(bundle_product_key),
    )
    matched_lines = skew_join(tracked_lines, bundle_products, bundle_product_key)
    bundle_lines = materialize(
        matched_lines.select("config_id", "bundle_id", *ORDER_COLUMNS, *_LINE_COLUMNS)
    )
    return (
        skew_join(
            bundle_lines,
            get_core_bundle_lines(bundle_lines),
            ["config_id", ORDER_ID_COL, "bundle_id"],
        )
        .withColumn("is_core", F.col("line_id") == F.col("core_line_id"))
        .drop("core_line_id")
    )


def get_core_bundle_lines(bundle_lines: DataFrame) -> DataFrame:
    """Return the ``core_line_id`` of each bundle purchased in an order."""
    purchases = bundle_lines.groupBy("config_id", ORDER_ID_COL, "bundle_id")
    return purchases.agg(F.min("line_id").alias("core_line_id"))


def build_treatment_lines(view_lines: DataFrame, bundle_lines: DataFrame) -> DataFrame:
    """Return one row per config and order line attributed to treatment.

    A viewed line counts once, at its full quantity. Any other line counts at quantity 1 for each
    bundle it was purchased in. ``copies`` is the number of times the line counts.
    ``bundle_amount`` is the unit price times the number of bundles, and ``core_amount`` is the unit
    price times ``copies`` times the number of bundles in which it is the core line.
    """
    treatment_view_lines = view_lines.where(in_cohort(TREATMENT))
    was_viewed = F.col("viewed")
    price = F.col("product_price")
    return (
        treatment_view_lines.unionByName(bundle_lines, allowMissingColumns=True)
        .groupBy("config_id", *ORDER_COLUMNS, *_LINE_COLUMNS)
        .agg(
            F.bool_or(F.isnull("bundle_id")).alias("viewed"),
            F.count("bundle_id").alias("bundles"),
            F.count_if("is_core").alias("cores"),
        )
        .withColumn("cohort", F.lit(TREATMENT))
        .withColumn("copies", F.when(was_viewed, 1).otherwise(F.col("bundles")))
        .withColumn("quantity", F.when(was_viewed, F.col("quantity")).otherwise(1))
        .withColumn("total_price", multiply_amount(line_total(), F.col("copies")))
        .withColumn("bundle_amount", multiply_amount(price, F.col("bundles")))
        .withColumn(
            "core_amount", multiply_amount(price, F.col("copies") * F.col("cores"))
        )
    )


def get_treatment_sources(
    tables: Tables, experiment: Experiment
) -> tuple[DataFrame, DataFrame]:
    """Return the viewed lines and the bundled lines, scanning the orders only once."""
    lines = materialize(get_qualifying_lines(tables, experiment))
    return get_view_attributed_lines(
        lines, tables, experiment
    ), get_bundle_purchase_lines(lines, tables)


def label_core_items(lines: DataFrame, bundle_lines: DataFrame) -> DataFrame:
    """Explode treatment ``lines`` into one row per copy and bundle, labelled ``-`` if unbundled."""
    line_key = ["config_id", "line_id"]
    exploded_lines = lines.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
    is_core = F.col("is_core")
    return exploded_lines.join(
        bundle_lines.select(*line_key, "bundle_id", "is_core"), line_key, "left"
    ).select(
        *line_key,
        "order_time",
        "client_order_id",
        "product_name",
        "product_price",
        "quantity",
        F.coalesce(F.col("bundle_id").cast("string"), F.lit("-")).alias("bundle_label"),
        F.when(is_core, "Yes").otherwise("-").alias("is_core_product"),
        coalesce_zero(F.when(is_core, F.col("product_price"))).alias(
            "core_product_price"
        ),
    )


def attribute_to_last_view(
    tables: Tables, lookback: timedelta = timedelta(days=7)
) -> DataFrame:
    """Join each order line to the buyer's latest prior view of its product within ``lookback``."""
    orders = tables.sale_orders.withColumn(
        "visitor_id", normalize_visitor_id("visitor_id")
    )
    lines = tables.order_items.join(orders, ORDER_ID_COL).select(
        F.col("id").alias("line_id"),
        ORDER_ID_COL,
        *VISITOR_KEY,
        "product_id",
        "order_time",
    )
    views = get_visitor_requests(get_product_views(tables.bundle_requests)).select(
        *VISITOR_KEY,
        "product_id",
        "search_date",
        "id",
        bundles_shown().alias("bundles_shown"),
    )
    join_key = [*VISITOR_KEY, "product_id"]
    return as_of_join(
        materialize(lines), views, join_key, "order_time", "search_date", lookback
    ).select(
        "line_id",
        ORDER_ID_COL,
        F.col("event.id").alias("request_id"),
        F.col("event.search_date").alias("viewed_at"),
        "event.bundles_shown",
    )
