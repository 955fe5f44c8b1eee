"""Order-level aggregates and daily reports built from the lines attributed by :mod:`.attribution`."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.money import (
    TOTAL_TYPE,
    line_total,
    coalesce_zero,
    apply_percentage,
    percentage,
    prorate,
    multiply_amount,
    total,
    sum_or_zero,
)
from cartweave.functions.shoppers import CONTROL, TREATMENT, in_cohort
from cartweave.functions.times import business_date, day_label
from cartweave.operators.attribution import (
    ORDER_COLUMNS,
    get_qualifying_lines,
    build_treatment_lines,
    get_treatment_sources,
    get_view_attributed_lines,
)
from cartweave.operators.entities import ORDER_ID_COL, compute_basket_totals_for_orders
from cartweave.operators.relational.joins import flag_matches, skew_join
from cartweave.settings import Experiment
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables


def aggregate_attributed_orders(lines: DataFrame, *sum_columns: str) -> DataFrame:
    """Sum the attributed lines into an ``order_amount`` per config, cohort and order.

    Any ``sum_columns`` are summed as well.
    """
    return lines.groupBy("config_id", "cohort", *ORDER_COLUMNS).agg(
        total("total_price").alias("order_amount"),
        *(F.sum(name).alias(name) for name in sum_columns),
    )


def get_bundle_discounts(bundle_orders: DataFrame, bundles: DataFrame) -> DataFrame:
    """Return the total ``bundle_discount`` on each config's bundles, per client order id."""
    grouped = bundle_orders.join(bundles, "bundle_id").groupBy(
        "config_id", "client_order_id"
    )
    return grouped.agg(total("discount_amount").alias("bundle_discount"))


def split_order_discounts(
    orders: DataFrame, order_items: DataFrame, discounts: DataFrame | None = None
) -> DataFrame:
    """Split each attributed order's discount into ``bundle_discount`` and the remainder.

    ``other_pct`` is the remainder as a percentage of the basket total across all brands. Control is
    shown no bundles, so ``discounts`` (see :func:`get_bundle_discounts`) apply to treatment only.
    """
    orders = materialize(orders)
    basket_totals = compute_basket_totals_for_orders(orders, order_items).drop(
        "line_count"
    )
    bundle_discount = F.lit(None)
    if discounts is not None:
        orders = skew_join(orders, discounts, ["config_id", "client_order_id"], "left")
        bundle_discount = F.when(in_cohort(TREATMENT), F.col("bundle_discount"))
    other_discount = F.col("total_discount") - F.col("bundle_discount")
    return (
        orders.join(basket_totals, ORDER_ID_COL)
        .withColumn("bundle_discount", coalesce_zero(bundle_discount).cast(TOTAL_TYPE))
        .withColumn("other_pct", percentage(other_discount, F.col("basket_total")))
    )


def prorate_discounts(orders: DataFrame) -> DataFrame:
    """Add ``other_discount``, prorated to the attributed lines using the rounded ``other_pct``."""
    prorated_discount = apply_percentage(F.col("order_amount"), F.col("other_pct"))
    return orders.withColumn(
        "other_discount", F.when(F.col("other_pct") > 0, prorated_discount).otherwise(0)
    )


def get_attributed_lines(tables: Tables, experiment: Experiment) -> DataFrame:
    """Return one row per config, cohort and attributed order line."""
    view_lines, bundle_lines = get_treatment_sources(tables, experiment)
    view_lines = materialize(view_lines)
    treatment_lines = build_treatment_lines(view_lines, bundle_lines).select(
        view_lines.columns
    )
    return view_lines.where(in_cohort(CONTROL)).unionByName(treatment_lines)


def attributed_baskets(tables: Tables, experiment: Experiment) -> DataFrame:
    """Return all lines of each attributed order, with a ``credited`` flag and the basket total."""
    attribution_key = ["config_id", "cohort", "line_id"]
    attributed_lines = materialize(
        get_attributed_lines(tables, experiment).select(*attribution_key, ORDER_ID_COL)
    )
    orders = attributed_lines.drop("line_id").distinct()
    lines = tables.order_items.withColumnRenamed("id", "line_id")
    baskets = skew_join(
        lines,
        orders.join(
            compute_basket_totals_for_orders(attributed_lines, lines), ORDER_ID_COL
        ),
        ORDER_ID_COL,
    )
    line_amount = line_total().cast(TOTAL_TYPE).alias("line_total")
    flagged_lines = flag_matches(baskets, attributed_lines, attribution_key, "credited")
    return flagged_lines.select(
        *attribution_key,
        ORDER_ID_COL,
        "product_id",
        line_amount,
        "credited",
        "basket_total",
    )


def get_attributed_order_amounts(tables: Tables, experiment: Experiment) -> DataFrame:
    """Return the attributed orders of both cohorts, with their discounts split and prorated."""
    orders = aggregate_attributed_orders(get_attributed_lines(tables, experiment))
    discounts = get_bundle_discounts(tables.bundle_orders, tables.bundles)
    return prorate_discounts(
        split_order_discounts(orders, tables.order_items, discounts)
    )


def daily_control_report(tables: Tables, experiment: Experiment) -> DataFrame:
    """Report control's attributed revenue, transactions and discounts per config and business day."""
    lines = get_qualifying_lines(tables, experiment).where(in_cohort(CONTROL))
    orders = aggregate_attributed_orders(
        get_view_attributed_lines(lines, tables, experiment)
    )
    return _aggregate_daily(
        prorate_discounts(split_order_discounts(orders, tables.order_items)),
        experiment.day_offset,
        total_order_amount=total("order_amount"),
        no_of_transactions=F.count("client_order_id"),
        other_discount_amount=sum_or_zero("other_discount"),
    )


def daily_treatment_report(tables: Tables, experiment: Experiment) -> DataFrame:
    """Report treatment's revenue, bundle revenue, transactions and discounts per config and day.

    Days are business days, and orders are keyed by order time and client order id. If an order was
    loaded several times, each load is counted once for every load that has bundled lines, with the
    combined core price of all loads. This fan-out is computed by multiplication, so the duplicate
    rows are never generated.
    """
    lines = build_treatment_lines(*get_treatment_sources(tables, experiment))
    orders = aggregate_attributed_orders(
        lines, "bundles", "bundle_amount", "core_amount"
    )
    discounts = get_bundle_discounts(tables.bundle_orders, tables.bundles)
    amount_columns = [
        "order_amount",
        "bundle_amount",
        "core_amount",
        "bundle_discount",
        "other_discount",
    ]
    client_orders = (
        prorate_discounts(split_order_discounts(orders, tables.order_items, discounts))
        .groupBy("config_id", "order_time", "client_order_id")
        .agg(
            F.count("client_order_id").alias("loads"),
            F.greatest(F.count_if(F.col("bundles") > 0), F.lit(1)).alias(
                "entries_per_load"
            ),
            *(total(name).alias(name) for name in amount_columns),
        )
    )
    load_count = F.col("loads")
    entries_per_load = F.col("entries_per_load")
    return _aggregate_daily(
        client_orders,
        experiment.day_offset,
        total_order_amount=total(
            multiply_amount(F.col("order_amount"), entries_per_load)
        ),
        bundle_order_amount=sum_or_zero(
            multiply_amount(F.col("bundle_amount"), load_count)
        ),
        core_product_price=sum_or_zero(
            multiply_amount(F.col("core_amount"), load_count * entries_per_load)
        ),
        no_of_transactions=F.sum(load_count * entries_per_load),
        bundle_discount_amount=sum_or_zero(
            multiply_amount(F.col("bundle_discount"), entries_per_load)
        ),
        other_discount_amount=sum_or_zero(
            multiply_amount(F.col("other_discount"), entries_per_load)
        ),
    )


def compare_daily_order_values(
    treatment_report: DataFrame, control_report: DataFrame
) -> DataFrame:
    """Join the daily reports to compare each cohort's average order value, net of discounts."""
    join_key = ["config_id", "order_date"]

    def compute_net_aov(report: DataFrame, cohort: str, discounts: Column) -> DataFrame:
        transactions = F.col("no_of_transactions")
        net_aov = prorate(
            F.col("total_order_amount") - discounts, F.lit(1), transactions
        )
        return report.select(
            *join_key,
            transactions.alias(f"{cohort}_transactions"),
            net_aov.alias(f"{cohort}_net_aov"),
        )

    other_discount = F.col("other_discount_amount")
    bundle_discount = F.col("bundle_discount_amount")
    treatment_aov = compute_net_aov(
        treatment_report, TREATMENT, other_discount + bundle_discount
    )
    return treatment_aov.join(
        compute_net_aov(control_report, CONTROL, other_discount), join_key, "full"
    )


def _aggregate_daily(
    orders: DataFrame, offset: timedelta, **measures: Column
) -> DataFrame:
    daily = orders.groupBy(
        "config_id", business_date("order_time", offset).alias("order_date")
    )
    return daily.agg(*(value.alias(name) for name, value in measures.items())).select(
        "config_id", "order_date", day_label("order_date").alias("day_label"), *measures
    )
