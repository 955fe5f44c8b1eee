"""Data quality checks for staged uploads and loaded tables."""

from collections.abc import Sequence
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.catalog import is_active
from cartweave.functions.logic import null_as_false
from cartweave.functions.money import TOTAL_TYPE, coalesce_zero, order_discount
from cartweave.functions.text import is_non_empty, tokens
from cartweave.functions.times import interval_lit
from cartweave.operators.entities import (
    ORDER_ID_COL,
    compute_basket_totals,
    select_config_columns,
)
from cartweave.operators.ingestion import with_email_key
from cartweave.operators.relational.changes import delete_where, union_with_label
from cartweave.operators.relational.joins import flag_matches, skew_join, sql_not_in
from cartweave.operators.relational.ordering import running_max
from cartweave.sources.schemas import (
    FOREIGN_KEYS,
    CLIENT_ORDER_KEY,
    ForeignKey,
    primary_key,
)
from cartweave.sources.tables import Tables

VERDICT_OK = "ok"


def count_late_arrivals(
    tables: Tables, minutes: Sequence[int] = (1, 60, 1440, 10080)
) -> DataFrame:
    """Count late-arriving rows per table and client, for each ``allowed_minutes`` threshold.

    Rows are taken to arrive in id order, and those without a timestamp are skipped. A row's delay is
    how far its event time lags the maximum seen so far across all clients, which is what a
    streaming watermark is based on.
    """
    event_time_columns = {"bundle_requests": "search_date", "sale_orders": "order_time"}
    arrivals = {
        name: tables[name].selectExpr(
            "client_id", f"{primary_key(name)} AS id", f"{time_column} AS time"
        )
        for name, time_column in event_time_columns.items()
    }
    events = union_with_label(arrivals, "table_name").dropna(subset="time")
    with_max_time = running_max(events, "table_name", ["id"], "time")
    delay = F.col("running_max") - F.col("time")
    threshold_stats = [
        F.struct(
            F.lit(allowed_minutes).alias("allowed_minutes"),
            F.count("*").alias("row_count"),
            F.count_if(delay > interval_lit(timedelta(minutes=allowed_minutes))).alias(
                "late_rows"
            ),
            F.max(delay).cast("long").alias("max_delay_seconds"),
        )
        for allowed_minutes in minutes
    ]
    client_stats = with_max_time.groupBy("table_name", "client_id").agg(
        F.array(threshold_stats).alias("trials")
    )
    return client_stats.select("table_name", "client_id", F.inline("trials"))


def validate_staged_orders(tables: Tables) -> DataFrame:
    """Return the staged orders with a ``verdict``: the first failed validation rule, or ``ok``."""
    is_valid_line = (
        F.isnotnull("product_id")
        & (F.col("product_price") >= 0)
        & (F.col("quantity") >= 1)
    )
    sources = {
        "staged": tables.staged_orders.select(*CLIENT_ORDER_KEY, "id"),
        "loaded": tables.sale_orders.select(CLIENT_ORDER_KEY),
        "line": tables.staged_items.select(
            *CLIENT_ORDER_KEY, null_as_false(is_valid_line).alias("sound")
        ),
    }
    order_summaries = (
        union_with_label(sources, label="source")
        .groupBy(CLIENT_ORDER_KEY)
        .agg(
            F.max("id").alias("latest_id"),
            F.bool_or(F.col("source") == "loaded").alias("is_loaded"),
            F.bool_and("sound").alias("lines_are_sound"),
        )
        .where(F.isnotnull("latest_id"))
    )
    verdict = (
        F.when(F.isnull("client_id"), "no_client")
        .when(~is_non_empty("client_order_id"), "no_order_id")
        .when(F.isnull("order_time"), "no_time")
        .when(F.isnull("order_amount") | (F.col("order_amount") < 0), "bad_amount")
        .when(F.col("id") < F.col("latest_id"), "superseded")
        .when(F.col("is_loaded"), "loaded_before")
        .when(F.isnull("lines_are_sound"), "no_lines")
        .when(~F.col("lines_are_sound"), "bad_line")
        .otherwise(VERDICT_OK)
    )
    staged_orders = tables.staged_orders
    enriched_orders = skew_join(
        staged_orders, order_summaries, CLIENT_ORDER_KEY, "left"
    )
    return enriched_orders.select(*staged_orders.columns, verdict.alias("verdict"))


def flag_new_emails(staged_orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Flag staged emails that match no customer, in ``is_new`` and ``is_new_strict``.

    ``is_new_strict`` follows SQL ``NOT IN`` semantics: no email is new if any customer's email is
    null, so the load does not use it.
    """
    existing_emails = with_email_key(customers).select("email_key")
    flagged_orders = flag_matches(
        with_email_key(staged_orders), existing_emails, "email_key", "found"
    )
    email, found = F.col("email"), F.col("found")
    return flagged_orders.select(
        "id",
        email,
        (email.isNotNull() & ~found).alias("is_new"),
        sql_not_in(email, found, existing_emails).alias("is_new_strict"),
    )


def find_unbalanced_orders(
    sale_orders: DataFrame, order_items: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return orders whose amount does not reconcile with basket total - discount + tax + shipping."""
    tax_and_shipping = coalesce_zero("tax_amount") + coalesce_zero("shipping_amount")
    expected_amount = (
        coalesce_zero("basket_total") - order_discount() + tax_and_shipping
    )
    balances = sale_orders.join(
        compute_basket_totals(order_items), ORDER_ID_COL, "left"
    ).select(
        ORDER_ID_COL,
        "client_id",
        coalesce_zero("line_count").alias("line_count"),
        coalesce_zero("basket_total").alias("basket_total"),
        expected_amount.cast(TOTAL_TYPE).alias("expected_amount"),
        (F.col("order_amount") - expected_amount).cast(TOTAL_TYPE).alias("difference"),
    )
    return delete_where(balances, F.abs("difference") <= tolerance)


def audit_offer_validity(tables: Tables) -> DataFrame:
    """Count the bundle ids served to each client, grouped by their current ``state``.

    Any state other than ``active`` indicates a stale cache or an error in the serving path.
    """
    config_owners = select_config_columns(
        tables.configs, "client_id"
    ).withColumnRenamed("client_id", "owner")
    bundles = tables.bundles.join(config_owners, "config_id", "left")
    served_counts = (
        tables.bundle_requests.where(F.isnotnull("client_id"))
        .select(
            "client_id",
            F.explode(F.array_distinct(tokens("bundle_id_list"))).alias("token"),
        )
        .groupBy("client_id", "token")
        .count()
    )
    state = (
        F.when(F.isnull("bundle_id"), "unknown")
        .when(~F.col("owner").eqNullSafe(F.col("client_id")), "foreign")
        .when(is_active(), "active")
        .otherwise("inactive")
    )
    return (
        served_counts.join(
            bundles, F.col("token") == F.col("bundle_id").cast("string"), "left"
        )
        .groupBy("client_id", state.alias("state"))
        .agg(F.count("*").alias("bundle_ids"), F.sum("count").alias("offers"))
    )


def check_referential_integrity(tables: Tables) -> DataFrame:
    """Count the unset and orphaned child rows for each foreign key, named in ``link``."""
    audits = {
        f"{fk.child}.{fk.column}": _check_foreign_key(tables, fk) for fk in FOREIGN_KEYS
    }
    counts = union_with_label(audits, label="link")
    return counts.select(
        "link", "child_rows", "unset_rows", "orphan_rows", "orphan_keys"
    )


def _check_foreign_key(tables: Tables, fk: ForeignKey) -> DataFrame:
    key, row_count = F.col("key"), F.col("count")
    child_counts = tables[fk.child].groupBy(F.col(fk.column).alias("key")).count()
    parent_keys = tables[fk.parent].select(
        F.col(primary_key(fk.parent)).alias("parent")
    )
    is_unset = key.isNull() | ((key == 0) & fk.optional)
    is_orphan = ~is_unset & F.isnull("parent")
    return child_counts.join(parent_keys, key == F.col("parent"), "left").agg(
        coalesce_zero(F.sum(row_count)).alias("child_rows"),
        coalesce_zero(F.sum(F.when(is_unset, row_count))).alias("unset_rows"),
        coalesce_zero(F.sum(F.when(is_orphan, row_count))).alias("orphan_rows"),
        F.count_if(is_orphan).alias("orphan_keys"),
    )
