"""Jobs that publish reports and serving tables without modifying any base table.

A run scoped to a subset of configs leaves the other configs' report rows unchanged. Large
reports are partitioned by config, so those rows are neither read nor rewritten.
"""

from dataclasses import asdict
from datetime import datetime

from pyspark.sql import DataFrame

from cartweave.functions.ownership import matches_client, matches_config
from cartweave.operators import (
    attribution_reports,
    daily_revenue,
    discovery,
    recommendation_reports,
    recommendations,
    sketches,
    substitutes,
)
from cartweave.operators.entities import (
    build_config_from_ids,
    filter_to_scope,
    filter_to_clients,
)
from cartweave.settings import CrossSellSettings, Experiment, JobScope
from cartweave.sources import edits
from cartweave.sources.warehouse import Run


def publish_recommendations(
    run: Run,
    scope: JobScope = JobScope(),
    rules: CrossSellSettings = CrossSellSettings(),
) -> DataFrame:
    """Write each product's top affordable partners to ``top_recommendations`` and return them."""
    return _overwrite_scope_rows(
        run, scope, "top_recommendations", _compute_recommendations(run, scope, rules)
    )


def publish_url_report(
    run: Run,
    scope: JobScope = JobScope(),
    rules: CrossSellSettings = CrossSellSettings(),
) -> None:
    """Write each product's list of partner URLs to ``recommendation_url_report``."""
    _publish_url_report(run, scope, _compute_recommendations(run, scope, rules))


def publish_name_report(
    run: Run,
    scope: JobScope = JobScope(),
    rules: CrossSellSettings = CrossSellSettings(),
) -> None:
    """Write the partner names for each client product to ``recommendation_name_report``."""
    _publish_name_report(run, scope, _compute_recommendations(run, scope, rules))


def publish_cross_sell_reports(
    run: Run,
    scope: JobScope = JobScope(),
    rules: CrossSellSettings = CrossSellSettings(),
) -> None:
    """Write the recommendations and the URL, name and revenue coverage reports derived from them.

    If the scope specifies client, config and feed, revenue is reported even for an unknown config.
    """
    top_recommendations = publish_recommendations(run, scope, rules)
    _publish_url_report(run, scope, top_recommendations)
    _publish_name_report(run, scope, top_recommendations)
    tables = filter_to_scope(run.tables, scope)
    scope_ids = asdict(scope)
    if None not in scope_ids.values():
        tables = tables.replacing(
            configs=build_config_from_ids(tables.spark, **scope_ids)
        )
    revenue = recommendation_reports.compute_product_revenue(tables)
    report = recommendation_reports.revenue_coverage_report(
        revenue, top_recommendations
    )
    _overwrite_scope_rows(run, scope, "revenue_coverage_report", report)


def publish_new_products(
    run: Run, created_since: datetime, scope: JobScope = JobScope(), limit: int = 100
) -> None:
    """Write the most viewed new products that are in no bundle to ``new_unbundled_products``."""
    report = discovery.new_unbundled_products(
        filter_to_scope(run.tables, scope), created_since, limit
    )
    _overwrite_scope_rows(run, scope, "new_unbundled_products", report)


def publish_member_substitutes(run: Run, scope: JobScope = JobScope()) -> None:
    """Write a substitute for each unsellable bundle member to ``member_substitutes``."""
    proposals = substitutes.member_substitutes(filter_to_scope(run.tables, scope))
    _overwrite_scope_rows(run, scope, "member_substitutes", proposals)


def publish_treatment_report(
    run: Run, experiment: Experiment, scope: JobScope = JobScope()
) -> None:
    """Write sales attributed to the treatment cohort (shown bundles) to ``daily_treatment_report``."""
    report = attribution_reports.daily_treatment_report(
        filter_to_scope(run.tables, scope), experiment
    )
    _overwrite_scope_rows(run, scope, "daily_treatment_report", report)


def publish_control_report(
    run: Run, experiment: Experiment, scope: JobScope = JobScope()
) -> None:
    """Write sales attributed to the control cohort (shown no bundles) to ``daily_control_report``."""
    report = attribution_reports.daily_control_report(
        filter_to_scope(run.tables, scope), experiment
    )
    _overwrite_scope_rows(run, scope, "daily_control_report", report)


def publish_attributed_baskets(
    run: Run, experiment: Experiment, scope: JobScope = JobScope()
) -> None:
    """Write every line of the experiment's attributed orders to ``attributed_baskets``."""
    baskets = attribution_reports.attributed_baskets(
        filter_to_scope(run.tables, scope), experiment
    )
    _overwrite_scope_rows(run, scope, "attributed_baskets", baskets)


def build_daily_revenue(run: Run) -> None:
    """Rebuild ``daily_revenue`` from the loaded orders only."""
    run.replace("daily_revenue", daily_revenue.daily_revenue(run.tables.sale_orders))


def refresh_daily_revenue(run: Run, client_id: int | None = None) -> None:
    """Incrementally update ``daily_revenue`` for the days affected by staged uploads.

    Only reads orders for the clients with staged uploads, or for ``client_id`` if given.
    """
    tables = run.tables
    staged_orders = tables.staged_orders.where(matches_client(client_id))
    loaded_orders = filter_to_clients(tables.sale_orders, staged_orders, client_id)
    updated_revenue = daily_revenue.recompute_daily_revenue(
        tables.daily_revenue, loaded_orders, staged_orders
    )
    run.replace("daily_revenue", updated_revenue)


def summarize_visitors(run: Run) -> None:
    """Merge the request log into ``visitor_sketches`` and derive ``rolling_visitors`` from them.

    Sketches are retained for days that are no longer in the log.
    """
    daily_sketches = sketches.build_daily_visitor_sketches(run.tables.bundle_requests)
    if "visitor_sketches" in run.tables:
        daily_sketches = sketches.merge_sketches(
            run.tables.visitor_sketches, daily_sketches
        )
    stored_sketches = run.replace("visitor_sketches", daily_sketches)
    run.replace("rolling_visitors", sketches.rolling_visitors(stored_sketches))


def _compute_recommendations(
    run: Run, scope: JobScope, rules: CrossSellSettings
) -> DataFrame:
    return recommendations.top_recommendations(
        filter_to_scope(run.tables, scope), rules
    )


def _publish_url_report(
    run: Run, scope: JobScope, top_recommendations: DataFrame
) -> None:
    report = recommendation_reports.build_url_report(
        top_recommendations, run.tables.products
    )
    _overwrite_scope_rows(run, scope, "recommendation_url_report", report)


def _publish_name_report(
    run: Run, scope: JobScope, top_recommendations: DataFrame
) -> None:
    report = recommendation_reports.build_name_report(
        top_recommendations, run.tables.products
    )
    _overwrite_scope_rows(run, scope, "recommendation_name_report", report)


def _overwrite_scope_rows(
    run: Run, scope: JobScope, table_name: str, df: DataFrame
) -> DataFrame:
    """Overwrite only the rows of the configs in scope and return the newly written rows."""
    if table_name not in run.tables or (
        scope.client_id is None and scope.config_id is None
    ):
        return run.replace(table_name, df)
    if scope.config_id is None:
        edits.delete_configs(
            run, table_name, filter_to_scope(run.tables, scope).configs
        )
    else:
        edits.delete(run, table_name, matches_config(scope.config_id))
    run.append(table_name, df)
    return run.last_written(table_name).select(df.columns)
