"""Jobs that train a model on the current tables and publish its predictions.

Given a ``client_id``, a job trains on that client's data only and overwrites only its partition
of the output table. No other client's orders, requests or predictions are read.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from cartweave.functions.ownership import matches_client
from cartweave.learning import (
    categories,
    cold_start,
    demand,
    neighbors,
    segments,
    uptake,
)
from cartweave.operators.entities import filter_to_scope
from cartweave.settings import JobScope
from cartweave.sources import edits
from cartweave.sources.warehouse import Run


def publish_customer_recommendations(
    run: Run, training_cutoff: datetime, count: int = 5, client_id: int | None = None
) -> None:
    """Write each customer's most likely next purchases to ``customer_recommendations``."""
    tables = filter_to_scope(run.tables, JobScope(client_id))
    predictions = neighbors.customer_recommendations(
        tables.sale_orders, tables.order_items, training_cutoff, count
    )
    _overwrite_client_rows(run, client_id, "customer_recommendations", predictions)


def publish_product_neighbors(
    run: Run, training_cutoff: datetime, count: int = 5, client_id: int | None = None
) -> None:
    """Write each product's most frequently co-viewed products to ``product_neighbors``."""
    tables = filter_to_scope(run.tables, JobScope(client_id))
    nearest_neighbors = neighbors.product_neighbors(
        tables.bundle_requests, training_cutoff, count
    )
    _overwrite_client_rows(run, client_id, "product_neighbors", nearest_neighbors)


def publish_bundle_uptake(
    run: Run, predict_from: datetime, client_id: int | None = None
) -> None:
    """Write the purchase probability of each recent offer to ``bundle_uptake``."""
    tables = filter_to_scope(run.tables, JobScope(client_id))
    _overwrite_client_rows(
        run, client_id, "bundle_uptake", uptake.bundle_uptake(tables, predict_from)
    )


def publish_predicted_categories(run: Run) -> None:
    """Write a predicted category for every product with a name to ``predicted_categories``."""
    run.replace(
        "predicted_categories", categories.predict_categories(run.tables.products)
    )


def publish_customer_segments(
    run: Run, as_of: datetime, count: int = 5, client_id: int | None = None
) -> None:
    """Write recency, frequency and monetary value (RFM) segments to ``customer_segments``.

    Segment numbers are comparable only across clients that were segmented in the same run.
    """
    tables = filter_to_scope(run.tables, JobScope(client_id))
    segmented_customers = segments.customer_segments(tables.sale_orders, as_of, count)
    _overwrite_client_rows(run, client_id, "customer_segments", segmented_customers)


def publish_demand_forecast(
    run: Run, week: datetime, client_id: int | None = None
) -> None:
    """Write expected orders per product for the week starting at ``week`` to ``demand_forecast``."""
    tables = filter_to_scope(run.tables, JobScope(client_id))
    forecast = demand.forecast_demand(tables.sale_orders, tables.order_items, week)
    _overwrite_client_rows(run, client_id, "demand_forecast", forecast)


def publish_cold_start_bundles(
    run: Run, created_since: datetime, count: int = 3
) -> None:
    """Write proposed partners for new, unbundled products to ``cold_start_bundles``."""
    proposals = cold_start.cold_start_bundles(run.tables, created_since, count)
    run.replace("cold_start_bundles", proposals)


def _overwrite_client_rows(
    run: Run, client_id: int | None, table_name: str, df: DataFrame
) -> None:
    if client_id is None or table_name not in run.tables:
        run.replace(table_name, df)
    else:
        edits.delete(run, table_name, matches_client(client_id))
        run.append(table_name, df)
