"""Predict the conversion probability of a bundle offered to a visitor."""

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.shoppers import bundles_shown, offered_bundle_ids
from cartweave.functions.times import interval_lit, timestamp_ntz_lit
from cartweave.learning.features import log_scale
from cartweave.operators.entities import (
    OFFER_KEY,
    VISITOR_KEY,
    get_bundle_purchases,
    get_visitor_requests,
)
from cartweave.operators.relational.joins import skew_join
from cartweave.sources.scratch import materialize
from cartweave.sources.tables import Tables

# An offer counts as converted if an order is placed within this window.
CONVERSION_WINDOW = timedelta(hours=24)

_BUNDLE_FEATURES = ["bundle_type_id", "product_count", "purchase_count"]


def get_first_offers(tables: Tables) -> DataFrame:
    """Return the earliest offer per visitor and bundle, with its time and list ``position``."""
    requests_df = tables.bundle_requests.where(
        bundles_shown() & F.isnotnull("search_date")
    )
    exploded_bundles = F.posexplode(offered_bundle_ids()).alias("position", "bundle_id")
    offers_df = (
        get_visitor_requests(requests_df)
        .select(
            *VISITOR_KEY, F.col("search_date").alias("offered_at"), exploded_bundles
        )
        .groupBy(OFFER_KEY)
        .agg(F.min(F.struct("offered_at", "position")).alias("first"))
        .select(*OFFER_KEY, "first.*")
    )
    return skew_join(
        offers_df, tables.bundles.select("bundle_id", *_BUNDLE_FEATURES), "bundle_id"
    )


def get_converted_offers(offers_df: DataFrame, tables: Tables) -> DataFrame:
    """Return offers with a tracked bundle order in the conversion window, flagged as ``bought``."""
    # Order ids are not unique across clients, so first join checkouts to the offering clients.
    client_bundles_df = offers_df.select("client_id", "bundle_id").distinct()
    checkouts_df = (
        tables.bundle_orders.select("bundle_id", "client_order_id").dropna().distinct()
    )
    tracked_orders_df = materialize(
        skew_join(checkouts_df, client_bundles_df, "bundle_id")
    )
    offered_at = F.col("offered_at")
    return (
        skew_join(
            get_bundle_purchases(tables.sale_orders, tracked_orders_df, offers_df),
            offers_df,
            OFFER_KEY,
        )
        .where(
            F.col("order_time").between(
                offered_at, offered_at + interval_lit(CONVERSION_WINDOW)
            )
        )
        .select(*OFFER_KEY, F.lit(True).alias("bought"))
        .distinct()
    )


def bundle_uptake(tables: Tables, predict_from: datetime) -> DataFrame:
    """Predict the conversion ``probability`` of each offer made at or after ``predict_from``.

    Trains a logistic regression on offers whose conversion window closed before then. The features
    are the bundle's size, type, purchase count and list position. Events after the offer are not
    used as features.
    """
    offers_df = materialize(get_first_offers(tables))
    converted_df = materialize(get_converted_offers(offers_df, tables))
    outcomes_df = offers_df.join(converted_df, OFFER_KEY, "left").fillna(
        {"bought": False}
    )
    historical_df = outcomes_df.where(
        F.col("offered_at") < timestamp_ntz_lit(predict_from - CONVERSION_WINDOW)
    )
    inference_df = outcomes_df.where(
        F.col("offered_at") >= timestamp_ntz_lit(predict_from)
    )

    # Aggregate identical examples into weighted rows so training cost does not grow with the log.
    train_df = materialize(
        historical_df.groupBy(*_BUNDLE_FEATURES, "position", "bought").count()
    )
    if train_df.isEmpty():
        scored_df = inference_df.withColumn("probability", F.lit(0.0))
    else:
        estimator = LogisticRegression(
            family="binomial", weightCol="count", regParam=1e-4, tol=1e-4
        )
        labelled_df = train_df.withColumn("label", F.col("bought").cast("double"))
        predictions_df = estimator.fit(_with_features(labelled_df)).transform(
            _with_features(inference_df)
        )
        scored_df = predictions_df.withColumn(
            "probability", vector_to_array(F.col("probability"))[1]
        )
    return scored_df.select(*OFFER_KEY, "offered_at", "bought", "probability")


def _with_features(offers_df: DataFrame) -> DataFrame:
    numeric_features = {
        "log_purchases": log_scale("purchase_count"),
        "log_size": log_scale("product_count"),
        "log_position": log_scale("position"),
        "purchases_unknown": F.isnull("purchase_count"),
    }
    hasher = FeatureHasher(
        inputCols=["bundle_type_id"],
        categoricalCols=["bundle_type_id"],
        numFeatures=64,
        outputCol="type_flags",
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "type_flags"], outputCol="features"
    )
    return assembler.transform(
        hasher.transform(offers_df.withColumns(numeric_features))
    )
