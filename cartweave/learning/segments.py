"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.functions.money import sum_or_zero
from cartweave.functions.shoppers import has_customer, is_accepted_order
from cartweave.functions.times import timestamp_ntz_lit
from cartweave.learning.features import log_scale
from cartweave.sources.scratch import materialize

RFM_COLUMNS = ["recency_days", "order_count", "spend"]


def build_customer_profiles(sale_orders: DataFrame, as_of: datetime) -> DataFrame:
    """Compute days since the last order, order count and total spend per client and customer."""
    is_before_cutoff = F.col("order_time") < timestamp_ntz_lit(as_of)
    return (
        sale_orders.where(has_customer() & is_accepted_order() & is_before_cutoff)
        .groupBy("client_id", "customer_id")
        .agg(
            F.datediff(F.lit(as_of.date()), F.to_date(F.max("order_time"))).alias(
                "recency_days"
            ),
            F.count("*").alias("order_count"),
            sum_or_zero("order_amount").alias("spend"),
        )
    )


def customer_segments(
    sale_orders: DataFrame, as_of: datetime, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each customer a ``segment`` using k-means on standardised log-scaled RFM features."""
    profiles_df = materialize(build_customer_profiles(sale_orders, as_of))
    log_features = {f"log_{col_name}": log_scale(col_name) for col_name in RFM_COLUMNS}
    # K-means needs at least two distinct points.
    if len(profiles_df.select(*log_features.values()).distinct().take(2)) < 2:
        return profiles_df.withColumn("segment", F.lit(0))
    stages = [
        VectorAssembler(inputCols=list(log_features), outputCol="logs"),
        StandardScaler(inputCol="logs", outputCol="features", withMean=True),
        KMeans(k=num_segments, seed=seed, tol=1e-2, predictionCol="segment"),
    ]
    features_df = profiles_df.withColumns(log_features)
    segmented_df = Pipeline(stages=stages).fit(features_df).transform(features_df)
    return segmented_df.select(*profiles_df.columns, "segment")
