"""Forecast next week's orders per product from weekly lag features and cumulative order counts."""

from datetime import datetime, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.times import timestamp_ntz_lit, in_time_range
from cartweave.learning.features import log_scale
from cartweave.operators.entities import get_sold_products
from cartweave.sources.schemas import CLIENT_PRODUCT_KEY
from cartweave.sources.scratch import materialize

RECENT_WEEKS = 4

_WEEK = timedelta(weeks=1)


def forecast_demand(
    sale_orders: DataFrame, order_items: DataFrame, week_start: datetime
) -> DataFrame:
    """Forecast orders in the week from ``week_start`` for each product sold before then.

    A single linear regression on log-scaled counts covers all products. It is trained with the
    previous week as the target. ``actual_orders`` is returned for backtesting only and does not
    affect the ``forecast``.
    """

    def count_weekly_orders(start: datetime) -> Column:
        return F.count_if(in_time_range("order_time", start, start + _WEEK))

    def build_order_history(start: datetime) -> Column:
        cumulative_count = F.count_if(F.col("order_time") < timestamp_ntz_lit(start))
        lagged_counts = (
            count_weekly_orders(start - lag * _WEEK)
            for lag in range(1, RECENT_WEEKS + 1)
        )
        return F.array(cumulative_count, *lagged_counts)

    def build_features(history_col: str) -> DataFrame:
        features = array_to_vector(F.transform(history_col, log_scale))
        return order_counts_df.where(F.col(history_col)[0] > 0).withColumn(
            "features", features
        )

    order_counts_df = materialize(
        get_sold_products(sale_orders, order_items, "order_time")
        .groupBy(CLIENT_PRODUCT_KEY)
        .agg(
            count_weekly_orders(week_start - _WEEK).alias("last_week_orders"),
            count_weekly_orders(week_start).alias("actual_orders"),
            build_order_history(week_start - _WEEK).alias("history_a_week_ago"),
            build_order_history(week_start).alias("history"),
        )
    )
    train_df = build_features("history_a_week_ago").withColumn(
        "label", log_scale("last_week_orders")
    )
    if train_df.isEmpty():
        predictions_df = build_features("history").withColumn(
            "prediction", log_scale("last_week_orders")
        )
    else:
        model = LinearRegression(solver="normal", regParam=1e-3).fit(train_df)
        predictions_df = model.transform(build_features("history"))
    forecast = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("forecast")
    return predictions_df.select(
        *CLIENT_PRODUCT_KEY, "last_week_orders", "actual_orders", forecast
    )
