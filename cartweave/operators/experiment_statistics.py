"""Like-for-like comparisons of A/B test cohorts, with significance tests."""

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.money import ratio
from cartweave.functions.shoppers import (
    CART_PAGE,
    CONTROL,
    PRODUCT_PAGE,
    TREATMENT,
    bundles_shown,
    assign_cohort,
    in_cohort,
    is_accepted_order,
    is_page_type,
)
from cartweave.functions.times import in_time_range
from cartweave.operators.attribution import get_experiment_orders
from cartweave.operators.entities import (
    VISITOR_KEY,
    get_last_order_times,
    get_visitor_requests,
)
from cartweave.operators.relational.joins import skew_join
from cartweave.settings import CONTROL_SUFFIXES, Experiment
from cartweave.sources.scratch import materialize

# Chi-square critical value for p = 0.001 with one degree of freedom.
CHI_SQUARE_CRITICAL_VALUE = 10.828

_HEX_DIGITS = 16


def compute_order_value_lift(
    sale_orders: DataFrame, experiment: Experiment
) -> DataFrame:
    """Compute each cohort's average order value, treatment ``lift`` and Welch's t per shop."""

    def build_cohort_aggregates(cohort: str) -> list[Column]:
        amount = F.when(in_cohort(cohort), F.col("order_amount"))
        count = F.count(amount)
        # Floating-point error can produce a nonzero variance even when all amounts are equal.
        has_variance = (F.min(amount) != F.max(amount)).cast("int")
        return [
            count.alias(f"{cohort}_orders"),
            ratio(F.sum(amount), count).alias(f"{cohort}_aov"),
            ratio(F.var_samp(amount) * has_variance, count).alias(f"{cohort}_error"),
        ]

    orders = _get_cohort_orders_with_amount(sale_orders, experiment)
    shop_stats = orders.groupBy("client_id").agg(
        *build_cohort_aggregates(TREATMENT), *build_cohort_aggregates(CONTROL)
    )
    treatment_aov = F.col("treatment_aov")
    control_aov = F.col("control_aov")
    standard_error = F.sqrt(F.col("treatment_error") + F.col("control_error"))
    return shop_stats.select(
        "client_id",
        "treatment_orders",
        "control_orders",
        treatment_aov,
        control_aov,
        (ratio(treatment_aov, control_aov) - 1).alias("lift"),
        ratio(treatment_aov - control_aov, standard_error).alias("welch_t"),
    )


def bootstrap_order_value_interval(
    sale_orders: DataFrame,
    experiment: Experiment,
    confidence: float = 0.95,
    resamples: int = 2000,
) -> DataFrame:
    """Bootstrap a per-shop confidence interval for treatment minus control average order value.

    Uses a Poisson bootstrap, resampling visitors together with all their orders. Weights are derived
    from a hash, so each task aggregates its visitors locally and only partial sums are shuffled.
    """
    # Scale to integer ten-thousandths so that sums do not depend on aggregation order.
    scaled_amount = (F.sum("order_amount") * 10_000).cast("long").alias("units")
    visitors = (
        _get_cohort_orders_with_amount(sale_orders, experiment)
        .groupBy(*VISITOR_KEY, in_cohort(TREATMENT).alias("is_treated"))
        .agg(scaled_amount, F.count("*").alias("orders"))
        .withColumn("seed", F.xxhash64("visitor_id"))
    )
    is_observed = F.col("resample") == 0
    replicates = visitors.withColumn(
        "resample", F.explode(F.sequence(F.lit(0), F.lit(resamples)))
    )
    sample_weight = F.when(is_observed, 1).otherwise(
        _sample_poisson(F.xxhash64("seed", "resample"))
    )

    def compute_weighted_aov(cohort_filter: Column) -> Column:
        weight = F.when(cohort_filter, F.col("times"))
        return (
            ratio(F.sum(weight * F.col("units")), F.sum(weight * F.col("orders")))
            / 10_000
        )

    differences = (
        replicates.withColumn("times", sample_weight)
        .groupBy("client_id", "resample")
        .agg(
            (
                compute_weighted_aov(F.col("is_treated"))
                - compute_weighted_aov(~F.col("is_treated"))
            ).alias("difference")
        )
    )
    difference = F.col("difference")
    tail_probability = (1 - confidence) / 2
    intervals = differences.groupBy("client_id").agg(
        F.max(F.when(is_observed, difference)).alias("aov_difference"),
        F.percentile(F.when(~is_observed, difference), tail_probability).alias(
            "ci_low"
        ),
        F.percentile(F.when(~is_observed, difference), 1 - tail_probability).alias(
            "ci_high"
        ),
    )
    return intervals.dropna(subset="aov_difference")


def run_conversion_z_test(
    requests: DataFrame, sale_orders: DataFrame, experiment: Experiment
) -> DataFrame:
    """Run a two-proportion z-test per shop on the cohorts' view-to-order conversion rates."""
    in_period = in_time_range(
        "search_date", experiment.requests_from, experiment.requests_until
    )
    visitors = _get_first_visits(requests.where(in_period), PRODUCT_PAGE).join(
        get_last_order_times(get_experiment_orders(sale_orders, experiment)),
        VISITOR_KEY,
        "left",
    )
    has_converted = F.col("last_order") >= F.col("first_visit")
    shop_stats = (
        visitors.withColumn(
            "cohort", assign_cohort("visitor_id", experiment.control_suffixes)
        )
        .groupBy("client_id")
        .agg(
            F.count_if(in_cohort(TREATMENT)).alias("treatment_visitors"),
            F.count_if(in_cohort(TREATMENT) & has_converted).alias("treatment_buyers"),
            F.count_if(in_cohort(CONTROL)).alias("control_visitors"),
            F.count_if(in_cohort(CONTROL) & has_converted).alias("control_buyers"),
        )
    )
    treatment_visitors, treatment_buyers, control_visitors, control_buyers = (
        F.col(name) for name in shop_stats.columns[1:]
    )
    pooled_rate = ratio(
        treatment_buyers + control_buyers, treatment_visitors + control_visitors
    )
    variance = pooled_rate * (1 - pooled_rate)
    standard_error = F.sqrt(
        ratio(variance, treatment_visitors) + ratio(variance, control_visitors)
    )
    rate_difference = ratio(treatment_buyers, treatment_visitors) - ratio(
        control_buyers, control_visitors
    )
    return shop_stats.withColumn("z_score", ratio(rate_difference, standard_error))


def check_cohort_split(
    requests: DataFrame, control_suffixes: Sequence[str] = CONTROL_SUFFIXES
) -> DataFrame:
    """Check each shop and day for sample ratio mismatch and for control visitors shown bundles."""
    shop_day_key = ["client_id", "request_date"]
    visitors = (
        get_visitor_requests(requests.where(F.isnotnull("search_date")))
        .withColumn("request_date", F.to_date("search_date"))
        .groupBy(*shop_day_key, "visitor_id")
        .agg(F.bool_or(bundles_shown()).alias("was_shown"))
    )
    is_control = assign_cohort("visitor_id", control_suffixes) == CONTROL
    control_share = len(control_suffixes) / _HEX_DIGITS
    expected_count = F.col("visitors") * control_share
    chi_square = (F.col("control_visitors") - expected_count) ** 2 / (
        expected_count * (1 - control_share)
    )
    return (
        visitors.groupBy(shop_day_key)
        .agg(
            F.count("*").alias("visitors"),
            F.count_if(is_control).alias("control_visitors"),
            F.count_if(is_control & F.col("was_shown")).alias("leaked_visitors"),
        )
        .withColumn("chi_square", chi_square)
        .withColumn("skewed", F.col("chi_square") > CHI_SQUARE_CRITICAL_VALUE)
    )


def compute_purchase_funnel(
    requests: DataFrame,
    sale_orders: DataFrame,
    control_suffixes: Sequence[str] = CONTROL_SUFFIXES,
) -> DataFrame:
    """Count the visitors who ``viewed``, then ``carted``, then ``ordered``, per shop and cohort."""
    viewers = materialize(_get_first_visits(requests, PRODUCT_PAGE))
    first_carts = (
        skew_join(
            get_visitor_requests(requests.where(is_page_type(CART_PAGE))),
            viewers,
            VISITOR_KEY,
        )
        .where(F.col("search_date") >= F.col("first_visit"))
        .groupBy(VISITOR_KEY)
        .agg(F.min("search_date").alias("first_cart"))
    )
    return (
        viewers.join(first_carts, VISITOR_KEY, "left")
        .join(
            get_last_order_times(sale_orders.where(is_accepted_order())),
            VISITOR_KEY,
            "left",
        )
        .groupBy(
            "client_id", assign_cohort("visitor_id", control_suffixes).alias("cohort")
        )
        .agg(
            F.count("*").alias("viewed"),
            F.count("first_cart").alias("carted"),
            F.count_if(F.col("last_order") >= F.col("first_cart")).alias("ordered"),
        )
    )


def _get_cohort_orders_with_amount(
    sale_orders: DataFrame, experiment: Experiment
) -> DataFrame:
    return get_experiment_orders(sale_orders, experiment).dropna(
        subset=["cohort", "order_amount"]
    )


def _get_first_visits(requests: DataFrame, page_type: str) -> DataFrame:
    visits = get_visitor_requests(
        requests.where(is_page_type(page_type) & F.isnotnull("search_date"))
    )
    return visits.groupBy(VISITOR_KEY).agg(F.min("search_date").alias("first_visit"))


def _sample_poisson(random_bits: Column) -> Column:
    """Sample from Poisson(1) by inverse transform sampling on the upper 32 random bits."""
    uniform_sample = F.shiftrightunsigned(random_bits, 32)
    cdf = accumulate(math.exp(-1) / math.factorial(k) for k in range(13))
    return sum(
        (uniform_sample >= round(probability * 2**32)).cast("int")
        for probability in cdf
    )
