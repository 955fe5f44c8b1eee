"""Ad hoc queries on the request log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.functions.logic import null_as_false
from cartweave.functions.shoppers import bundles_shown
from cartweave.functions.text import is_non_empty
from cartweave.functions.times import in_time_range
from cartweave.operators.entities import get_visitor_requests
from cartweave.operators.request_log import is_anonymous
from cartweave.queries.season import EXPERIMENT
from cartweave.sources.tables import Tables


def experiment_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests made during the experiment period."""
    in_period = in_time_range(
        "search_date", EXPERIMENT.requests_from, EXPERIMENT.requests_until
    )
    return (
        _load_requests(spark, data_dir)
        .where(in_period)
        .select("id", "client_id", "search_date")
    )


def unidentified_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests with no visitor id, flagging those that are anonymous, not just unrecorded."""
    unidentified = _load_requests(spark, data_dir).where(
        ~is_non_empty("client_visitor_id")
    )
    return unidentified.select(
        "id", "client_id", null_as_false(is_anonymous()).alias("anonymous")
    )


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's requests by outcome: bundles served, empty response or unanswered."""
    outcome = (
        F.when(bundles_shown(), "served")
        .when(F.col("bundle_id_list") == "", "empty")
        .otherwise("unanswered")
    )
    by_outcome = _load_requests(spark, data_dir).groupBy(
        "client_id", outcome.alias("outcome")
    )
    return by_outcome.agg(F.count("*").alias("requests"))


def request_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values per client and request field, to detect broken integrations."""
    fields = ("search_date", "client_visitor_id", "product_ids", "page_type")
    non_null_counts = (F.count(name).alias(f"with_{name}") for name in fields)
    by_client = _load_requests(spark, data_dir).groupBy("client_id")
    return by_client.agg(F.count("*").alias("requests"), *non_null_counts)


def visitor_suffixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each client's distinct visitors by the last character of the visitor id.

    Cohort assignment relies on these characters being uniformly distributed.
    """
    suffix = F.substring("visitor_id", -1, 1).alias("suffix")
    by_suffix = get_visitor_requests(_load_requests(spark, data_dir)).groupBy(
        "client_id", suffix
    )
    return by_suffix.agg(F.count_distinct("visitor_id").alias("visitors"))


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables.from_folder(spark, data_dir).bundle_requests
