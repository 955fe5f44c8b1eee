"""Queries on purging, archiving, partitioning, data erasure and late-arriving data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartweave.operators import audits
from cartweave.operators.relational.changes import union_with_label
from cartweave.operators.request_log import profile_log
from cartweave.plans import maintenance as jobs
from cartweave.queries.season import EXPERIMENT
from cartweave.sources.schemas import FACT_TABLES, PARTITION_COLUMNS, primary_key
from cartweave.sources.tables import Tables
from cartweave.sources.warehouse import dry_run


def purge_anonymous_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the log per client before and after purging its 1,000 newest anonymous rows."""
    after = dry_run(spark, data_dir, jobs.purge_anonymous_requests)
    log_profile = profile_log(
        after.bundle_requests.dropna(subset="client_id"), "client_id"
    )
    removed = F.zeroifnull("rows_removed")
    remaining = F.zeroifnull("row_count")
    return log_profile.join(after.purged_batch, "client_id", "full").select(
        "client_id",
        (removed + remaining).alias("rows_before"),
        removed.alias("rows_removed"),
        "lowest_removed_id",
        "highest_removed_id",
        F.zeroifnull("anonymous_rows").alias("anonymous_left"),
        remaining.alias("rows_after"),
    )


def purge_anonymous_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request log after purging every client's anonymous rows."""
    return dry_run(spark, data_dir, jobs.purge_anonymous_backlog).bundle_requests


def archive_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile archived and live logs by client and day after archiving pre-experiment requests."""
    after = dry_run(
        spark, data_dir, jobs.archive_request_log, before=EXPERIMENT.requests_from
    )
    requests = union_with_label(
        {"archive": after.archived_requests, "live": after.bundle_requests}, "store"
    )
    return profile_log(
        requests, "store", "client_id", F.to_date("search_date").alias("request_date")
    )


def store_facts_by_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition fact tables by client and month; return each partition's row count and id range."""
    after = dry_run(spark, data_dir, jobs.store_facts_by_client)

    def select_partitioned_ids(name: str) -> DataFrame:
        key = "bundle_id" if name == "bundle_orders" else primary_key(name)
        return after.stored(name).written.select(
            *PARTITION_COLUMNS[name], F.col(key).alias("id")
        )

    facts = union_with_label(
        {name: select_partitioned_ids(name) for name in FACT_TABLES}, "table_name"
    )
    client = F.col("client").alias("client_id")
    month = F.col("month").alias("month_start")
    return facts.groupBy("table_name", client, month).agg(
        F.count("*").alias("row_count"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def erase_lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the erasure record for customers whose last order predates the experiment."""
    after = dry_run(
        spark, data_dir, jobs.erase_lapsed_customers, before=EXPERIMENT.orders_from
    )
    return after.erasure_record


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late requests and orders that a stream would drop at each watermark delay."""
    return audits.count_late_arrivals(Tables.from_folder(spark, data_dir))
