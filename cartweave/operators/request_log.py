"""Select request log rows to purge or archive."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.functions.logic import null_as_false
from cartweave.functions.ownership import matches_client
from cartweave.functions.times import timestamp_ntz_lit
from cartweave.operators.relational.changes import union_with_label
from cartweave.operators.relational.joins import broadcast_if_small, skew_join
from cartweave.operators.relational.ordering import top_k_per_group


def is_anonymous() -> Column:
    """Match requests with an empty visitor id. A null id is unknown, not anonymous."""
    return F.col("client_visitor_id") == ""


def is_older_than(cutoff: datetime) -> Column:
    """Match requests made before the cutoff."""
    return F.col("search_date") < timestamp_ntz_lit(cutoff)


def select_purge_batch(
    requests: DataFrame, limit: int, client_id: int | None = None
) -> DataFrame:
    """Return the row count and id range of each client's ``limit`` newest anonymous requests."""
    anonymous = requests.where(is_anonymous() & matches_client(client_id)).select(
        "client_id", "id"
    )
    return (
        top_k_per_group(anonymous, "client_id", [F.desc("id")], limit)
        .groupBy("client_id")
        .agg(
            F.count("*").alias("rows_removed"),
            F.min("id").alias("lowest_removed_id"),
            F.max("id").alias("highest_removed_id"),
        )
    )


def get_purged_rows(
    requests: DataFrame, batch: DataFrame, client_id: int | None = None
) -> DataFrame:
    """Return the requests deleted by a :func:`select_purge_batch` batch, using predicate pushdown."""
    anonymous = requests.where(is_anonymous() & matches_client(client_id))
    return _join_purge_cutoff(anonymous, batch, "inner").where(
        F.col("id") >= F.col("lowest_removed_id")
    )


def apply_purge(requests: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the requests that remain after deleting a :func:`select_purge_batch` batch."""
    in_batch = null_as_false(
        is_anonymous() & (F.col("id") >= F.col("lowest_removed_id"))
    )
    return (
        _join_purge_cutoff(requests, batch, "left")
        .where(~in_batch)
        .select(requests.columns)
    )


def summarize_log_maintenance(
    received: DataFrame, archived: DataFrame, batch: DataFrame
) -> DataFrame:
    """Count the rows a run received, archived and purged per client, including null client ids."""
    dfs_by_kind = {
        "received": received.select("client_id"),
        "archived": archived.select("client_id"),
    }
    events = union_with_label(dfs_by_kind | {"purged": batch}, label="kind")
    return events.groupBy("client_id").agg(
        *(
            F.count_if(F.col("kind") == kind).alias(f"rows_{kind}")
            for kind in dfs_by_kind
        ),
        F.zeroifnull(F.sum("rows_removed")).alias("rows_purged"),
        F.min("lowest_removed_id").alias("lowest_purged_id"),
    )


def profile_log(requests: DataFrame, *keys: Column | str) -> DataFrame:
    """Return the row count, anonymous row count and id range for each group of requests."""
    return requests.groupBy(*keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_anonymous()).alias("anonymous_rows"),
        F.min("id").alias("min_id"),
        F.max("id").alias("max_id"),
    )


def _join_purge_cutoff(requests: DataFrame, batch: DataFrame, how: str) -> DataFrame:
    """Join each client's purge cutoff id to the log, avoiding a row-level join with the batch."""
    cutoffs = broadcast_if_small(batch.select("client_id", "lowest_removed_id"))
    return skew_join(requests, cutoffs, "client_id", how)
