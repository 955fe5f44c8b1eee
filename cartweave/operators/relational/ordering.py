"""Ranking, running aggregates and surrogate keys that avoid sorting a large group in one task."""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cartweave.operators.relational.joins import JoinKeys, to_key_list, skew_join
from cartweave.sources.scratch import materialize

# A slice is a contiguous range of a group's rows in sort order. Each is sorted by a single task.
SLICE_COL = "_slice"
ROWS_PER_SLICE = 50_000

SortOrder = Sequence[Column | str]

_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"
# Above this k, map-side top-k results are merged in _MERGE_BUCKETS buckets before the final merge.
_MAX_DIRECT_TOP_K = 100
_MERGE_BUCKETS = 64
_HASH_BUCKETS = 16_384


def has_skewed_group(
    rows: DataFrame, keys: Sequence[Column | str], max_rows: int
) -> bool:
    """Return whether any group exceeds the typical size by more than ``max_rows`` rows.

    Rows are counted per hash bucket, so the check scans the keys but shuffles very little data.
    """
    return bool(_find_skewed_buckets(rows, keys, max_rows))


def top_k_per_group(
    rows: DataFrame, keys: JoinKeys, order: SortOrder, k: int
) -> DataFrame:
    """Return each group's top ``k`` rows with a 1-based ``rank``. ``order`` must have no ties.

    Spark limits each map task to ``k`` rows per group before the shuffle, so skewed groups are
    cheap. This applies only up to a configured ``k``; above that, rows are ranked in slices.
    """
    is_top_k = F.col("rank") <= k
    if k > int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        ranked = rank_within_group(rows, keys, order, "rank").where(is_top_k)
        return ranked.withColumn("rank", F.col("rank").cast("int"))

    def filter_top_k(candidates: DataFrame, *bucket_cols: str) -> DataFrame:
        window = Window.partitionBy(*to_key_list(keys), *bucket_cols).orderBy(*order)
        return candidates.withColumn("rank", F.row_number().over(window)).where(
            is_top_k
        )

    if k > _MAX_DIRECT_TOP_K:
        bucketed = rows.withColumn("_share", F.spark_partition_id() % _MERGE_BUCKETS)
        rows = filter_top_k(bucketed, "_share").drop("_share")
    return filter_top_k(rows)


def get_latest_per_key(
    rows: DataFrame, keys: JoinKeys, version: Column | str
) -> DataFrame:
    """Return the row with the highest version for each key, using map-side partial aggregation."""
    keys = to_key_list(keys)
    values = F.struct(*(name for name in rows.columns if name not in keys))
    latest = rows.groupBy(keys).agg(F.max_by(values, version).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(rows.columns)


def rank_within_group(
    rows: DataFrame, keys: JoinKeys, order: SortOrder, name: str
) -> DataFrame:
    """Add a 1-based row number within each group as the column ``name``.

    A row's rank is its position in its slice plus the row count of the group's preceding slices.
    """
    # Wrapping the keys in a struct makes the join below null-safe.
    sliced = _sort_into_slices(rows, keys, order).withColumn(
        "_group", F.struct(*to_key_list(keys))
    )
    slice_stats = _compute_slice_stats(sliced, "_group")
    rows_before = F.zeroifnull(
        F.sum("_rows").over(_preceding_slices_window(["_group"]))
    )
    offsets = slice_stats.select(
        "_group", SLICE_COL, (rows_before + 1 - F.col("_first")).alias("_shift")
    )
    rank = F.col("_position") + F.col("_shift")
    return skew_join(sliced, offsets, ["_group", SLICE_COL]).select(
        *rows.columns, rank.alias(name)
    )


class AvailableIds(NamedTuple):
    """The ids greater than ``after``, excluding those in the single-column DataFrame ``taken``."""

    after: int
    taken: DataFrame | None = None

    def first_of(self, count: int) -> int:
        """Return the start of the first range of ``count`` consecutive unused ids."""
        if self.taken is None:
            return self.after + 1
        used_ids = self.taken.toDF("id").where(F.col("id") > self.after)
        if used_ids.where(F.col("id") <= self.after + count).isEmpty():
            return self.after + 1
        # With buckets of ``count`` ids, a large enough gap can only occur between two buckets.
        bucket = F.expr(f"(id - {self.after}) DIV {count}").alias("stretch")
        bounds = used_ids.groupBy(bucket).agg(
            F.min("id").alias("low"), F.max("id").alias("high")
        )
        next_bounds = bounds.select(F.col("stretch") - 1, "low").toDF("stretch", "next")
        has_gap = F.isnull("next") | (F.col("next") - F.col("high") > count)
        gaps = bounds.join(next_bounds, "stretch", "left").where(has_gap)
        return gaps.agg(F.min("high")).first()[0] + 1


def get_max_id(*id_dfs: DataFrame) -> int:
    """Return the maximum value across the single-column DataFrames, or 0 if there is none."""
    max_row = reduce(DataFrame.union, id_dfs).toDF("id").orderBy(F.desc("id")).first()
    return (max_row and max_row.id) or 0


def assign_surrogate_keys(
    rows: DataFrame, name: str, ids: AvailableIds | int, order: SortOrder = ()
) -> DataFrame:
    """Prepend a column of consecutive unused ids, starting after ``ids`` if it is an integer.

    The ids are deterministic if ``order`` has no ties. Without ``order``, rows are numbered in
    their current partitions with no sort. Only one count per partition is collected to the driver.
    """
    sliced = _sort_into_slices(rows, [], order)
    slice_stats = sorted(_compute_slice_stats(sliced).collect())
    available_ids = AvailableIds(ids) if isinstance(ids, int) else ids
    next_id = available_ids.first_of(sum(row_count for *_, row_count in slice_stats))
    offsets = np.zeros(slice_stats[-1][SLICE_COL] + 1 if slice_stats else 1, np.int64)
    for slice_id, first_position, row_count in slice_stats:
        offsets[slice_id] = next_id - first_position
        next_id += row_count
    offset = F.lit(offsets)[F.col(SLICE_COL)]
    return sliced.select((F.col("_position") + offset).alias(name), *rows.columns)


def running_total(
    rows: DataFrame,
    keys: JoinKeys,
    order_col: str,
    value_col: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add the ``running_total`` of ``value_col`` ordered by ``order_col``, and the ``group_total``.

    ``order_col`` must be an integer that is unique within the group, so that its ranges form slices
    of bounded size. Keys and values must not be null.
    """
    keys = to_key_list(keys)
    dtype = rows.schema[value_col].dataType
    sliced = rows.withColumn(SLICE_COL, F.floor(F.col(order_col) / rows_per_slice))
    slice_sums = sliced.groupBy(*keys, SLICE_COL).agg(F.sum(value_col).alias("_sum"))
    prefix_sums = slice_sums.select(
        *keys,
        SLICE_COL,
        F.zeroifnull(F.sum("_sum").over(_preceding_slices_window(keys)))
        .cast(dtype)
        .alias("_carry"),
        F.sum("_sum").over(Window.partitionBy(keys)).cast(dtype).alias("group_total"),
    )
    cum_sum = F.col("_carry") + F.sum(value_col).over(
        _cumulative_window([*keys, SLICE_COL], [order_col])
    )
    with_totals = sliced.join(prefix_sums, [*keys, SLICE_COL]).withColumn(
        "running_total", cum_sum.cast(dtype)
    )
    return with_totals.drop(SLICE_COL, "_carry")


def running_max(
    rows: DataFrame,
    keys: JoinKeys,
    order: SortOrder,
    value_col: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add ``running_max``, the cumulative maximum of non-null ``value_col`` within each group.

    Only skewed groups are sorted into slices. The rest use a single window, so a few skewed groups
    do not increase their cost. ``rows`` is scanned more than once.
    """
    keys = to_key_list(keys)
    cum_max = F.max(value_col).over(_cumulative_window(keys, order))
    if not (skewed_buckets := _find_skewed_buckets(rows, keys, rows_per_slice)):
        return rows.withColumn("running_max", cum_max)
    is_skewed = _hash_bucket(keys).isin(skewed_buckets)
    non_skewed = rows.where(~is_skewed).withColumn("running_max", cum_max)
    return non_skewed.unionByName(
        _running_max_in_slices(rows.where(is_skewed), keys, order, value_col)
    )


def _hash_bucket(keys: Sequence[Column | str]) -> Column:
    return F.pmod(F.hash(*keys), _HASH_BUCKETS)


def _find_skewed_buckets(
    rows: DataFrame, keys: Sequence[Column | str], max_rows: int
) -> list[int]:
    """Return the hash buckets that exceed twice the mean size by more than ``max_rows`` rows."""
    bucket_sizes = rows.groupBy(_hash_bucket(keys)).count().collect()
    baseline = 2 * sum(size for _, size in bucket_sizes) / _HASH_BUCKETS
    return [bucket for bucket, size in bucket_sizes if size - baseline > max_rows]


def _running_max_in_slices(
    rows: DataFrame, keys: list[str], order: SortOrder, value_col: str
) -> DataFrame:
    """Compute the running maximum per slice, seeded with the maximum of the preceding slices."""
    slice_key = ["_group", SLICE_COL]
    # Break ties with a row hash; otherwise all tied rows would land in the same slice.
    sliced = _sort_into_slices(rows, keys, [*order, F.xxhash64(*rows.columns)])
    sliced = sliced.withColumn("_group", F.struct(*keys))
    slice_maxes = sliced.groupBy(slice_key).agg(F.max(value_col).alias("_max"))
    prefix_maxes = slice_maxes.select(
        *slice_key,
        F.max("_max").over(_preceding_slices_window(["_group"])).alias("_carry"),
    )
    cum_max = F.greatest(
        "_carry", F.max(value_col).over(_cumulative_window(slice_key, order))
    )
    return sliced.join(prefix_maxes, slice_key).select(
        *rows.columns, cum_max.alias("running_max")
    )


def _sort_into_slices(rows: DataFrame, keys: JoinKeys, order: SortOrder) -> DataFrame:
    """Range-partition and sort the rows. Each partition is a slice with consecutive ``_position``.

    Range boundaries can differ between evaluations, so the result is materialized before it is
    read.
    """
    if sort_order := [*to_key_list(keys), *order]:
        rows = rows.repartitionByRange(*sort_order).sortWithinPartitions(*sort_order)
    position_cols = {
        SLICE_COL: F.spark_partition_id(),
        "_position": F.monotonically_increasing_id(),
    }
    return materialize(rows.withColumns(position_cols))


def _compute_slice_stats(sliced: DataFrame, *keys: str) -> DataFrame:
    slices = sliced.groupBy(*keys, SLICE_COL)
    return slices.agg(F.min("_position").alias("_first"), F.count("*").alias("_rows"))


def _preceding_slices_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _cumulative_window(keys: Sequence[str], order: SortOrder) -> WindowSpec:
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
