"""Join helpers that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.sources.files import estimate_size_bytes

BROADCAST_LIMIT_BYTES = 8 * 1024 * 1024
# Approximate number of rows per tile (salt bucket) when a large group is self-joined.
TILE_ROWS = 256
# Maximum fan-out per row for a direct pairwise join. Above it, operators switch strategy.
PAIRWISE_LIMIT = 64

JoinKeys = str | Sequence[str]


def to_key_list(keys: JoinKeys) -> list[str]:
    """Normalize one or more column names to a list."""
    return [keys] if isinstance(keys, str) else list(keys)


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint to a file-backed DataFrame if its files fit within ``limit_bytes``."""
    return F.broadcast(rows) if estimate_size_bytes(rows) <= limit_bytes else rows


def skew_join(
    rows: DataFrame, other: DataFrame, on: JoinKeys, how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split skewed partitions.

    Spark splits a skewed partition only if the join has its own shuffles. An adjacent aggregation
    on the same key shares the shuffle, which leaves the hot key in one task. Adding a hash of the
    key to the join condition forces separate shuffles without changing the result.

    In left, semi and anti joins only ``rows`` can be split, so pre-aggregate ``other``.
    """
    keys = to_key_list(on)
    key_hash = F.hash(*(F.col(key).try_cast(rows.schema[key].dataType) for key in keys))
    left = rows.withColumn("_key_hash", key_hash)
    right = other.withColumn("_key_hash", key_hash)
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def semi_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key exists in ``other``. Null keys never match."""
    return skew_join(rows, other.select(to_key_list(on)).distinct(), on, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, on: JoinKeys) -> DataFrame:
    """Return the rows whose join key does not exist in ``other``, including rows with a null key."""
    return skew_join(rows, other.select(to_key_list(on)).distinct(), on, "left_anti")


def filter_to_partitions(rows: DataFrame, partition_values: DataFrame) -> DataFrame:
    """Filter ``rows`` to the distinct, file-backed ``partition_values``, matched by column name.

    If that column is a partition column, Spark applies dynamic partition pruning.
    """
    (column,) = partition_values.columns
    # Dynamic partition pruning needs a comparison filter on the other side. This one drops nulls.
    filtered = partition_values.where(F.length(F.col(column).cast("string")) >= 0)
    return rows.join(broadcast_if_small(filtered), column, "left_semi").select(
        rows.columns
    )


def flag_matches(
    rows: DataFrame, other: DataFrame, on: JoinKeys, flag_col: str
) -> DataFrame:
    """Add a boolean column ``flag_col`` indicating whether each row's key exists in ``other``."""
    other_keys = (
        other.select(to_key_list(on)).distinct().withColumn(flag_col, F.lit(True))
    )
    return skew_join(rows, other_keys, on, "left").withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def sql_not_in(value: Column, is_matched: Column, candidates: DataFrame) -> Column:
    """Evaluate SQL's three-valued ``value NOT IN candidates`` from a precomputed match flag.

    Spark's null-aware anti join broadcasts the candidates regardless of size. This needs only the
    result of a regular lookup, plus whether ``candidates`` is empty and whether it contains a null.
    """
    (candidate_col,) = candidates.columns
    any_null = candidates.agg(F.bool_or(F.isnull(candidate_col))).scalar()
    return (
        F.when(any_null.isNull(), True)
        .when(is_matched, False)
        .when(value.isNotNull() & ~any_null, True)
    )


def tiled_join(
    rows: DataFrame,
    other: DataFrame,
    on: JoinKeys,
    spread_by: str,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Run a many-to-many inner join, salting large groups to spread their output across tasks.

    A group's output is quadratic in its input, so AQE, which looks at input size, detects the skew
    too late. Large groups in ``rows`` are split into tiles by a hash of ``spread_by``, and
    ``other`` is replicated for each tile. ``rows`` is scanned more than once.
    """
    keys = to_key_list(on)
    tile_counts = rows.groupBy(keys).agg(
        F.ceil(F.count("*") / tile_rows).alias("_tiles")
    )
    large_groups = tile_counts.where(F.col("_tiles") > 1)
    if large_groups.isEmpty():
        return rows.join(other, keys)
    num_tiles = F.coalesce("_tiles", F.lit(1))
    salt = F.pmod(F.xxhash64(spread_by), num_tiles)
    all_salts = F.explode(F.sequence(F.lit(0), num_tiles - 1))
    left = skew_join(rows, large_groups, keys, "left").withColumn("_tile", salt)
    right = skew_join(other, large_groups, keys, "left").withColumn("_tile", all_salts)
    return left.join(right, [*keys, "_tile"]).drop("_tile", "_tiles")


def join_with_fan_out_limit(
    rows: DataFrame,
    links: DataFrame,
    on: JoinKeys,
    targets: DataFrame,
    max_fan_out: int = PAIRWISE_LIMIT,
) -> DataFrame:
    """Inner-join ``rows`` to distinct ``links``, for callers that then match against ``targets``.

    ``targets`` holds distinct keys made up of columns from ``rows`` and ``links``. A row with more
    than ``max_fan_out`` links and fewer targets than links is joined to its targets first, and gets
    only the links that match one. This avoids a row explosion when a key is hot on both sides.
    """
    keys = to_key_list(on)
    link_counts = links.groupBy(keys).agg(F.count("*").alias("_links"))
    hot_keys = link_counts.where(F.col("_links") > max_fan_out)
    if hot_keys.isEmpty():
        return skew_join(rows, links, keys)
    common_cols = [name for name in targets.columns if name in rows.columns]
    target_counts = targets.groupBy(common_cols).agg(F.count("*").alias("_targets"))
    with_counts = skew_join(
        skew_join(rows, hot_keys, keys, "left"), target_counts, common_cols
    )
    has_fewer_targets = F.col("_targets") < F.zeroifnull("_links")
    via_links = skew_join(with_counts.where(~has_fewer_targets), links, keys)
    candidates = skew_join(with_counts.where(has_fewer_targets), targets, common_cols)
    via_targets = skew_join(candidates, links, links.columns, "left_semi")
    return via_links.unionByName(via_targets).drop("_links", "_targets")
