"""An exact Jaccard similarity join on word shingles, using pivot-based Voronoi partitioning.

Jaccard distance is a metric. A region is split by assigning each set to its nearest pivot and
replicating it to every other pivot whose boundary is nearby. Regions are split recursively, first
across tasks while they are large and then within a task, until pairwise comparison is feasible.

Unrelated texts are all at a distance of almost 1, so across a whole corpus every set is near every
boundary and pivots prune nothing. The initial regions therefore come from a lossless prefix filter:
similar sets must share one of their rarest shingles, so only such sets are grouped together.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.llm.blocks import BlockSizes
from cartweave.llm.kernels.arrays import get_bytes_and_offsets, lengths_to_offsets
from cartweave.llm.kernels.voronoi import (
    SetCollection,
    iter_leaf_regions,
    merge_components,
    compute_voronoi_windows,
)
from cartweave.llm.shingles import SET_KEY_COLUMNS, build_shingle_profiles
from cartweave.operators.relational.graphs import connected_components
from cartweave.operators.relational.joins import skew_join
from cartweave.operators.relational.ordering import top_k_per_group
from cartweave.sources.scratch import materialize, temporary_copies

# A region joins its inner members with its outer members, which include the boundary replicas.
# A pair that shares an ``earlier`` initial region is skipped, since that region handles it.
_MEMBER_COLUMNS = [
    "region",
    "node",
    "copies",
    "n_shingles",
    "shared",
    "earlier",
    "inner",
    "outer",
]
# A region that retains more than this fraction of its parent's load is too dense for pivots to help.
_DENSITY_THRESHOLD = 0.75
# Kept small because a distributed split may replicate each set once per pivot.
_NUM_PIVOTS = 4


@dataclass(frozen=True)
class RegionLimits:
    """Limits on set count and shingle bytes above which a region is split across tasks."""

    sets: int = 1024
    shingle_bytes: int = 8 * 1024 * 1024


def find_jaccard_components(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    regions: RegionLimits = RegionLimits(),
    blocks: BlockSizes = BlockSizes(),
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets meet the Jaccard ``similarity`` threshold.

    A set holds the distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a shorter text
    is a single shingle. Each output row has ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id in its connected component) and ``n_links`` (the number of other rows it links to).
    All links are found, but pairs are never emitted: each task returns one row per set. Exact
    duplicates are collapsed into one set before the join, as are texts that differ only in words
    unique to them, such as templated pages.

    Null and empty texts have no links, and long texts are not truncated. The threshold is
    inclusive. Each row is a separate document, so a repeated row counts as an ordinary duplicate.
    Rows with a null id are linked but never supply a ``component_id``. Other columns are ignored;
    empty input yields empty output.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError(
            "the similarity must be in (0, 1], and a shingle must have a word"
        )
    min_similarity = Fraction(similarity).limit_denominator()
    with temporary_copies(docs.sparkSession) as persist_result:
        profiles = build_shingle_profiles(docs, shingle_words, min_similarity, blocks)
        sets = materialize(_deduplicate_sets(profiles))
        members = _split_across_tasks(_first_regions(sets), min_similarity, regions)

        def join_region(region: pa.Table) -> pa.Table:
            return _join_region(region, min_similarity)

        links = members.groupBy("region").applyInArrow(
            join_region, "node long, group long, n long"
        )
        components = _assign_components(sets, materialize(links), min_similarity)
        candidate_docs = skew_join(
            profiles.where("may_link"), components, SET_KEY_COLUMNS, "left"
        )
        pruned_docs = profiles.where(~F.col("may_link"))
        return persist_result(
            candidate_docs.unionByName(pruned_docs, allowMissingColumns=True).select(
                "doc_id",
                "n_shingles",
                F.coalesce("component_id", "doc_id").alias("component_id"),
                F.zeroifnull("n_links").alias("n_links"),
            )
        )


def _deduplicate_sets(profiles: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct candidate set, with its row count in ``copies``."""
    return (
        profiles.where("may_link")
        .groupBy(SET_KEY_COLUMNS)
        .agg(
            F.min("row").alias("node"),
            F.min("doc_id").alias("first_id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("rarest", "n_shared", "shared")),
        )
    )


def _first_regions(sets: DataFrame) -> DataFrame:
    """Assign sets that share a prefix (``rarest``) shingle to a region keyed by their smallest node."""
    prefix_shingles = sets.select("node", F.explode("rarest").alias("shingle"))
    shingle_regions = (
        prefix_shingles.groupBy("shingle")
        .agg(F.min("node").alias("region"), F.count("*").alias("holders"))
        .where(F.col("holders") > 1)
    )
    node_regions = (
        skew_join(prefix_shingles, shingle_regions, "shingle")
        .groupBy("node")
        .agg(F.sort_array(F.collect_set("region")).alias("regions"))
    )
    return (
        materialize(sets.drop("rarest").join(node_regions, "node"))
        .select("*", F.posexplode("regions").alias("before", "region"))
        .withColumn("earlier", F.slice("regions", 1, F.col("before")))
        .withColumns({"inner": F.lit(True), "outer": F.lit(True)})
        .select(_MEMBER_COLUMNS)
    )


def _split_across_tasks(
    members: DataFrame, least: Fraction, sizes: RegionLimits
) -> DataFrame:
    """Split regions by pivots, or into tiles if dense, until each ``load`` roughly fits one task."""
    load = F.greatest(F.lit(1 / sizes.sets), F.length("shared") / sizes.shingle_bytes)
    # Cap each set's load at half a task: any two texts must fit in one task, however long they are.
    load = F.least(load, F.lit(0.5))
    is_dense = F.col("load") > _DENSITY_THRESHOLD * F.col("parent_load")
    members = members.withColumn("parent_load", F.lit(float("inf")))
    finished_dfs = []
    while True:
        region_loads = members.groupBy("region").agg(
            F.sum(load).alias("load"),
            F.sum(F.when(F.col("inner"), load).otherwise(0)).alias("inner_load"),
            F.max("parent_load").alias("parent_load"),
        )
        oversized = materialize(region_loads.where(F.col("load") > 1))
        with_load = skew_join(members.drop("parent_load"), oversized, "region", "left")
        finished_dfs += [
            with_load.where(F.isnull("load")).select(_MEMBER_COLUMNS),
            _tiles(with_load.where(is_dense)),
        ]
        if oversized.where(~is_dense).isEmpty():
            return reduce(DataFrame.unionByName, finished_dfs)
        members = materialize(_around_pivots(with_load.where(~is_dense), least))


def _around_pivots(members: DataFrame, least: Fraction) -> DataFrame:
    """Apply one Voronoi split per region, cogrouping bounded buckets of members with its pivots."""
    num_buckets = F.ceil("load")
    sampling_order = [F.desc("inner"), F.xxhash64("region", "node"), "node"]
    pivots = materialize(
        top_k_per_group(members, "region", sampling_order, _NUM_PIVOTS)
    ).select(
        "region", "rank", "n_shingles", "shared", _explode_buckets(num_buckets, "share")
    )
    bucketed = members.select(
        *_MEMBER_COLUMNS,
        F.col("load").alias("parent_load"),
        _hash_bucket(num_buckets).alias("share"),
    )

    def assign_to_pivots(bucket: pa.Table, region_pivots: pa.Table) -> pa.Table:
        tables = [
            side.select(["n_shingles", "shared"])
            for side in (bucket, region_pivots.sort_by("rank"))
        ]
        side_indices = np.split(
            np.arange(len(bucket) + len(region_pivots)), [len(bucket)]
        )
        sets = _decode_sets(pa.concat_tables(tables, promote_options="default"))
        nearest_pivot, windows = compute_voronoi_windows(
            sets.distances(*side_indices), least
        )
        member_idx, pivot_idx = np.nonzero(windows)
        assigned = bucket.take(member_idx).append_column("pivot", [pivot_idx])
        return assigned.append_column(
            "is_home", [nearest_pivot[member_idx] == pivot_idx]
        )

    schema = bucketed.schema.toNullable().add("pivot", "long").add("is_home", "boolean")
    return (
        bucketed.groupBy("region", "share")
        .cogroup(pivots.groupBy("region", "share"))
        .applyInArrow(assign_to_pivots, schema)
        .withColumn("region", F.xxhash64("region", "pivot"))
        .withColumn("inner", F.col("inner") & F.col("is_home"))
        .select(*_MEMBER_COLUMNS, "parent_load")
    )


def _tiles(members: DataFrame) -> DataFrame:
    """Partition dense regions into a grid in which each inner-outer pair falls in exactly one tile."""
    grid_rows = F.greatest(F.ceil("inner_load"), F.lit(1))
    grid_cols = F.ceil("load")
    inner = members.where("inner").select(
        "*", _hash_bucket(grid_rows).alias("y"), _explode_buckets(grid_cols, "x")
    )
    outer = members.select(
        "*", _explode_buckets(grid_rows, "y"), _hash_bucket(grid_cols).alias("x")
    )
    tiled = inner.withColumn("outer", F.lit(False)).union(
        outer.withColumn("inner", F.lit(False))
    )
    return tiled.withColumn("region", F.xxhash64("region", "y", "x")).select(
        _MEMBER_COLUMNS
    )


def _hash_bucket(count: Column) -> Column:
    return F.pmod(F.xxhash64("node"), count)


def _explode_buckets(count: Column, name: str) -> Column:
    return F.explode(F.sequence(F.lit(0), count - 1)).alias(name)


def _decode_sets(members: pa.Table) -> SetCollection:
    data, offsets = get_bytes_and_offsets(members["shared"])
    return SetCollection(
        data.view(np.uint64), offsets // 8, members["n_shingles"].to_numpy()
    )


def _join_region(members: pa.Table, least: Fraction) -> pa.Table:
    """Return each linked set with its local component (``group``) and linked row count (``n``)."""
    node_ids = members["node"].to_numpy()
    copy_counts = members["copies"].to_numpy()
    side_indices = (
        np.flatnonzero(members[side].to_numpy()) for side in ("inner", "outer")
    )
    sets = _decode_sets(members)
    earlier = members["earlier"]
    earlier_regions = SetCollection(
        pc.list_flatten(earlier).to_numpy(),
        lengths_to_offsets(pc.list_value_length(earlier).to_numpy()),
    )
    roots = np.arange(len(node_ids))
    link_counts = np.zeros(len(node_ids), np.int64)
    for inner, outer in iter_leaf_regions(sets, *side_indices, least):
        is_link = (node_ids[inner, None] < node_ids[outer]) & (
            earlier_regions.overlaps(inner, outer) == 0
        )
        if is_link.any():
            is_link &= sets.are_similar(inner, outer, least)
            link_counts[inner] += is_link @ copy_counts[outer]
            link_counts[outer] += copy_counts[inner] @ is_link
            left, right = np.nonzero(is_link)
            roots = merge_components(roots, inner[left], outer[right])
    return pa.table(
        {"node": node_ids, "group": node_ids[roots], "n": link_counts}
    ).filter(link_counts > 0)


def _assign_components(sets: DataFrame, links: DataFrame, least: Fraction) -> DataFrame:
    """Return ``component_id`` and ``n_links`` for each set whose rows have at least one link."""
    union_size = 2 * F.col("n_shingles") - F.col("n_shared")
    copies_are_similar = (
        least.denominator * F.col("n_shared") >= least.numerator * union_size
    )
    n_links = F.when(copies_are_similar, F.col("copies") - 1).otherwise(
        0
    ) + F.zeroifnull("n")
    groups = links.select(
        F.lit(0).cast("long").alias("scope"), "group", "node"
    ).distinct()
    degrees = links.groupBy("node").agg(F.sum("n").alias("n"))
    node_components = connected_components(groups).join(degrees, "node")
    linked_sets = materialize(
        sets.join(node_components, "node", "left")
        .withColumns({"component": F.coalesce("component", "node"), "n_links": n_links})
        .where(F.col("n_links") > 0)
        .select(*SET_KEY_COLUMNS, "first_id", "component", "n_links")
    )
    component_ids = linked_sets.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    return skew_join(linked_sets, component_ids, "component").select(
        *SET_KEY_COLUMNS, "component_id", "n_links"
    )
