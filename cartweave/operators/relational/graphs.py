"""Graph operators over group memberships: two nodes are adjacent if they share a group.

The operators take distinct, non-null rows of ``scope``, ``group`` and ``node``, and scan them
several times. Each scope is an independent graph; scopes and nodes are bigints. Edges within a
group are implicit, so the cost of a large group is linear in its size rather than quadratic.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartweave.operators.relational.joins import skew_join, tiled_join
from cartweave.operators.relational.sets import deduplicate_sets
from cartweave.sources.scratch import materialize

NODE_KEY = ["scope", "node"]
GROUP_KEY = ["scope", "group"]
# Number of Arrow batches a task merges at a time: one million edges at the default batch size.
_BATCHES_PER_CHUNK = 100


def connected_components(memberships: DataFrame) -> DataFrame:
    """Label each node with its ``component`` (the lowest node id in it) and ``component_size``.

    Each iteration contracts connected subgraphs into a representative node and drops the resulting
    self-loops. Representatives are chosen by a reseeded hash, which keeps the number of iterations
    logarithmic even for long paths (Bögeholz et al., "In-database connected component analysis").
    """
    group_min_nodes = memberships.groupBy(GROUP_KEY).agg(F.min("node").alias("other"))
    edges = _normalize_edges(skew_join(memberships, group_min_nodes, GROUP_KEY))
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        mapping = materialize(
            _find_component_representatives(edges, seed=len(mappings))
        )
        mappings.append(mapping)
        edges = _normalize_edges(
            _relabel_nodes(_relabel_nodes(edges, mapping, "node"), mapping, "other")
        )

    # Later mappings are smaller, so composing them in reverse order processes each node only once.
    while len(mappings) > 1:
        last_mapping = mappings.pop()
        mappings[-1] = materialize(_relabel_nodes(mappings[-1], last_mapping, "leader"))
    labelled = memberships.select(*NODE_KEY, F.col("node").alias("leader")).distinct()
    if mappings:
        labelled = _relabel_nodes(labelled, mappings[0], "leader")
    components = labelled.groupBy("scope", "leader").agg(
        F.min("node").alias("component"), F.count("*").alias("component_size")
    )
    return skew_join(labelled, components, ["scope", "leader"]).drop("leader")


def count_neighbours(memberships: DataFrame) -> DataFrame:
    """Return each node with its exact number of distinct ``neighbours``.

    A node's largest group (``home``) is counted by its size. Only members of its other groups are
    enumerated, and they count if they are not in the largest group. Groups with identical members
    add no neighbours, so they are deduplicated first.
    """
    memberships = deduplicate_sets(memberships, ["scope"], "group", "node")
    group_sizes = memberships.groupBy(GROUP_KEY).agg(F.count("*").alias("size"))
    largest_groups = (
        skew_join(memberships, group_sizes, GROUP_KEY)
        .groupBy(NODE_KEY)
        .agg(F.max(F.struct("size", F.col("group").alias("home"))).alias("largest"))
        .select(*NODE_KEY, "largest.*")
    )
    enriched = materialize(skew_join(memberships, largest_groups, NODE_KEY))
    is_largest_group = F.col("group") == F.col("home")
    other_members = memberships.withColumnRenamed("node", "other")
    extra_counts = (
        tiled_join(
            enriched.where(~is_largest_group),
            other_members,
            GROUP_KEY,
            spread_by="node",
        )
        .join(
            other_members.withColumnRenamed("group", "home"),
            ["scope", "home", "other"],
            "left_anti",
        )
        .groupBy(NODE_KEY)
        .agg(F.count_distinct("other").alias("beyond"))
    )
    degree = (F.col("size") - 1 + F.zeroifnull("beyond")).alias("neighbours")
    return (
        enriched.where(is_largest_group)
        .join(extra_counts, NODE_KEY, "left")
        .select(*NODE_KEY, degree)
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("node", "other").alias("node"), F.greatest(
        "node", "other"
    ).alias("other")
    non_loop_edges = edges.where(F.col("node") != F.col("other"))
    return materialize(non_loop_edges.select("scope", *endpoints).distinct())


def _relabel_nodes(rows: DataFrame, mapping: DataFrame, column: str) -> DataFrame:
    """Replace each node in ``column`` with its representative, leaving unmapped nodes unchanged."""
    lookup = mapping.select(
        "scope", F.col("node").alias(column), F.col("leader").alias("_next")
    )
    joined = skew_join(rows, lookup, ["scope", column], "left")
    return joined.withColumn(column, F.coalesce("_next", column)).drop("_next")


def _find_component_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to a ``leader``: the connected node with the lowest hash found by any task."""

    # Nested so that they are serialized with the task and executors need not import the package.
    def find_roots(left: np.ndarray, right: np.ndarray, node_count: int) -> np.ndarray:
        roots = np.arange(node_count)
        while (roots[left] != roots[right]).any():
            endpoint_roots = roots[left], roots[right]
            np.minimum.at(
                roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (roots != roots[roots]).any():
                roots = roots[roots]
        return roots

    def find_local_components(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        columns = ["ticket", "scope", "node"]
        while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
            chunk_edges = pd.concat(chunk)
            targets = chunk_edges[["other_ticket", "scope", "other"]].set_axis(
                columns, axis=1
            )
            by_hash = pd.concat([chunk_edges[columns], targets]).groupby(columns)
            nodes = by_hash.size().index.to_frame(index=False)
            roots = find_roots(*np.split(by_hash.ngroup().to_numpy(), 2), len(nodes))
            representatives = nodes.iloc[roots].reset_index(drop=True)
            yield nodes.assign(
                ticket=representatives["ticket"], leader=representatives["node"]
            )

    hash_columns = {
        "ticket": F.xxhash64(F.lit(seed), "node"),
        "other_ticket": F.xxhash64(F.lit(seed), "other"),
    }
    return (
        edges.withColumns(hash_columns)
        .mapInPandas(
            find_local_components, "ticket long, scope long, node long, leader long"
        )
        .groupBy(NODE_KEY)
        .agg(F.min_by("leader", "ticket").alias("leader"))
    )
