"""PageRank over a graph defined by group memberships, as in :mod:`.graphs`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.operators.relational.graphs import GROUP_KEY, NODE_KEY
from cartweave.operators.relational.joins import PAIRWISE_LIMIT, skew_join
from cartweave.sources.scratch import materialize

_ITERATIONS_PER_CHECKPOINT = 5
_SHARD_KEY = ["scope", "source", "shard"]


def pagerank(
    memberships: DataFrame,
    iterations: int,
    damping: float,
    links_per_shard: int = 100_000,
) -> DataFrame:
    """Compute the ``pagerank`` of each non-isolated node, weighting links by shared group count.

    Links are partitioned once and cached, so each iteration shuffles only ranks. A node with more
    than ``links_per_shard`` links has them split across shards, and its rank is replicated to each.
    """
    size = F.count("*")
    weight = F.sum(F.col("size") - 1)
    groups = memberships.groupBy(GROUP_KEY).agg(
        size.alias("size"), F.ceil(size / links_per_shard).alias("group_shards")
    )
    linked = skew_join(memberships, groups.where(F.col("size") > 1), GROUP_KEY)
    nodes = materialize(
        linked.groupBy(NODE_KEY).agg(
            weight.alias("weight"),
            F.ceil(weight / links_per_shard).alias("node_shards"),
            F.count("*").alias("groups"),
            F.max("size").alias("largest_group"),
        )
    )
    enriched_memberships = skew_join(linked, nodes, NODE_KEY)
    if nodes.where(F.col("largest_group") > PAIRWISE_LIMIT).isEmpty():
        hops = _build_direct_links(enriched_memberships)
    else:
        hops = _build_pooled_links(enriched_memberships, nodes)

    # Ranks are scaled by the node count N, so the iterations do not depend on N.
    initial_ranks = nodes.select(*NODE_KEY, "node_shards", F.lit(1.0))
    ranks = initial_ranks.toDF("scope", "source", "shards", "value")
    try:
        for iteration in range(1, iterations + 1):
            for links in hops:
                ranks = _carry(ranks, links)
            ranks = ranks.withColumn("value", 1 - damping + damping * F.col("value"))
            if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
                ranks = materialize(ranks)
    finally:
        for links in hops:
            links.unpersist()
    return skew_join(ranks, nodes.groupBy("scope").count(), "scope").select(
        "scope",
        F.col("source").alias("node"),
        (F.col("value") / F.col("count")).alias("pagerank"),
    )


def _build_direct_links(memberships: DataFrame) -> list[DataFrame]:
    """Build a single hop of node-to-neighbour links. Used when all groups are small."""
    neighbours = memberships.select(*GROUP_KEY, "node", "node_shards").toDF(
        *GROUP_KEY, "other", "other_shards"
    )
    pairs = (
        memberships.join(neighbours, GROUP_KEY)
        .where(F.col("node") != F.col("other"))
        .groupBy(*NODE_KEY, "weight", "node_shards", "other", "other_shards")
        .count()
    )
    return [
        _partition_and_cache_links(
            pairs, "node", "other", F.col("count") / F.col("weight")
        )
    ]


def _build_pooled_links(memberships: DataFrame, nodes: DataFrame) -> list[DataFrame]:
    """Build two hops of links: from nodes to one virtual node (pool) per group, and back.

    This also returns each node's own contributions to it, so a private pool per node with negative
    ``gain`` cancels them out.
    """

    def pool_key(id_column: str, is_private: bool) -> Column:
        return F.struct(
            F.col(id_column).alias("id"), F.lit(is_private).alias("is_private")
        )

    group_links = memberships.withColumns(
        {"group": pool_key("group", False), "gain": F.lit(1)}
    )
    private_links = nodes.withColumns(
        {
            "group": pool_key("node", True),
            "gain": -F.col("groups"),
            "group_shards": F.lit(1),
        }
    )
    pool_links = group_links.drop("size").unionByName(private_links)
    return [
        _partition_and_cache_links(pool_links, "node", "group", 1 / F.col("weight")),
        _partition_and_cache_links(pool_links, "group", "node", F.col("gain")),
    ]


def _partition_and_cache_links(
    links: DataFrame, source_col: str, target_col: str, factor: Column
) -> DataFrame:
    """Partition links by source shard and cache them. Lost partitions are rebuilt from lineage."""
    sharded = links.select(
        "scope",
        F.col(source_col).alias("source"),
        F.pmod(F.xxhash64(target_col), F.col(f"{source_col}_shards")).alias("shard"),
        F.col(target_col).alias("target"),
        F.col(f"{target_col}_shards").alias("target_shards"),
        factor.alias("factor"),
    )
    return sharded.repartition(*_SHARD_KEY).sortWithinPartitions(_SHARD_KEY).persist()


def _carry(ranks: DataFrame, links: DataFrame) -> DataFrame:
    replicated = ranks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    return (
        links.join(replicated.hint("merge"), _SHARD_KEY)
        .groupBy("scope", "target", "target_shards")
        .agg(F.sum(F.col("value") * F.col("factor")))
        .toDF(*ranks.columns)
    )
