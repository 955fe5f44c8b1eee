"""Approximate nearest neighbour search using learned partitions.

A router trained on a bounded sample assigns each vector to one partition and routes each query to
its most probable partitions, where candidates are reranked by exact distance. Queries and vectors
are split into bounded-size tiles and cogrouped in a shuffle, so neither side is broadcast and skew
from duplicate vectors is spread across tasks.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartweave.llm.kernels.arrays import to_list_array, lengths_to_offsets
from cartweave.llm.kernels.routing import Router, fit_router
from cartweave.llm.sampling import hash_sample
from cartweave.operators.relational.ordering import top_k_per_group
from cartweave.sources.scratch import materialize

SAMPLE_ROWS = 12_800

_SAMPLE_ROWS_PER_PARTITION = 100
_QUERY_BATCH_SIZE = 128
_NEIGHBORS_SCHEMA = "query_id long, vec_id long, distance double, probe int"

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionIndex:
    """Index of materialized ``vectors`` (``vec_id``, ``vector``, ``partition``).

    ``sizes`` holds the row count of each partition.
    """

    vectors: DataFrame
    router: Router
    sizes: np.ndarray
    tile_rows: int

    @classmethod
    def build(
        cls,
        embeddings: DataFrame,
        sample_rows: int = SAMPLE_ROWS,
        tile_rows: int = 8192,
    ) -> PartitionIndex:
        """Index the output of :func:`get_valid_embeddings`, fitting a router on ``sample_rows`` rows.

        Creates one partition per 100 sampled rows. All vectors must have the same dimension.
        """
        vectors = get_valid_embeddings(embeddings).withColumnRenamed(
            "embedding", "vector"
        )
        dimension, *other_dimensions = _get_distinct_dimensions(
            vectors["vector"], vectors
        )
        if other_dimensions:
            raise ValueError(
                f"an index holds vectors of one length, not {[dimension, *other_dimensions]}"
            )
        sample = _to_matrix(
            hash_sample(vectors, "vec_id", sample_rows).toArrow()["vector"], dimension
        )
        router = fit_router(sample, max(len(sample) // _SAMPLE_ROWS_PER_PARTITION, 1))
        partition_id = _route_vectors(
            router, lambda logits: pa.array(logits.argmax(axis=1), pa.int32()), "int"
        )
        indexed_vectors = materialize(vectors.withColumn("partition", partition_id))
        return cls(
            indexed_vectors,
            router,
            _count_rows_per_partition(indexed_vectors, len(router.bias)),
            tile_rows,
        )

    def search(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Find the ``k`` nearest neighbours of each query (``vec_id``, ``vector``).

        Probes the ``num_probes`` most probable partitions, or more if they hold too few rows. A
        query never matches its own id. Returns ``query_id``, the 1-based ``rank``, ``vec_id``, the
        exact Euclidean ``distance``, and the 1-based ``probe`` that found the neighbour. Ties are
        broken by the smaller id.
        """
        sizes = self.sizes

        def select_partitions(logits: np.ndarray) -> pa.Array:
            order = np.argsort(-logits, axis=1, stable=True).astype(np.int32)
            preceding_rows = np.cumsum(sizes[order], axis=1) - sizes[order]
            is_probed = (np.arange(len(sizes)) < num_probes) | (preceding_rows <= k)
            return to_list_array(
                order[is_probed], lengths_to_offsets(is_probed.sum(axis=1))
            )

        def rerank_tile(tile_queries: pa.Table, candidates: pa.Table) -> pa.Table:
            return _rerank(tile_queries, candidates, k)

        route = _route_vectors(self.router, select_partitions, "array<int>").alias(
            "route"
        )
        routed_queries = materialize(queries.select("vec_id", "vector", route)).select(
            "vec_id",
            "vector",
            F.posexplode("route").alias("earlier_probes", "partition"),
        )
        num_query_tiles = self._tiles(
            _count_rows_per_partition(routed_queries, len(sizes))
        )
        num_vector_tiles = self._tiles(sizes)
        left = routed_queries.select(
            "*", _hash_tile(num_query_tiles, "y"), _explode_tiles(num_vector_tiles, "x")
        )
        right = self.vectors.select(
            "*", _explode_tiles(num_query_tiles, "y"), _hash_tile(num_vector_tiles, "x")
        )
        tile_keys = ["partition", "y", "x"]
        tile_neighbors = (
            left.groupBy(tile_keys)
            .cogroup(right.groupBy(tile_keys))
            .applyInArrow(rerank_tile, _NEIGHBORS_SCHEMA)
        )
        nearest = top_k_per_group(tile_neighbors, "query_id", ["distance", "vec_id"], k)
        return nearest.select("query_id", "rank", "vec_id", "distance", "probe")

    def probes_for(self, recall: float, k: int, num_sample_queries: int = 200) -> int:
        """Estimate the minimum probe count to reach ``recall``, using exact search on a sample."""
        num_partitions = len(self.sizes)
        sample_queries = hash_sample(self.vectors, "vec_id", num_sample_queries, seed=1)
        exact_neighbors = self.search(sample_queries, k, num_partitions)
        required_probes = exact_neighbors.select("probe").toArrow()["probe"].to_numpy()
        num_probes = (
            int(np.quantile(required_probes, recall, method="higher"))
            if len(required_probes)
            else num_partitions
        )
        _log.info(
            "%d of %d partitions give a recall of %s",
            num_probes,
            num_partitions,
            recall,
        )
        return num_probes

    def _tiles(self, row_counts: np.ndarray) -> Column:
        return F.lit(-(-row_counts // self.tile_rows))[F.col("partition")]


def get_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    """Return one valid ``embedding`` per ``vec_id``, keeping the smallest for duplicate ids.

    Drops rows with a null id and vectors that are null, all zeros, or contain a null or non-finite
    component. Other columns are ignored.
    """
    vector = F.col("embedding")
    typed_rows = embeddings.select(
        F.col("vec_id").cast("long"), vector.cast("array<double>")
    )
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    valid_rows = typed_rows.where(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return valid_rows.groupBy("vec_id").agg(F.min(vector).alias("embedding"))


def find_nearest_neighbors(
    embeddings: DataFrame,
    is_query: Column,
    k: int = 10,
    recall: float = 0.97,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of rows whose ``vec_id`` matches ``is_query``.

    The probe count is tuned to reach ``recall`` on this data. Increase ``sample_rows`` as the
    corpus grows: with more partitions, each query scans a smaller fraction of the data. Distance is
    undefined between vectors of different dimensions, so each dimension is searched separately.

    See :meth:`PartitionIndex.search` for the output schema and :func:`get_valid_embeddings` for how
    invalid and duplicate rows are handled. A query with fewer than ``k`` candidates returns all of
    them. Empty input produces empty output.
    """
    valid_embeddings = materialize(get_valid_embeddings(embeddings))

    def search_dimension(dimension: int) -> DataFrame:
        index = PartitionIndex.build(
            valid_embeddings.where(F.size("embedding") == dimension), sample_rows
        )
        return index.search(
            index.vectors.where(is_query), k, index.probes_for(recall, k)
        )

    query_dimensions = _get_distinct_dimensions(
        F.col("embedding"), valid_embeddings.where(is_query)
    )
    return reduce(DataFrame.union, map(search_dimension, query_dimensions))


def _get_distinct_dimensions(vector: Column, df: DataFrame) -> list[int]:
    """Return the sorted distinct vector dimensions, or an arbitrary ``[1]`` for empty input."""
    return sorted(row[0] for row in df.select(F.size(vector)).distinct().collect()) or [
        1
    ]


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int = -1) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), dimension)


def _route_vectors(
    router: Router,
    select_partitions: Callable[[np.ndarray], pa.Array],
    return_type: str,
) -> Column:
    def route(vectors: pa.Array) -> pa.Array:
        return select_partitions(
            router.logits(_to_matrix(vectors, len(router.weights)))
        )

    return F.arrow_udf(route, return_type)("vector")


def _count_rows_per_partition(df: DataFrame, num_partitions: int) -> np.ndarray:
    counts = dict(df.groupBy("partition").count().collect())
    return np.array([counts.get(partition, 0) for partition in range(num_partitions)])


def _hash_tile(num_tiles: Column, name: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_tiles).alias(name)


def _explode_tiles(num_tiles: Column, name: str) -> Column:
    return F.explode(F.when(num_tiles > 0, F.sequence(F.lit(0), num_tiles - 1))).alias(
        name
    )


def _rerank(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the ``k`` nearest candidates for each query by exact Euclidean distance.

    A matrix product shortlists candidates, with a tolerance for floating-point error. The shortlist
    is then ranked by distances computed directly from the vector differences.
    """
    query_indices, neighbor_indices, distances = (
        [np.zeros(0, dtype)] for dtype in (int, int, float)
    )
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    if len(queries) and len(candidates):
        query_vectors = _to_matrix(queries["vector"])
        candidate_vectors = _to_matrix(candidates["vector"])
        half_sq_norms = (candidate_vectors**2).sum(axis=1) / 2
        kth = min(k, len(candidate_ids) - 1)
        for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
            batch_scores = (
                half_sq_norms
                - query_vectors[start : start + _QUERY_BATCH_SIZE] @ candidate_vectors.T
            )
            for i, scores in enumerate(batch_scores, start):
                tolerance = 1e-9 * (
                    half_sq_norms.max() + query_vectors[i] @ query_vectors[i]
                )
                is_pruned = scores > np.partition(scores, kth)[kth] + tolerance
                shortlist = np.flatnonzero(~is_pruned & (candidate_ids != query_ids[i]))
                exact_distances = np.sqrt(
                    ((candidate_vectors[shortlist] - query_vectors[i]) ** 2).sum(axis=1)
                )
                top_k = np.lexsort((candidate_ids[shortlist], exact_distances))[:k]
                query_indices.append(np.full(len(top_k), i))
                neighbor_indices.append(shortlist[top_k])
                distances.append(exact_distances[top_k])
    query_indices = np.concatenate(query_indices)
    neighbor_indices = np.concatenate(neighbor_indices)
    return pa.table(
        {
            "query_id": query_ids[query_indices],
            "vec_id": candidate_ids[neighbor_indices],
            "distance": np.concatenate(distances),
            "probe": queries["earlier_probes"].to_numpy()[query_indices] + 1,
        }
    )
