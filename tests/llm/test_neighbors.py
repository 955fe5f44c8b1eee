"""Tests for the partition index, checked against brute-force nearest neighbor search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from cartweave.llm.neighbors import PartitionIndex, find_nearest_neighbors
from tests.llm.corpus import documents
from tests.support.results import rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_neighbors(vectors, query_ids):
    for query_id in query_ids:
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        nearest_ids = [
            vec_id
            for vec_id in np.argsort(distances, stable=True)
            if vec_id != query_id
        ][:10]
        yield from (
            (query_id, rank, vec_id, distances[vec_id])
            for rank, vec_id in enumerate(nearest_ids, 1)
        )


def test_index_trained_on_sample_has_high_recall_with_few_probes(spark):
    rng = np.random.default_rng(0)
    centers = 2 * rng.normal(size=(40, 16))
    vectors = centers[np.arange(6000) % 40] + rng.normal(size=(6000, 16))
    embeddings = documents(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    index = PartitionIndex.build(embeddings, sample_rows=2000)
    num_probes = index.probes_for(0.95, k=10)
    assert index.sizes.sum() == 6000 and index.sizes.max() < 600 and num_probes <= 4
    neighbors_df = index.search(index.vectors.where("vec_id % 21 = 0"), 10, num_probes)
    exact_pairs = {
        (query_id, n)
        for query_id, _, n, _ in brute_force_neighbors(vectors, range(0, 6000, 21))
    }
    assert len(
        exact_pairs & set(rows(neighbors_df, "query_id", "vec_id"))
    ) >= 0.9 * len(exact_pairs)


def test_tiled_search_preserves_exact_ranking_with_duplicate_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(600, 4)) + 1e6
    vectors[::3] = vectors[0]
    embeddings = documents(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
    index = PartitionIndex.build(embeddings, tile_rows=40)
    neighbors_df = index.search(
        index.vectors.where("vec_id % 10 = 0"), 10, len(index.sizes)
    )
    assert rows(neighbors_df.drop("probe")) == list(
        brute_force_neighbors(vectors, range(0, 600, 10))
    )


def test_ignores_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0],
    ]
    values = [(0, [1.0, 0.0]), (1, [4.0, 4.0]), (1, [4.0, 4.0]), (2, [1.0, 5.0])]
    embeddings = documents(
        spark,
        [*values, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 3)],
        EMBEDDINGS_SCHEMA,
    )
    neighbors_df = find_nearest_neighbors(embeddings, F.col("vec_id") % 3 == 0)
    assert rows(neighbors_df.drop("probe")) == [(0, 1, 1, 5.0), (0, 2, 2, 5.0)]


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    values = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (2, [1.0, 2.0]),
        (100, [1.0]),
        (101, [3.0]),
    ]
    embeddings = documents(spark, values, EMBEDDINGS_SCHEMA)
    neighbors_df = find_nearest_neighbors(embeddings, F.col("vec_id") % 100 == 0)
    assert rows(neighbors_df.drop("probe")) == [
        (0, 1, 2, 2.0),
        (0, 2, 1, 5.0),
        (100, 1, 101, 2.0),
    ]
    with pytest.raises(ValueError, match=r"not \[1, 2\]"):
        PartitionIndex.build(embeddings)


def test_probed_fraction_shrinks_as_corpus_and_sample_grow(spark, caplog):
    caplog.set_level("INFO", "cartweave")
    for size in (800, 6400):
        rng = np.random.default_rng(0)
        centers = 3 * rng.normal(size=(size // 50, 24))
        vectors = centers[np.arange(size) % len(centers)] + rng.normal(size=(size, 24))
        embeddings = documents(spark, enumerate(vectors.tolist()), EMBEDDINGS_SCHEMA)
        neighbors_df = find_nearest_neighbors(
            embeddings, F.col("vec_id") % 21 == 0, sample_rows=size // 2
        )
        exact_pairs = {
            (query_id, n)
            for query_id, _, n, _ in brute_force_neighbors(vectors, range(0, size, 21))
        }
        assert len(
            exact_pairs & set(rows(neighbors_df, "query_id", "vec_id"))
        ) >= 0.9 * len(exact_pairs)
    small_corpus_fraction, large_corpus_fraction = (
        record.args[0] / record.args[1] for record in caplog.records
    )
    assert large_corpus_fraction <= small_corpus_fraction / 2


@pytest.mark.parametrize("values", [[], [(0, [1.0])]])
def test_returns_no_rows_without_candidates(spark, values):
    assert (
        rows(
            find_nearest_neighbors(
                documents(spark, values, EMBEDDINGS_SCHEMA), F.lit(True)
            )
        )
        == []
    )
