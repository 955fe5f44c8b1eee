"""Learned partitioning of a vector space from a sample (Dong et al., 2020).

The sample's k-NN graph is split into balanced partitions with a small edge cut, and a softmax
classifier generalizes the partitioning to the whole space.
"""

from typing import NamedTuple

import numpy as np

from cartweave.llm.kernels.arrays import concat_ranges, find_run_starts

_GRAPH_NEIGHBORS = 10
_CHUNK_ROWS = 256
_WALK_STEPS = 40
_SWAP_ROUNDS = 20
_TRAINING_STEPS = 600
_BATCH_ROWS = 512
_LEARNING_RATE = 0.5


class Router(NamedTuple):
    """A softmax classifier that maps vectors to partitions."""

    weights: np.ndarray
    bias: np.ndarray

    def logits(self, vectors: np.ndarray) -> np.ndarray:
        """Score each partition. A higher logit means it likely holds more of a vector's neighbors."""
        return vectors @ self.weights + self.bias


def fit_router(sample: np.ndarray, num_partitions: int) -> Router:
    """Train a router to predict the partitions that contain a vector and its neighbors."""
    if num_partitions == 1:
        return Router(np.zeros((sample.shape[1], 1)), np.zeros(1))
    centroid = sample.mean(axis=0)
    scale = np.linalg.norm(sample - centroid, axis=1).mean() or 1
    points = ((sample - centroid) / scale).astype(np.float32)
    graph = build_knn_graph(points)
    partition_ids = balanced_partition(points, graph, num_partitions)
    votes = (
        _count_edges_by_partition(*_to_edge_list(graph), partition_ids, num_partitions)
        + np.eye(num_partitions)[partition_ids]
    )
    coefficients = _fit_softmax_regression(
        points, votes / votes.sum(axis=1, keepdims=True)
    )
    return Router(
        coefficients[:-1] / scale,
        coefficients[-1] - centroid @ coefficients[:-1] / scale,
    )


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the indices of each point's nearest neighbors, excluding itself, one row per point."""
    k = min(_GRAPH_NEIGHBORS, len(points) - 1)
    half_norms = (points**2).sum(axis=1) / 2
    chunks = []
    for start in range(0, len(points), _CHUNK_ROWS):
        distance_scores = half_norms - points[start : start + _CHUNK_ROWS] @ points.T
        np.fill_diagonal(distance_scores[:, start:], np.inf)
        chunks.append(np.argpartition(distance_scores, k - 1)[:, :k].copy())
    return np.concatenate(chunks)


def balanced_partition(
    points: np.ndarray, graph: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Assign points to equal-sized partitions by spectral bisection, then refine with swaps."""
    src, dst = _to_edge_list(graph)
    src, dst = np.append(src, dst), np.append(dst, src)
    partition_ids = _spectral_bisect(points, src, dst, num_partitions)
    rng = np.random.default_rng(0)
    for _ in range(_SWAP_ROUNDS):
        _swap_between_partitions(
            _count_edges_by_partition(src, dst, partition_ids, num_partitions),
            partition_ids,
            rng,
        )
    return partition_ids


def _to_edge_list(graph: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(graph)), graph.shape[1]), graph.ravel()


def _count_edges_by_partition(
    src: np.ndarray, dst: np.ndarray, partition_ids: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Count the edges from each point into each partition."""
    counts = np.bincount(
        src * num_partitions + partition_ids[dst],
        minlength=len(partition_ids) * num_partitions,
    )
    return counts.reshape(-1, num_partitions)


def _spectral_bisect(
    points: np.ndarray, src: np.ndarray, dst: np.ndarray, num_partitions: int
) -> np.ndarray:
    """Recursively bisect the graph along an approximate sparsest cut.

    The cut is found by smoothing the first principal component with a lazy random walk.
    """
    partition_ids = np.zeros(len(points), np.int64)
    if num_partitions == 1:
        return partition_ids
    centered = points - points.mean(axis=0)
    projection = centered @ np.linalg.eigh(centered.T @ centered)[1][:, -1].astype(
        np.float64
    )
    degree = np.bincount(src, minlength=len(points)) + 1
    for _ in range(_WALK_STEPS):
        projection += (
            projection + np.bincount(src, projection[dst], len(points))
        ) / degree
        projection -= np.average(projection, weights=degree)
    middle = num_partitions // 2
    halves = np.split(
        np.argsort(projection, stable=True), [len(points) * middle // num_partitions]
    )
    for half, first_id, count in zip(
        halves, (0, middle), (middle, num_partitions - middle)
    ):
        local_ids = np.full(len(points), -1)
        local_ids[half] = np.arange(len(half))
        is_internal = (local_ids[src] >= 0) & (local_ids[dst] >= 0)
        partition_ids[half] = first_id + _spectral_bisect(
            points[half],
            local_ids[src[is_internal]],
            local_ids[dst[is_internal]],
            count,
        )
    return partition_ids


def _swap_between_partitions(
    edge_counts: np.ndarray, partition_ids: np.ndarray, rng: np.random.Generator
) -> None:
    """Move points to their most connected partition, in pairs so that sizes stay balanced."""
    num_partitions = edge_counts.shape[1]
    targets = edge_counts.argmax(axis=1)
    gain = (
        edge_counts.max(axis=1)
        - edge_counts[np.arange(len(partition_ids)), partition_ids]
    )
    # Move only a random subset: if all points moved at once, neighbors would often just swap.
    candidates = np.flatnonzero((gain > 0) & (rng.random(len(partition_ids)) < 0.7))
    move_keys = partition_ids[candidates] * num_partitions + targets[candidates]
    by_gain = np.lexsort((-gain[candidates], move_keys))
    candidates = candidates[by_gain]
    move_keys = move_keys[by_gain]
    rank = concat_ranges(0, np.diff(find_run_starts(move_keys), append=len(move_keys)))
    reverse_counts = (
        np.bincount(move_keys, minlength=num_partitions**2)
        .reshape(num_partitions, num_partitions)
        .T
    )
    moved = candidates[rank < reverse_counts.ravel()[move_keys]]
    partition_ids[moved] = targets[moved]


def _fit_softmax_regression(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Minimize cross-entropy with AdaGrad and return the weights, with the bias as the last row."""
    inputs = np.column_stack([points, np.ones(len(points))])
    weights = np.zeros((inputs.shape[1], targets.shape[1]))
    squared_grad_sum = np.full_like(weights, 1e-12)
    rng = np.random.default_rng(0)
    for _ in range(_TRAINING_STEPS):
        batch = rng.integers(len(points), size=_BATCH_ROWS)
        logits = inputs[batch] @ weights
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        gradient = inputs[batch].T @ (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - targets[batch]
        )
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights
