"""NumPy helpers that run inside Spark tasks on one Arrow batch of vectors at a time."""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Points whose squared distance is below this differ only by floating-point error.
SAME_POINT_TOLERANCE = 1e-18

# 2 MB of float64 values.
_MAX_BLOCK_ELEMENTS = 1 << 18


def blocks[Rows: (pa.Array, pa.RecordBatch)](
    batches: Iterable[Rows], dimensions: int
) -> Iterator[Rows]:
    """Split batches into non-empty, zero-copy slices whose vectors fit in a small matrix.

    Spark limits batches by row count, so a batch of wide vectors unpacks to tens of megabytes.
    Allocating that much memory for every batch can cost more than the computation itself.
    """
    rows_per_block = max(1, _MAX_BLOCK_ELEMENTS // dimensions)
    for batch in batches:
        for start in range(0, len(batch), rows_per_block):
            yield batch.slice(start, rows_per_block)


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """View a non-empty Arrow array of equal-length lists as a float64 matrix."""
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(vectors), -1).astype(np.float64, copy=False)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """View a matrix as an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, np.ravel(matrix))


def weighted_row_sums(
    table: np.ndarray, indices: np.ndarray, weights: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Compute weighted sums of ``table`` rows, where sum ``i`` uses the next ``lengths[i]`` indices.

    Sums of equal length are computed together, in blocks small enough to stay in the CPU cache.
    """
    sums = np.zeros((len(lengths), table.shape[1]))
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        rows = np.flatnonzero(lengths == length)
        for block in np.array_split(
            rows, min(len(rows), 1 + len(rows) * length // 512)
        ):
            positions = starts[block, None] + np.arange(length)
            sums[block] = np.einsum(
                "nl,nld->nd", weights[positions], table[indices[positions]]
            )
    return sums


def nearest(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest centre. Ties to 13 digits go to the lowest index."""
    magnitude = _squared_norms(points)[:, None] + _squared_norms(centers)
    distances = magnitude - 2 * points @ centers.T
    return (
        distances <= distances.min(axis=1, keepdims=True) + 1e-13 * magnitude
    ).argmax(axis=1)


def squared_distances(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each point's squared distance to a single target or its matching ``targets`` row."""
    return _squared_norms(points - targets)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("nd,nd->n", vectors, vectors)


def build_membership_matrix(
    labels: np.ndarray, weights: np.ndarray, k: int
) -> np.ndarray:
    """Build a ``k``-by-points matrix with each point's weight in the row of its cluster."""
    return (labels == np.arange(k)[:, None]) * weights


def run_kmeans_restarts(
    points: np.ndarray, weights: np.ndarray, k: int, num_restarts: int, seed: int
) -> list[np.ndarray]:
    """Run weighted k-means++ with restarts and return the sets of centres, deduplicated by cost.

    A set has fewer than ``k`` centres if there are fewer than ``k`` distinct points.
    """
    rng = np.random.default_rng(seed)
    costs, solutions = [], []
    for _ in range(num_restarts):
        centers = [points[rng.choice(len(points), p=weights / weights.sum())]]
        sq_dists = squared_distances(points, centers[0])
        while len(centers) < k and sq_dists.max() > SAME_POINT_TOLERANCE:
            candidates = rng.choice(
                len(points), size=4, p=weights * sq_dists / (weights @ sq_dists)
            )
            new_sq_dists = np.minimum(
                sq_dists, [squared_distances(points, points[i]) for i in candidates]
            )
            best_idx = (new_sq_dists @ weights).argmin()
            centers.append(points[candidates[best_idx]])
            sq_dists = new_sq_dists[best_idx]

        centers, labels = np.array(centers), None
        for _ in range(100):
            prev_labels = labels
            labels = nearest(points, centers)
            if np.array_equal(prev_labels, labels):
                break
            membership = build_membership_matrix(labels, weights, len(centers))
            cluster_weights = membership.sum(axis=1, keepdims=True)
            np.divide(
                membership @ points,
                cluster_weights,
                out=centers,
                where=cluster_weights > 0,
            )

        cost = weights @ squared_distances(points, centers[labels])
        if not np.isclose(cost, costs, rtol=1e-9, atol=SAME_POINT_TOLERANCE).any():
            costs.append(cost)
            solutions.append(centers)
    return solutions
