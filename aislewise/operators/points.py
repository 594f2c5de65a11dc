"""Spark jobs for k-means. Each makes one pass over a cached DataFrame of weighted points."""

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.draws import uniform
from aislewise.functions.vectors import (
    SAME_POINT_TOLERANCE,
    blocks,
    from_matrix,
    build_membership_matrix,
    nearest,
    squared_distances,
)
from aislewise.operators.clusters import Clustering
from aislewise.operators.partials import BatchAggregator
from aislewise.operators.vector_format import VectorFormat

# Minimum vector length assumed when sizing batches, to leave memory for many centres.
_MIN_WIDTH = 256


class Trial(NamedTuple):
    """Candidate centres for a point column, with the previous centres, if any, in ``earlier``."""

    column: str
    centers: np.ndarray
    earlier: np.ndarray | None = None


class Assignment(NamedTuple):
    """A trial's clustering and the total weight of the rows that changed cluster."""

    clustering: Clustering
    reassigned: float


class Points:
    """Context manager that caches point columns with a per-row weight and hash (``lot``).

    ``vector_formats`` maps each point column to its format.
    """

    def __init__(
        self,
        df: DataFrame,
        vector_formats: Mapping[str, VectorFormat],
        weight: str | None,
        lot: Column,
    ):
        weights = (F.col(weight) if weight else F.lit(1)).cast("double")
        self._held = vector_formats
        self._unpack = {column: fmt.unpack for column, fmt in vector_formats.items()}
        self._dimensions = max(
            _MIN_WIDTH, *(fmt.dimensions for fmt in vector_formats.values())
        )
        self._frame = df.select(
            *vector_formats, weights.alias("weight"), lot.alias("lot")
        )

    def __enter__(self) -> "Points":
        self._summer = BatchAggregator(
            self._frame.persist(), dimensions=self._dimensions
        )
        return self

    def __exit__(self, *exc_info) -> None:
        self._frame.unpersist()

    def assign(self, trials: Sequence[Trial]) -> list[Assignment]:
        """Assign every row to its nearest centre, for all trials in one pass.

        Tasks compute per-cluster sums of weights, squared distances, reassigned weights and points.
        """
        # Use plain tuples because this module is not available on the executors.
        unpackers = self._unpack
        trial_tuples = [tuple(trial) for trial in trials]

        def compute_cluster_sums(batch: pa.RecordBatch) -> np.ndarray:
            weights, sums = batch["weight"].to_numpy(), []
            for column, centers, previous_centers in trial_tuples:
                points = unpackers[column](batch[column])
                labels = nearest(points, centers)
                distances_sq = squared_distances(points, centers[labels])
                reassigned = labels != (
                    labels
                    if previous_centers is None
                    else nearest(points, previous_centers)
                )
                membership = build_membership_matrix(labels, weights, len(centers))
                stats = (
                    membership.sum(axis=1),
                    membership @ distances_sq,
                    membership @ reassigned,
                    membership @ points,
                )
                sums.append(np.column_stack(stats).ravel())
            return np.concatenate(sums)

        def build_assignment(
            centers: np.ndarray, trial_totals: np.ndarray
        ) -> Assignment:
            sizes, inertia, reassigned, sums = np.hsplit(
                trial_totals.reshape(len(centers), -1), [1, 2, 3]
            )
            means = np.divide(sums, sizes, out=centers.astype(float), where=sizes > 0)
            clustering = Clustering(centers, means, sizes.ravel(), inertia.ravel())
            return Assignment(clustering, reassigned.sum())

        trial_centers = [trial.centers for trial in trials]
        end_offsets = np.cumsum(
            [centers.size + 3 * len(centers) for centers in trial_centers]
        )
        totals = np.split(
            self._summer.total(compute_cluster_sums, end_offsets[-1]), end_offsets[:-1]
        )
        return list(map(build_assignment, trial_centers, totals))

    def cluster(self, trials: Sequence[Trial]) -> list[Clustering]:
        """Run ``assign`` and return only the clusterings."""
        return [assignment.clustering for assignment in self.assign(trials)]

    def draw_far_rows(
        self, clusterings: Mapping[str, Clustering], sample_size: int, seed: int
    ) -> dict[str, list[list[float]]]:
        """Sample each column's points in proportion to weighted squared distance to the nearest mean.

        The sampling probabilities for each column sum to at most ``sample_size``.
        """
        unpackers = self._unpack
        dimensions = self._dimensions
        sampling_params = [
            (column, model.means, model.cost) for column, model in clusterings.items()
        ]

        def sample_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in blocks(batches, dimensions):
                for column, means, cost in sampling_params:
                    points = unpackers[column](batch[column])
                    distances_sq = squared_distances(
                        points, means[nearest(points, means)]
                    )
                    probabilities = (
                        sample_size * batch["weight"].to_numpy() * distances_sq / cost
                    )
                    sampled = points[
                        (batch["draw"].to_numpy() < probabilities)
                        & (distances_sq > SAME_POINT_TOLERANCE)
                    ]
                    if len(sampled):
                        names = [column] * len(sampled)
                        yield pa.record_batch(
                            {"name": names, "point": from_matrix(sampled)}
                        )

        candidates = self._frame.withColumn("draw", uniform(seed, "seeding", "lot"))
        sampled_rows = sorted(
            candidates.mapInArrow(
                sample_partition, "name string, point array<double>"
            ).collect()
        )
        return {
            column: [row.point for row in sampled_rows if row.name == column]
            for column in clusterings
        }

    def farthest_from(self, column: str, centers: np.ndarray) -> np.ndarray | None:
        """Return the point farthest from its nearest centre, or None if every point is at a centre."""

        def compute_distances_sq(points: np.ndarray) -> pa.Array:
            return pa.array(
                squared_distances(points, centers[nearest(points, centers)])
            )

        distance_sq = self._held[column].apply(compute_distances_sq, column, "double")
        candidates = self._frame.select(distance_sq.alias("gap"), "lot", column)
        farthest = candidates.orderBy(F.desc("gap"), "lot").limit(1).toArrow()
        if farthest["gap"][0].as_py() <= SAME_POINT_TOLERANCE:
            return None
        return self._unpack[column](farthest[column].combine_chunks())[0]
