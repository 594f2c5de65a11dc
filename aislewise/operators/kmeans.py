"""Distributed k-means with restarts, custom initial centers and scans shared across fits.

MLlib's k-means runs one initialization per fit, does not accept initial centers, and gives results
that depend on partitioning. Retail data has extreme outliers, so a single run can converge to a
poor local optimum. Fitting therefore has three phases, each of which scans all rows:

1. Rounds of k-means|| (Bahmani et al., VLDB 2012) find candidate centers, each the weighted mean of
   the rows nearest to it. Rows are sampled by a hash of their key.
2. Each restart reduces the candidates to k centers, and the one with the lowest cost on the full
   dataset is selected.
3. Lloyd iterations refine the selected centers until they converge to their cluster means.

Each pass returns only per-cluster sums and is shared by all clusterings being fitted.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.vectors import SAME_POINT_TOLERANCE, run_kmeans_restarts
from aislewise.operators.clusters import Clustering, ClusteringSpec
from aislewise.operators.points import Points, Trial
from aislewise.operators.vector_format import VectorFormat

SEED = 42

# Each seeding round samples about _OVERSAMPLING candidates per requested cluster.
_SEEDING_ROUNDS, _OVERSAMPLING = 3, 20


def fit(
    df: DataFrame,
    specs: Sequence[ClusteringSpec],
    key: Sequence[str],
    weight: str | None = None,
    seed: int = SEED,
    restarts: int = 10,
    max_iterations: int = 300,
) -> list[Clustering]:
    """Fit ``min(k, distinct points)`` non-empty clusters for each spec.

    The ``key`` columns identify a row, and ``weight`` is an optional sample weight column. Empty
    input produces no clusters.
    """
    vector_formats = {spec.column: spec.held for spec in specs}
    with Points(
        df, vector_formats, weight, lot=F.xxhash64(F.lit(seed), *key)
    ) as points:
        candidates = _sample_candidates(points, specs)
        if not len(candidates[specs[0].column].sizes):
            return [candidates[spec.column] for spec in specs]

        states = [_FitState(spec) for spec in specs]
        unconverged, results = states, _select_best_restarts(
            points, specs, candidates, restarts, seed
        )
        for _ in range(max_iterations):
            for state, result in zip(unconverged, results):
                state.advance(points, result)
            unconverged = [state for state in states if not state.settled]
            if not unconverged:
                break
            results = points.cluster(
                [Trial(state.goal.column, state.centers) for state in unconverged]
            )
    return [state.latest.tidied() for state in states]


def run_lloyd_iterations(
    df: DataFrame,
    column: str,
    initial_centers: np.ndarray,
    max_iterations: int,
    weight: str | None = None,
) -> list[Clustering]:
    """Return each Lloyd iteration's result, up to ``max_iterations`` or until no row is reassigned.

    Cluster IDs are preserved, and the center of an empty cluster does not move.
    """
    with Points(
        df, {column: VectorFormat(initial_centers.shape[1])}, weight, lot=F.lit(0)
    ) as points:
        [(first, _)] = points.assign([Trial(column, initial_centers)])
        history, reassigned = [first], True
        while reassigned and len(history) < max_iterations:
            previous = history[-1]
            [(current, reassigned)] = points.assign(
                [Trial(column, previous.means, previous.centers)]
            )
            history.append(current)
    return history


def _sample_candidates(
    points: Points, specs: Sequence[ClusteringSpec]
) -> dict[str, Clustering]:
    """Find k-means|| candidates for each column by sampling rows far from the current centers."""
    sample_size = _OVERSAMPLING * max(spec.clusters for spec in specs)

    def assign_to_centers(centers: dict[str, np.ndarray]) -> dict[str, Clustering]:
        results = points.cluster([Trial(*entry) for entry in centers.items()])
        return {
            column: clustering.tidied() for column, clustering in zip(centers, results)
        }

    summaries = assign_to_centers(
        {spec.column: np.zeros((1, spec.held.dimensions)) for spec in specs}
    )
    for round_index in range(_SEEDING_ROUNDS):
        to_refine = {
            column: summary
            for column, summary in summaries.items()
            if summary.cost > SAME_POINT_TOLERANCE
        }
        if not to_refine:
            break
        samples = points.draw_far_rows(to_refine, sample_size, round_index)
        summaries |= assign_to_centers(
            {
                name: np.vstack([to_refine[name].means, *samples[name]])
                for name in to_refine
            }
        )
    return summaries


def _select_best_restarts(
    points: Points,
    specs: Sequence[ClusteringSpec],
    candidates: dict[str, Clustering],
    restarts: int,
    seed: int,
) -> list[Clustering]:
    """Evaluate every restart on the full dataset and return the lowest-cost clustering per spec."""

    def build_trials(spec: ClusteringSpec) -> list[Trial]:
        summary = candidates[spec.column]
        restart_centers = run_kmeans_restarts(
            summary.means, summary.sizes, spec.clusters, restarts, seed
        )
        return [Trial(spec.column, centers) for centers in restart_centers]

    def select_lowest_cost(clusterings: list[Clustering]) -> Clustering:
        min_cost = min(clustering.cost for clustering in clusterings)
        return next(
            clustering
            for clustering in clusterings
            if clustering.cost <= min_cost * (1 + 1e-9)
        )

    trials_per_spec = [build_trials(spec) for spec in specs]
    results = iter(
        points.cluster([trial for trials in trials_per_spec for trial in trials])
    )
    return [
        select_lowest_cost(list(islice(results, len(trials))))
        for trials in trials_per_spec
    ]


@dataclass
class _FitState:
    """The state of one fit: its latest clustering and the centers for the next iteration."""

    goal: ClusteringSpec
    centers: np.ndarray | None = None
    latest: Clustering | None = None
    settled: bool = False

    def advance(self, points: Points, current: Clustering) -> None:
        """Record the latest clustering, move the centers to its means and check for convergence."""
        self.latest = current
        self.centers = current.means[current.sizes > 0]
        self.settled = current.shift**2 <= SAME_POINT_TOLERANCE
        if (
            len(self.centers) < self.goal.clusters
            and current.inertia.sum() > SAME_POINT_TOLERANCE
        ):
            # Too few centers: a cluster became empty, or seeding never sampled a rare point.
            outlier = points.farthest_from(self.goal.column, self.centers)
            if outlier is not None:
                self.centers = np.vstack([self.centers, outlier])
                self.settled = False
