"""Single-machine reference implementations for validating the distributed statistics."""

from collections import Counter
from functools import cache

import numpy as np
import pandas as pd

from aislewise.operators.features import BEHAVIOUR_FEATURES
from aislewise.queries.features_sql import USER_FEATURES
from aislewise.queries.search_log_sql import JUNE
from tests.compare import run_sql


@cache
def user_features(data_dir: str, searches: str = JUNE) -> pd.DataFrame:
    """Compute features in DuckDB over the ``searches`` relation, indexed by user id."""
    features = run_sql(data_dir, USER_FEATURES.replace(JUNE, searches)).to_pandas()
    return features.set_index("user_id").sort_index()


def embedding_matrix(users: pd.DataFrame) -> np.ndarray:
    return np.vstack(users["query_embedding"])


def principal_axes(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the top five principal axes and their explained variance ratios, using SVD."""
    _, singular_values, axes = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    axes = np.array([axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:5]])
    return axes, (singular_values**2 / (singular_values**2).sum())[:5]


def components(
    users: pd.DataFrame, fitted_on: pd.DataFrame | None = None
) -> np.ndarray:
    fit_data = embedding_matrix(users if fitted_on is None else fitted_on)
    return (embedding_matrix(users) - fit_data.mean(axis=0)) @ principal_axes(fit_data)[
        0
    ].T


def z_scores(values: np.ndarray, fit_data: np.ndarray | None = None) -> np.ndarray:
    fit_data = values if fit_data is None else fit_data
    stddevs = np.where(np.ptp(fit_data, axis=0) > 0, fit_data.std(axis=0), np.inf)
    return (values - fit_data.mean(axis=0)) / stddevs


def segment_points(
    users: pd.DataFrame, fitted_on: pd.DataFrame | None = None
) -> np.ndarray:
    fitted_on = users if fitted_on is None else fitted_on

    def assemble_features(df: pd.DataFrame) -> np.ndarray:
        return np.hstack([df[list(BEHAVIOUR_FEATURES)], components(df, fitted_on)])

    return z_scores(assemble_features(users), assemble_features(fitted_on))


def rule_segments(users: pd.DataFrame) -> pd.Series:
    ratio_bucket = np.minimum(4, 4 * users["click_count"] // users["search_count"])
    return ratio_bucket + 5 * (users["search_count"] > 20)


def segment_name(cluster: int, searches: float, click_ratio: float, profile) -> str:
    rules = {
        "High-Intent Shoppers": click_ratio > 0.7,
        "Research-Oriented Users": searches > 20,
        "Window Shoppers": click_ratio < 0.3,
        "Balanced Users": len(profile) == 0,
        "Tech-Focused Users": len(profile) and np.argmax(profile) == 0,
        "Fashion-Focused Users": len(profile) and np.argmax(profile) == 1,
    }
    return next(
        (name for name, matches in rules.items() if matches),
        f"Semantic Group {cluster}",
    )


def top_three_categories(categories) -> list[tuple[str, int]]:
    return sorted(Counter(categories).items(), key=lambda entry: (-entry[1], entry[0]))[
        :3
    ]


def squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.column_stack([((points - center) ** 2).sum(axis=1) for center in centers])


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def best_inertia(points: np.ndarray, num_clusters: int) -> float:
    """Return the lowest inertia of ten converged k-means++ runs."""
    rng, inertias = np.random.default_rng(0), []
    for _ in range(10):
        centers = points[[rng.integers(len(points))]]
        while len(centers) < num_clusters:
            sq_dists = squared_distances(points, centers).min(axis=1)
            centers = np.vstack(
                [centers, points[rng.choice(len(points), p=sq_dists / sq_dists.sum())]]
            )
        labels = squared_distances(points, centers).argmin(axis=1)
        prev_labels = None
        while not np.array_equal(labels, prev_labels):
            centers = cluster_means(points, labels)
            labels, prev_labels = (
                squared_distances(points, centers).argmin(axis=1),
                labels,
            )
        inertias.append(squared_distances(points, centers).min(axis=1).sum())
    return min(inertias)


def assert_good_clustering(points: np.ndarray, labels, num_clusters: int) -> None:
    """Assert clusters are non-empty, converged and near-optimal, and equal points share a label."""
    labels = np.asarray(labels, dtype=int)
    unique_points, point_ids = np.unique(points.round(9), axis=0, return_inverse=True)
    num_clusters = min(num_clusters, len(unique_points))
    assert sorted(set(labels)) == list(range(num_clusters))
    assert len(set(zip(point_ids.ravel(), labels))) == len(unique_points)

    sq_dists = squared_distances(points, cluster_means(points, labels))
    assert (sq_dists.argmin(axis=1) == labels).mean() >= 0.99
    inertia = sq_dists[np.arange(len(points)), labels].sum()
    assert inertia <= 1.1 * best_inertia(points, num_clusters) + 1e-9
