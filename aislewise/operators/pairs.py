"""Cluster users on each pair of behaviour features and compute per-cluster statistics."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.operators import kmeans
from aislewise.operators.clusters import ClusteringSpec
from aislewise.operators.features import BEHAVIOUR_FEATURES
from aislewise.operators.scaling import Scaler
from aislewise.operators.segment_model import behaviour_histogram
from aislewise.operators.segments import (
    HIGH_CLICK_RATIO,
    HIGH_SEARCH_COUNT,
    user_weight,
    top_category_lists,
)
from aislewise.operators.vector_format import VectorFormat
from aislewise.sources.scratch import materialize

PAIR_CLUSTERS = 3

# Rule-based clustering treats a feature as high when it exceeds its threshold.
HIGH_THRESHOLDS = {
    "search_count": HIGH_SEARCH_COUNT,
    "click_count": 10,
    "search_click_ratio": HIGH_CLICK_RATIO,
}


def build_feature_pairs(features: Sequence[str]) -> dict[str, tuple[str, str]]:
    """Return all feature pairs ``(x, y)`` in input order, keyed by ``<x>_vs_<y>``."""
    return {f"{x}_vs_{y}": (x, y) for x, y in combinations(features, 2)}


FEATURE_PAIRS = build_feature_pairs(BEHAVIOUR_FEATURES)


def _explode_pairs(
    users: DataFrame,
    pairs: Mapping[str, tuple[str, str]],
    cluster_cols: Mapping[str, Column],
) -> DataFrame:
    """Explode to one row per user and feature pair, with ``x``, ``y`` and ``cluster`` columns."""
    pair_structs = (
        F.struct(
            F.lit(name).alias("pair"),
            F.col(x).cast("double").alias("x"),
            F.col(y).cast("double").alias("y"),
            cluster_cols[name].alias("cluster"),
        )
        for name, (x, y) in pairs.items()
    )
    passthrough_cols = (
        name for name in ("user_id", "users", "main_category") if name in users.columns
    )
    return users.select(*passthrough_cols, F.inline(F.array(*pair_structs)))


def scatter_points(users: DataFrame, components: Sequence[str]) -> DataFrame:
    """Return segmented users' scatter points for each behaviour pair and the first two components."""
    charts = {**FEATURE_PAIRS, **build_feature_pairs(components[:2])}
    points = _explode_pairs(users, charts, dict.fromkeys(charts, F.col("cluster")))
    return points.select(F.col("pair").alias("chart"), "user_id", "cluster", "x", "y")


def assign_rule_based_clusters(users: DataFrame) -> DataFrame:
    """Assign clusters without fitting: the label is the number of high features in the pair."""
    is_high = {
        name: (F.col(name) > threshold).cast("int")
        for name, threshold in HIGH_THRESHOLDS.items()
    }
    return _explode_pairs(
        users,
        FEATURE_PAIRS,
        {name: is_high[x] + is_high[y] for name, (x, y) in FEATURE_PAIRS.items()},
    )


def cluster_statistics(members: DataFrame) -> DataFrame:
    """Compute size, means and population standard deviations per pair and cluster, in raw units."""
    weight = user_weight(members)

    def weighted_mean(values: Column) -> Column:
        return F.sum(weight * values) / F.sum(weight)

    def weighted_stddev(values: Column) -> Column:
        variance = F.greatest(
            weighted_mean(values * values) - weighted_mean(values) ** 2, F.lit(0.0)
        )
        return F.when(F.min(values) < F.max(values), F.sqrt(variance)).otherwise(0.0)

    return members.groupBy("pair", "cluster").agg(
        F.sum(weight).alias("size"),
        *(weighted_mean(F.col(axis)).alias(f"mean_{axis}") for axis in "xy"),
        *(weighted_stddev(F.col(axis)).alias(f"std_{axis}") for axis in "xy"),
    )


@dataclass(frozen=True)
class PairClusters:
    """K-means clusters for each pair of z-scored features.

    ``members`` has one row per pair and user. ``kinds`` is pre-aggregated to one row per pair,
    distinct behaviour and main category, which is sufficient for fitting and reporting.
    """

    scaler: Scaler
    members: DataFrame
    kinds: DataFrame

    @classmethod
    def fit(cls, users: DataFrame, num_clusters: int = PAIR_CLUSTERS) -> "PairClusters":
        """Fit k-means for all feature pairs, sharing each pass over the data.

        A pair with too few distinct points gets fewer clusters. A pair with fewer users than
        ``num_clusters`` is skipped.
        """
        users = materialize(
            users.select("user_id", "main_category", *BEHAVIOUR_FEATURES)
        )
        scaler = Scaler.fit(users, BEHAVIOUR_FEATURES)
        point_cols = {
            name: scaler.point(features) for name, features in FEATURE_PAIRS.items()
        }
        specs = [
            ClusteringSpec(name, VectorFormat(2), num_clusters)
            for name in FEATURE_PAIRS
        ]
        histogram = behaviour_histogram(users, "main_category")
        key_cols = [*BEHAVIOUR_FEATURES, "main_category"]
        models = dict(
            zip(
                FEATURE_PAIRS,
                kmeans.fit(
                    histogram.withColumns(point_cols), specs, key_cols, weight="users"
                ),
            )
        )
        valid_pairs = [
            name for name, model in models.items() if model.sizes.sum() >= num_clusters
        ]

        def assign_clusters(df: DataFrame) -> DataFrame:
            cluster_cols = {name: model.cluster(name) for name, model in models.items()}
            exploded = _explode_pairs(
                df.withColumns(point_cols), FEATURE_PAIRS, cluster_cols
            )
            return exploded.filter(F.col("pair").isin(valid_pairs))

        return cls(scaler, assign_clusters(users), assign_clusters(histogram))

    def assignments(self) -> DataFrame:
        """Return each user's raw feature values and cluster for each pair."""
        return self.members.select("pair", "user_id", "x", "y", "cluster")

    def centers(self) -> DataFrame:
        """Return ``cluster_statistics`` with z-scored centres and each pair's total inertia."""
        columns, scaled_variance = {}, F.lit(0.0)
        for index, axis in enumerate("xy"):
            features = {name: pair[index] for name, pair in FEATURE_PAIRS.items()}
            mean = _select_by_pair(
                {name: self.scaler.means[feature] for name, feature in features.items()}
            )
            factor = _select_by_pair(
                {
                    name: self.scaler.factor(feature)
                    for name, feature in features.items()
                }
            )
            columns[f"center_{axis}"] = (F.col(f"mean_{axis}") - mean) * factor
            scaled_variance += (F.col(f"std_{axis}") * factor) ** 2
        columns["inertia"] = F.sum(F.col("size") * scaled_variance).over(
            Window.partitionBy("pair")
        )
        return cluster_statistics(self.kinds).withColumns(columns)

    def report(self) -> DataFrame:
        """Join ``centers`` with each cluster's top main categories."""
        group_cols = ["pair", "cluster"]
        return self.centers().join(
            top_category_lists(self.kinds, group_cols), group_cols
        )


def _select_by_pair(values: Mapping[str, float]) -> Column:
    return F.coalesce(
        *(F.when(F.col("pair") == name, value) for name, value in values.items())
    )
