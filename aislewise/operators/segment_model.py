"""User segmentation model: PCA, z-score scaling and k-means.

Input comes from an encoder's ``pack_users``; ``vector_format`` describes how its vectors are stored.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import kmeans
from aislewise.operators.clusters import Clustering, ClusteringSpec
from aislewise.operators.features import BEHAVIOUR_FEATURES
from aislewise.operators.pca import NUM_COMPONENTS, Projection
from aislewise.operators.scaling import Scaler
from aislewise.operators.vector_format import VectorFormat
from aislewise.sources.files import Folder
from aislewise.sources.memory import create_local_df
from aislewise.sources.scratch import materialize

NUM_SEGMENTS = 5

# Typical (searches, clicks, click ratio) of five user types: infrequent, casual, high-intent,
# browsing and heavy. Using them as initial centres keeps each segment ID's meaning stable across runs.
BEHAVIOUR_ARCHETYPES = (
    (3, 0, 0.1),
    (5, 3, 0.6),
    (8, 12, 1.5),
    (25, 5, 0.2),
    (40, 24, 0.6),
)


@dataclass(frozen=True)
class FeatureSpace:
    """Maps each user to the z-scores of their three behaviour features and principal components."""

    projection: Projection
    scaler: Scaler

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        vector_format: VectorFormat,
        num_components: int = NUM_COMPONENTS,
    ) -> tuple["FeatureSpace", DataFrame]:
        """Fit on materialized user features; return the feature space and the transformed users."""
        projection = Projection.fit(
            features, "query_embedding", vector_format, num_components
        )
        projected = materialize(
            projection.apply(features, "query_embedding", vector_format)
        )
        scaler = Scaler.fit(projected, [*BEHAVIOUR_FEATURES, *projection.names])
        return cls(projection, scaler), projected.withColumn("point", scaler.point())

    def place(self, features: DataFrame, vector_format: VectorFormat) -> DataFrame:
        """Replace ``query_embedding`` with its unscaled components and add the scaled ``point``."""
        projected = self.projection.apply(features, "query_embedding", vector_format)
        return projected.withColumn("point", self.scaler.point())

    def goal(self, num_clusters: int) -> ClusteringSpec:
        """Build the k-means spec for grouping transformed users into ``num_clusters`` clusters."""
        return ClusteringSpec(
            "point", VectorFormat(len(self.scaler.means)), num_clusters
        )


@dataclass(frozen=True)
class SegmentModel:
    """The fitted feature space and clustering used to assign users to segments."""

    space: FeatureSpace
    clustering: Clustering

    @classmethod
    def fit(
        cls,
        features: DataFrame,
        vector_format: VectorFormat,
        num_components: int = NUM_COMPONENTS,
        num_clusters: int = NUM_SEGMENTS,
    ) -> tuple["SegmentModel", DataFrame]:
        """Fit the model on materialized user features.

        Returns the model and the training users with their components, ``cluster`` and
        ``distance_sq``, the squared distance from their cluster's mean.
        """
        space, users = FeatureSpace.fit(features, vector_format, num_components)
        [clustering] = kmeans.fit(users, [space.goal(num_clusters)], key=["user_id"])
        assignments = (
            users.withColumn("cluster", clustering.cluster("point"))
            .withColumn("distance_sq", clustering.distance_to_mean("point", "cluster"))
            .drop("point")
        )
        return cls(space, clustering), assignments

    def label(self, features: DataFrame, vector_format: VectorFormat) -> DataFrame:
        """Assign ``cluster`` by nearest centre, as in ``fit``; null if the model has no centres."""
        transformed = self.space.place(features, vector_format)
        return transformed.withColumn("cluster", self.clustering.cluster("point")).drop(
            "point"
        )

    def score(self, features: DataFrame, vector_format: VectorFormat) -> DataFrame:
        """Assign clusters like ``label``, but return no rows if the model has no centres."""
        return self.label(features, vector_format).filter(
            F.lit(len(self.clustering.centers) > 0)
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write the model to ``model.json`` in ``model_dir``. The file must not already exist."""
        model_json = json.dumps(asdict(self), default=np.ndarray.tolist)
        Folder(spark, model_dir).create("model.json", model_json.encode())

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "SegmentModel":
        """Load the model that ``save`` wrote to ``model_dir``."""

        def to_arrays(fields: dict) -> dict[str, np.ndarray]:
            return {name: np.array(values) for name, values in fields.items()}

        model_data = json.loads(Folder(spark, model_dir).read("model.json"))
        projection = Projection(**to_arrays(model_data["space"]["projection"]))
        space = FeatureSpace(projection, Scaler(**model_data["space"]["scaler"]))
        return cls(space, Clustering(**to_arrays(model_data["clustering"])))


def sweep_segment_counts(
    features: DataFrame,
    vector_format: VectorFormat,
    k_values: Sequence[int] = range(2, 9),
) -> DataFrame:
    """Fit k-means for each k in shared passes and return each cluster's centre, size and inertia.

    Values of k that exceed the number of distinct points are omitted.
    """
    space, users = FeatureSpace.fit(features, vector_format)
    models = kmeans.fit(users, [space.goal(k) for k in k_values], key=["user_id"])
    rows = (
        (k, cluster, center.tolist(), round(size), inertia, space.scaler.rows)
        for k, model in zip(k_values, models)
        if len(model.centers) == k
        for cluster, (center, size, inertia) in enumerate(
            zip(model.centers, model.sizes, model.inertia)
        )
    )
    return create_local_df(
        features.sparkSession,
        rows,
        "k int, cluster int, center array<double>, size bigint, inertia double, total_users bigint",
    )


def behaviour_histogram(users: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``users`` per distinct combination of behaviour features and ``group_cols``.

    The features derive from two small counts, so even billions of users yield few combinations.
    Clustering these, weighted by user count, gives the same result as clustering individual users.
    """
    return materialize(
        users.groupBy(*BEHAVIOUR_FEATURES, *group_cols).agg(F.count("*").alias("users"))
    )


def refine_archetypes(
    users: DataFrame,
    initial_centers: Sequence[Sequence[float]] = BEHAVIOUR_ARCHETYPES,
    iterations: int = 20,
) -> DataFrame:
    """Run Lloyd's algorithm from ``initial_centers``; return cluster sizes and unscaled centres.

    Distances are computed on z-scored behaviour features, so constant features have no effect.
    ``users`` should be materialized.
    """
    scaler = Scaler.fit(users, BEHAVIOUR_FEATURES)
    means = [*scaler.means.values()]
    stddevs = [*scaler.deviations.values()]
    scaled_centers = (np.array(initial_centers) - means) * [
        scaler.factor(name) for name in BEHAVIOUR_FEATURES
    ]
    points = behaviour_histogram(users).withColumn("point", scaler.point())
    history = kmeans.run_lloyd_iterations(
        points, "point", scaled_centers, iterations, weight="users"
    )

    model = history[-1]
    ever_assigned = np.any([step.sizes for step in history], axis=0)
    centers = np.where(
        ever_assigned[:, None], model.means * stddevs + means, initial_centers
    )
    return create_local_df(
        users.sparkSession,
        (
            (i, round(size), *center)
            for i, (size, center) in enumerate(zip(model.sizes, centers))
        ),
        "cluster int, size bigint, "
        "center_searches double, center_clicks double, center_ratio double",
    )
