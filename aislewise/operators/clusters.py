"""K-means specifications, fitted results and cluster assignment expressions."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from aislewise.functions.vectors import nearest, squared_distances
from aislewise.operators.vector_format import VectorFormat

# Centers with up to this many values in total are inlined as SQL literals; larger sets use BLAS.
_MAX_INLINE_LITERALS = 256


@dataclass(frozen=True)
class ClusteringSpec:
    """Parameters of a k-means fit: the vector column, its format and the number of clusters."""

    column: str
    held: VectorFormat
    clusters: int


@dataclass(frozen=True)
class Clustering:
    """Cluster centers with the mean, total weight and inertia of the rows assigned to each."""

    centers: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertia: np.ndarray

    @property
    def shift(self) -> float:
        """The maximum distance between a center and the mean of its cluster."""
        return np.sqrt(squared_distances(self.means, self.centers).max())

    @property
    def cost(self) -> float:
        """The within-cluster sum of squared distances to the cluster means."""
        center_offset_cost = self.sizes @ squared_distances(self.means, self.centers)
        return max(self.inertia.sum() - center_offset_cost, 0.0)

    def tidied(self) -> "Clustering":
        """Drop empty clusters and sort the rest by mean, so IDs don't depend on initialization."""
        order = [i for i in np.lexsort(self.means.round(9).T[::-1]) if self.sizes[i]]
        return Clustering(
            self.centers[order],
            self.means[order],
            self.sizes[order],
            self.inertia[order],
        )

    def cluster(
        self, vector_col: str, vector_format: VectorFormat | None = None
    ) -> Column:
        """Return the index of the nearest center, or null if there are no centers.

        Vectors are read as plain arrays unless ``vector_format`` is given.
        """
        centers = self.centers
        if not len(centers):
            return F.lit(None).cast("int")
        vector_format = vector_format or VectorFormat(centers.shape[1])
        if vector_format.is_plain and centers.size <= _MAX_INLINE_LITERALS:
            distances = _center_distances(vector_col, centers)
            return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
        return vector_format.apply(
            lambda batch: pa.array(nearest(batch, centers), pa.int32()),
            vector_col,
            "int",
        )

    def distance_to_mean(self, vector_col: str, cluster_col: str) -> Column:
        """Return the squared distance from a low-dimensional array column to its cluster mean."""
        return _center_distances(vector_col, self.means)[F.col(cluster_col)]


def _center_distances(vector_col: str, centers: np.ndarray) -> Column:
    """Return the squared distance to each center, using SQL to build the expression in one call."""
    distance_exprs = (
        " + ".join(
            f"pow(`{vector_col}`[{i}] - ({value!r}D), 2)"
            for i, value in enumerate(center)
        )
        for center in centers.tolist()
    )
    return F.expr(f"CAST(array({', '.join(distance_exprs)}) AS ARRAY<DOUBLE>)")
