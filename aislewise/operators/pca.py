"""Mean-centred principal component analysis (PCA) of a vector column.

The Gram matrix is accumulated batch by batch with BLAS in a single pass. Only that matrix, whose
size depends solely on the vector length, is decomposed on the driver. MLlib's PCA takes several
passes, updates the matrix row by row, and neither centres its output nor normalizes axis signs.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.vectors import from_matrix
from aislewise.operators.partials import BatchAggregator
from aislewise.operators.vector_format import VectorFormat
from aislewise.sources.memory import create_local_df

NUM_COMPONENTS = 5

# Variance below this fraction of the vectors' mean squared norm is treated as floating-point error.
_VARIANCE_TOLERANCE = 1e-12


def component_names(num_components: int) -> list[str]:
    """Return the column names of the first ``num_components`` components."""
    return [f"embedding_pc_{number}" for number in range(1, num_components + 1)]


@dataclass(frozen=True)
class Projection:
    """A fitted PCA model: mean vector, principal axes (one per row) and explained variance ratios.

    Each axis is oriented so its largest-magnitude element is positive. A zero-variance axis is
    all zeros.
    """

    mean: np.ndarray
    axes: np.ndarray
    variance_ratios: np.ndarray

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        column: str,
        vector_format: VectorFormat,
        num_components: int = NUM_COMPONENTS,
    ) -> "Projection":
        """Fit ``min(num_components, num_rows, dimensions)`` axes. ``df`` should be materialized."""
        dimensions = vector_format.dimensions
        unpack = vector_format.unpack
        upper_mask = np.triu(np.ones((dimensions, dimensions), dtype=bool))

        def compute_moments(batch: pa.RecordBatch) -> np.ndarray:
            vectors = unpack(batch[column])
            gram_upper = (vectors.T @ vectors)[upper_mask]
            return np.concatenate([[len(vectors)], vectors.sum(axis=0), gram_upper])

        aggregator = BatchAggregator(df.select(column), dimensions=dimensions)
        totals = aggregator.total(
            compute_moments, 1 + dimensions + int(upper_mask.sum())
        )
        num_rows = int(totals[0])
        mean, upper_moments = np.split(totals[1:] / max(num_rows, 1), [dimensions])
        second_moments = np.zeros((dimensions, dimensions))
        second_moments[upper_mask] = upper_moments

        variances, axes = np.linalg.eigh(
            second_moments - np.outer(mean, mean), UPLO="U"
        )
        variances[variances <= _VARIANCE_TOLERANCE * np.trace(second_moments)] = 0
        num_axes = min(num_components, num_rows, dimensions)
        axes = axes.T[::-1][:num_axes]
        top_variances = variances[::-1][:num_axes]
        signs = np.sign(
            axes[np.arange(num_axes), np.abs(axes).round(10).argmax(axis=1)]
        )
        return cls(
            mean,
            axes * (signs * (top_variances > 0))[:, None],
            top_variances / (variances.sum() or 1),
        )

    @property
    def names(self) -> list[str]:
        return component_names(len(self.axes))

    def apply(
        self, df: DataFrame, column: str, vector_format: VectorFormat
    ) -> DataFrame:
        """Replace a vector column with one column per principal component."""
        mean, axes = self.mean, self.axes

        def project(vectors: np.ndarray) -> pa.Array:
            return from_matrix((vectors - mean) @ axes.T)

        projected = df.withColumn(
            column, vector_format.apply(project, column, "array<double>")
        )
        component_cols = {
            name: F.col(column)[index] for index, name in enumerate(self.names)
        }
        return projected.withColumns(component_cols).drop(column)

    def explained_variance(self, spark: SparkSession) -> DataFrame:
        """Return per-component and cumulative explained variance ratios; empty if all are zero."""
        ratios = self.variance_ratios if self.variance_ratios.any() else np.empty(0)
        cumulative_ratios = np.minimum(ratios.cumsum(), 1)
        return create_local_df(
            spark,
            zip(range(1, len(ratios) + 1), ratios, cumulative_ratios),
            "component int, variance_ratio double, cumulative_ratio double",
        )
