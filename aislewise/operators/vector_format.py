"""Plain and packed vector columns, with helpers to apply NumPy functions to them on executors."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.vectors import blocks, from_matrix, to_matrix


@dataclass(frozen=True)
class VectorFormat:
    """The format of a vector column: its dimensions and how to decode a batch into a matrix.

    Fully materialized, user vectors are ten times the size of the source log. An encoder may
    therefore keep them packed, so that they are only ever expanded inside a task.
    """

    dimensions: int
    unpack: Callable[[pa.Array], np.ndarray] = to_matrix

    @property
    def is_plain(self) -> bool:
        """Whether the vectors are stored as plain arrays."""
        return self.unpack is to_matrix

    def apply(
        self, func: Callable[[np.ndarray], pa.Array], column: str, return_type: str
    ) -> Column:
        """Apply ``func`` as an Arrow UDF; it must give one ``return_type`` value per matrix row."""
        dimensions, unpack = self.dimensions, self.unpack

        @F.arrow_udf(return_type)
        def map_vectors(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in blocks(batches, dimensions):
                yield func(unpack(vectors))

        return map_vectors(column)

    def expand(self, df: DataFrame, column: str) -> DataFrame:
        """Convert a column in this format to plain arrays of doubles."""
        if self.is_plain:
            return df
        return df.withColumn(column, self.apply(from_matrix, column, "array<double>"))
