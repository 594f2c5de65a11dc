"""Sum a fixed-size NumPy statistic over a DataFrame using partial aggregates."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.vectors import blocks

# Maximum number of values, across all tasks, to collect directly to the driver.
# Larger results are summed with a shuffle first.
DIRECT_CELLS = 2_000_000


class BatchAggregator:
    """Sums a per-batch statistic over a materialized DataFrame, in one pass per call.

    Batch size shrinks as the vector length, ``dimensions``, grows.
    """

    def __init__(
        self, df: DataFrame, max_direct_cells: int = DIRECT_CELLS, dimensions: int = 1
    ):
        self._frame = df
        self._dimensions = dimensions
        self._direct_size = max_direct_cells // max(1, df.rdd.getNumPartitions())

    def total(
        self, statistic_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
    ) -> np.ndarray:
        """Sum the length-``size`` arrays from ``statistic_fn``; return zeros for empty input."""
        dimensions = self._dimensions

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            totals = np.zeros(size)
            for batch in blocks(batches, dimensions):
                totals += statistic_fn(batch)
            nonzero_indices = np.flatnonzero(totals)
            yield pa.record_batch(
                {"cell": nonzero_indices, "value": totals[nonzero_indices]}
            )

        partial_sums = self._frame.mapInArrow(
            sum_partition, "cell bigint, value double"
        )
        if size > self._direct_size:
            partial_sums = partial_sums.groupBy("cell").agg(
                F.sum("value").alias("value")
            )
        collected = partial_sums.toArrow()
        return np.bincount(
            collected["cell"].to_numpy(), collected["value"].to_numpy(), size
        )
