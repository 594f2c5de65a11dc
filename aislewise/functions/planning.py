"""Query planning helpers that prevent repeated evaluation of expensive expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_optimizer_barrier(expr: Column) -> Column:
    """Wrap an expression in a single-row generator for ``withColumn``, preserving its value.

    The optimizer inlines an ordinary column's expression into the filters and projections that use
    it. It does not inline through a generator, so parsing or tokenisation runs once per row.
    """
    return F.explode_outer(F.array(expr))
