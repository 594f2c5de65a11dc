"""Ratios that return null instead of raising an error on division by zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``.

    Multiplying before dividing makes equal fractions of counts give exactly equal percentages.
    """
    return F.try_divide(100 * numerator, denominator)
