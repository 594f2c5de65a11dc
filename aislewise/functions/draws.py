"""Deterministic pseudo-random values generated by hashing a seed, a label and a row key.

Unlike ``rand``, the values do not depend on partitioning and are stable across task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform(seed: int, label: str, *key_cols: Column | str) -> Column:
    """Return a uniform sample from [0, 1). Samples with different labels are independent."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(f"{seed}/{label}"), *key_cols), 11)
    return bits / float(1 << 53)
