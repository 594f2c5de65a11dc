"""Z-score scaling with the population standard deviation. MLlib's scaler uses n - 1 instead."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaler:
    """The row count and each feature's mean and standard deviation (0 for a constant feature)."""

    rows: int
    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str]) -> "Scaler":
        """Compute the mean and standard deviation of every feature in one pass."""

        def compute_stats(name: str) -> Column:
            stddev = F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(
                0.0
            )
            return F.array(F.coalesce(F.avg(name), F.lit(0.0)), stddev)

        num_rows, *feature_stats = df.agg(
            F.count("*"), *map(compute_stats, features)
        ).first()
        means, stddevs = zip(*feature_stats)
        return cls(num_rows, dict(zip(features, means)), dict(zip(features, stddevs)))

    def factor(self, feature: str) -> float:
        """Return the scale factor ``1 / stddev``, or 0 for a constant feature."""
        stddev = self.deviations[feature]
        return 1 / stddev if stddev else 0.0

    def z_score(self, feature: str) -> Column:
        """Return the feature's z-score, or 0 for a constant feature."""
        if not self.deviations[feature]:
            return F.lit(0.0)
        return (F.col(feature) - self.means[feature]) / self.deviations[feature]

    def point(self, features: Sequence[str] | None = None) -> Column:
        """Return an array column of z-scores for ``features`` (all fitted features by default)."""
        return F.array(*map(self.z_score, features or self.means))
