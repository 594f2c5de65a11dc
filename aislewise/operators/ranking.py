"""Rankings and running totals that avoid sorting an entire group in a single task."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.session import shuffle_partitions

# Number of rows sampled to estimate each range boundary.
_SAMPLES_PER_BOUNDARY = 100


def sort_report(report: DataFrame, *order_cols: Column | str) -> DataFrame:
    """Sort a small aggregate (one row per period or category) without a range shuffle.

    A single task merges the partial aggregates and sorts the few resulting rows.
    """
    return report.coalesce(1).sortWithinPartitions(*order_cols)


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    top_n: int,
) -> DataFrame:
    """Return the first ``top_n`` rows per group, with a 1-based row number in ``position``.

    Spark turns the filter into a per-task limit before the shuffle, so large groups cause no skew.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(F.col("position") <= top_n)


def with_running_total(
    df: DataFrame,
    output_col: str,
    amount: Column,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``amount`` within each group, including the current row.

    ``order_cols`` must be unique within a group and start with a non-null numeric column. That
    column is bucketed into ranges of similar size. Each range is summed by its own task and then
    offset by the totals of the preceding ranges; the boundaries do not affect the result.
    ``df`` is read several times, so it should be materialized or checkpointed.
    """
    bucketed = _with_range_bucket(df, order_cols[0])
    bucket_keys = [*group_cols, "_range"]
    offset_window = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .agg(F.sum(amount).alias("_total"))
        .select(
            *bucket_keys,
            F.coalesce(F.sum("_total").over(offset_window), F.lit(0)).alias("_offset")
        )
    )
    cumulative_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.withColumn(output_col, F.sum(amount).over(cumulative_window))
        .join(offsets, bucket_keys)
        .select(*df.columns, (F.col(output_col) + F.col("_offset")).alias(output_col))
    )


def _with_range_bucket(df: DataFrame, column: str) -> DataFrame:
    """Add a ``_range`` bucket. As in Spark's own sort, boundaries come from a bounded sample."""
    num_buckets = 2 * shuffle_partitions(df.sparkSession)
    sample_size = _SAMPLES_PER_BOUNDARY * num_buckets
    sampled = df.select(column).sample(
        sample_size / max(df.count(), sample_size), seed=0
    )
    boundaries = sampled.approxQuantile(
        column, [i / num_buckets for i in range(1, num_buckets)], 0.1 / num_buckets
    )
    splits = [-math.inf, *sorted(set(boundaries) or {0.0}), math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol="_range").transform(df)
