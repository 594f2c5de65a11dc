"""Skew-tolerant joins and splits for large tables where one key may hold a third of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.session import shuffle_partitions
from aislewise.sources.memory import create_local_df

# Fraction of rows sampled to detect hot keys. Affects only partitioning, never the results.
_PROBE_FRACTION = 0.02

# Keys sampled at most this many times are too small to treat as hot, regardless of their share.
_FEW_HITS = 4


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a DataFrame; for a stored table, the size of its files."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def never_broadcast(vectors: DataFrame) -> DataFrame:
    """Hint a sort-merge join, since Spark's size estimate assumes one element per vector."""
    return vectors.hint("merge")


def join_preaggregated(
    facts: DataFrame, lookup: DataFrame, key: str, count: str
) -> DataFrame:
    """Inner-join facts for later aggregation; each row represents ``count`` identical facts.

    If ``lookup`` is too large to broadcast, identical facts are pre-aggregated, which reduces the
    shuffle size and removes hot keys. Otherwise the facts are not shuffled at all.
    """
    if fits_broadcast(lookup):
        fact_counts = facts.withColumn(count, F.lit(1).cast("bigint"))
    else:
        fact_counts = facts.groupBy(*facts.columns).agg(F.count("*").alias(count))
    return fact_counts.join(lookup, key)


def prefilter_by_keys(
    lookup: DataFrame, facts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Semi-join ``lookup`` to the keys in ``facts`` if only the keys are small enough to broadcast.

    A small batch then costs one scan of a large table's keys instead of a full shuffle.
    """
    fact_keys = facts.select(*keys)
    if fits_broadcast(lookup) or not fits_broadcast(fact_keys):
        return lookup
    return lookup.join(fact_keys, list(keys), "left_semi")


def lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    probe: DataFrame | None = None,
    has_vectors: bool = False,
    has_copies: bool = False,
) -> DataFrame:
    """Join each fact to its row in ``lookup``; ``how`` is inner, left, left_semi or left_anti.

    Spark broadcasts the lookup table if it is small enough. Otherwise, hot keys are salted across
    several tasks and only their lookup rows are replicated. The salt is a hash of the fact row, so
    it is deterministic across task retries. Exact duplicates hash to the same salt, so
    ``has_copies`` salts by partition ID instead, which is also stable across retries.

    If ``facts`` is expensive to compute, pass its source table as ``probe`` to detect hot keys
    there instead.
    """
    apply_hint = never_broadcast if has_vectors else lambda df: df
    key_hash = F.xxhash64(*keys).alias("_key")
    needs_shuffle = has_vectors or not fits_broadcast(lookup)
    splits = (
        _hot_key_splits(facts if probe is None else probe, key_hash)
        if needs_shuffle
        else []
    )
    if not splits:
        return facts.join(apply_hint(lookup), list(keys), how)

    hot_keys = F.broadcast(
        create_local_df(facts.sparkSession, splits, "_key bigint, _splits bigint")
    )
    num_salts = F.coalesce("_splits", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", key_hash).join(hot_keys, "_key", "left")
        return joined.select(*df.columns, salt.alias("_salt"))

    salt_source = F.spark_partition_id() if has_copies else F.xxhash64(*facts.columns)
    salted_facts = with_salt(facts, F.pmod(salt_source, num_salts))
    replicated_lookup = with_salt(
        lookup, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(apply_hint(replicated_lookup), [*keys, "_salt"], how).drop(
        "_salt"
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split into regular-key rows and hot-key rows; the latter is None if no key is hot.

    All rows of a regular key fit in one task, so a plain window function is safe for them.
    """
    key_hash = F.xxhash64(*keys)
    hot_keys = [key for key, _ in _hot_key_splits(df, key_hash.alias("_key"))]
    if not hot_keys:
        return df, None
    return df.filter(~key_hash.isin(hot_keys)), df.filter(key_hash.isin(hot_keys))


def _hot_key_splits(facts: DataFrame, key_hash: Column) -> list[tuple[int, int]]:
    """Return (key hash, split count) for keys larger than a quarter of an average partition.

    There are at most four such keys per shuffle partition, which bounds what the driver collects.
    """
    num_slices = 4 * shuffle_partitions(facts.sparkSession)
    key_counts = (
        facts.select(key_hash).sample(_PROBE_FRACTION, seed=0).groupBy("_key").count()
    )
    rows_per_slice = key_counts.agg(F.sum("count") / num_slices).scalar()
    hot_keys = key_counts.filter(
        F.col("count") > F.greatest(rows_per_slice, F.lit(_FEW_HITS))
    )
    return hot_keys.select("_key", F.ceil(F.col("count") / rows_per_slice)).collect()
