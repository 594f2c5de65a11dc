"""Bulk validation of the store's not-null, primary key and foreign key constraints.

IDs are compared exactly, without trimming or case folding. Empty strings and NaN are not null.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.joins import lookup_join, prefilter_by_keys

LOADED = "loaded"
NULL_FIELD = "null_field"
DUPLICATE_KEY = "duplicate_key"
UNKNOWN_KEY = {"user_id": "unknown_user", "product_id": "unknown_product"}


def deduplicate_feed(feed: DataFrame) -> DataFrame:
    """Keep one row per ``load_seq``. Duplicates are identical, allowing map-side deduplication."""
    return feed.distinct()


def has_null(feed: DataFrame) -> Column:
    """Return whether any column is null. Unlike ``dropna``, this does not treat NaN as null."""
    return reduce(or_, (F.col(name).isNull() for name in feed.columns))


def drop_null_rows(feed: DataFrame) -> DataFrame:
    """Drop rows with a null in any column."""
    return feed.filter(~has_null(feed))


def validate_keyed_rows(feed: DataFrame, existing: DataFrame, key: str) -> DataFrame:
    """Add a validation ``outcome`` to each user or product row.

    For each key not in ``existing``, the first row by ``load_seq`` with no nulls is loaded.
    """
    accepted = (
        drop_null_rows(feed)
        .groupBy(key)
        .agg(F.min("load_seq").alias("load_seq"))
        .join(prefilter_by_keys(existing.select(key), feed, [key]), key, "left_anti")
        .select("load_seq", F.lit(LOADED).alias("outcome"))
    )
    rejection_reason = F.when(has_null(feed), NULL_FIELD).otherwise(DUPLICATE_KEY)
    return (
        deduplicate_feed(feed)
        .join(accepted, "load_seq", "left")
        .withColumn("outcome", F.coalesce("outcome", rejection_reason))
    )


def validate_events(
    feed: DataFrame,
    parent_tables: Mapping[str, DataFrame],
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add an ``outcome`` to each event: the first constraint it violates, or 'loaded'.

    ``parent_tables`` maps each foreign key to the table it references. If the feed is expensive to
    compute, pass its source table as ``probe`` to detect hot keys there instead.
    """
    probe = feed if probe is None else probe
    events = deduplicate_feed(feed)
    outcome = F.when(has_null(feed), NULL_FIELD)
    for key, table in parent_tables.items():
        parent_keys = table.select(key, F.lit(True).alias(f"{key}_known"))
        events = lookup_join(
            events,
            prefilter_by_keys(parent_keys, probe, [key]),
            [key],
            "left",
            probe=probe,
        )
        outcome = outcome.when(F.col(f"{key}_known").isNull(), UNKNOWN_KEY[key])
    return events.select(*feed.columns, outcome.otherwise(LOADED).alias("outcome"))
