"""Load an event feed in daily batches, so that an interrupted load can resume."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.operators.constraints import LOADED
from aislewise.plans.store import (
    EVENT,
    Store,
    check_new_events,
    number_events,
    write_events,
)
from aislewise.sources.journal import Step
from aislewise.sources.scratch import staged, staging


@dataclass(frozen=True)
class Batch:
    """The validated events for one batch date, and the count of valid rows."""

    day: date
    rows: DataFrame
    valid: int


def pending_batches(
    store: Store, feed: DataFrame, stage: Callable[..., DataFrame] = staged
) -> list[Batch]:
    """Return the batches not yet committed to the store, oldest first.

    The feed is validated and numbered once, then staged in date partitions so that each batch reads
    only its own rows. Late-arriving rows for a committed date form a new batch for that date.
    """
    validated = stage(check_new_events(store.journal, feed))
    daily_counts = (
        validated.groupBy("batch_date")
        .agg(F.count_if(F.col("outcome") == LOADED))
        .collect()
    )
    if not daily_counts:
        return []
    numbered = stage(number_events(validated, within=["batch_date"]), "batch_date")
    return [
        Batch(day, numbered.filter(F.col("batch_date") == day), n)
        for day, n in sorted(daily_counts)
    ]


def write_batch(store: Store, batch: Batch) -> Step:
    """Write a batch's events and rejects. Neither is visible until the returned step commits."""
    step = store.journal.step(f"events of {batch.day}")
    write_events(step, batch.rows, batch.valid)
    return step


def load_batches(store: Store, feed: DataFrame) -> list[date]:
    """Load all pending batches and return their dates."""
    with staging(feed.sparkSession) as stage:
        batches = pending_batches(store, feed, stage)
        for batch in batches:
            write_batch(store, batch).commit()
    return [batch.day for batch in batches]


def batch_report(store: Store, feed: DataFrame) -> DataFrame:
    """Return delivered, loaded and rejected row counts for each batch date."""
    is_loaded = F.col("outcome") == LOADED
    outcome_counts = (
        store.outcomes(EVENT)
        .groupBy("batch_date")
        .agg(
            F.count_if(is_loaded).alias("loaded"),
            F.count_if(~is_loaded).alias("rejected"),
        )
    )
    return (
        feed.groupBy("batch_date")
        .agg(F.count("*").alias("delivered"))
        .join(outcome_counts, "batch_date", "left")
        .fillna(0)
        .withColumn("loaded_so_far", F.sum("loaded").over(Window.orderBy("batch_date")))
    )
