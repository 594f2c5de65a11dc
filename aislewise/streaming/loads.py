"""Streaming jobs that ingest events and search documents with the same rules as the batch loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.calendar import day_of
from aislewise.functions.text import click_count
from aislewise.plans.search_log import SearchLog, write_documents
from aislewise.plans.store import EVENT, Delivery, Store, write_delivery
from aislewise.sources.journal import Step
from aislewise.sources.schemas import INCOMING_EVENTS, INCOMING_SEARCHES
from aislewise.streaming.job import StreamJob


class EventLoadStream(StreamJob):
    """Appends valid incoming events to a store and quarantines invalid ones.

    Redelivered rows are deduplicated against the store, however late they arrive. This avoids
    streaming state, which would grow without bound at one key per event.
    """

    name = "event-load"
    source = INCOMING_EVENTS

    def __init__(self, store: Store):
        super().__init__(store.journal)
        self._store = store

    def apply(self, step: Step, batch_df: DataFrame) -> None:
        write_delivery(step, Delivery(events=batch_df))

    def read(self) -> DataFrame:
        """Return event and distinct user counts by batch date and outcome."""
        return (
            self._store.outcomes(EVENT)
            .groupBy("batch_date", "outcome")
            .agg(
                F.count("*").alias("events"), F.count_distinct("user_id").alias("users")
            )
        )


class SearchIngestStream(StreamJob):
    """Parses raw documents into a search log and quarantines those that fail."""

    name = "search-ingest"
    source = INCOMING_SEARCHES

    def __init__(self, search_log: SearchLog):
        super().__init__(search_log.journal)
        self._log = search_log

    def apply(self, step: Step, batch_df: DataFrame) -> None:
        write_documents(step, batch_df)

    def read(self) -> DataFrame:
        """Return document and click counts by status and search day."""
        return (
            self._log.documents()
            .groupBy("status", day_of("search_time").alias("search_day"))
            .agg(F.count("*").alias("documents"), F.sum(click_count()).alias("clicks"))
        )
