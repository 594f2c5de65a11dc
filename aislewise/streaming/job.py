"""Shared streaming job logic: checkpointing and exactly-once table updates."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.sources.journal import Journal, Step
from aislewise.sources.schemas import Table
from aislewise.sources.scratch import materialize


class StreamJob(ABC):
    """Base class for jobs that incrementally update tables in an output directory from a stream.

    Each micro-batch is one journal step that records its id. If Spark replays a batch after a
    failure, the journal shows whether it was already committed, so nothing is applied twice.
    No job uses a watermark, so late data is never dropped. Files that a running job has written and
    replaced are deleted at the start of its next batch, which gives readers one interval to finish.
    """

    #: Identifies the job's checkpoint and steps, so it must not change once the job has run.
    name: str

    #: The source table of the stream.
    source: Table

    #: Whether ``prepare`` keeps state in Spark's state store.
    stateful = False

    def __init__(self, journal: Journal):
        self.journal = journal

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformation whose updated rows make up each micro-batch."""
        return stream

    @abstractmethod
    def apply(self, step: Step, batch_df: DataFrame) -> None:
        """Write one micro-batch."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the latest committed batch."""

    def start(self, stream: DataFrame, every: str | None = None) -> StreamingQuery:
        """Resume from the checkpoint. Trigger at an interval (e.g. '1 minute') or until caught up."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .option(
                "checkpointLocation",
                f"{self.journal.root.path}/_checkpoints/{self.name}",
            )
            .foreachBatch(self.process)
            .trigger(**trigger)
            .start()
        )

    def run_one_batch(self, stream: DataFrame) -> None:
        """Resume from the checkpoint, process the next micro-batch if there is one, and stop.

        The first trigger fires immediately, so the query can be stopped while awaiting the second.
        """
        query = self.start(stream, every="1000 days")
        try:
            while not query.lastProgress and not query.awaitTermination(0.05):
                pass
        finally:
            query.stop()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch idempotently, skipping the write if it is already committed."""
        progress_key = f"last batch of {self.name}"
        last_committed_id = self.journal.notes.get(progress_key, -1)
        if batch_id < last_committed_id:
            # Spark replays only its latest batch. Skipping older ids would lose their new rows.
            raise RuntimeError(
                f"the checkpoint of {self.name} is at batch {batch_id}, behind its tables at "
                f"{last_committed_id}; restore it or start again in a new output folder"
            )
        if self.stateful:
            # The state store is only updated if the batch is fully evaluated, even on replay.
            batch_df = materialize(batch_df)
        if batch_id > last_committed_id:
            self.journal.free_replaced()
            with self.journal.step(f"{self.name} batch {batch_id}") as step:
                self.apply(step, batch_df)
                step.notes[progress_key] = batch_id


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row of a stream once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to one task, whereas an aggregation
    combines them map-side. ``current_timestamp`` is constant within a batch and is restored on
    replay, so a row is new if and only if its minimum and maximum batch timestamps are equal.
    """
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_new"))
        .filter("_new")
        .drop("_new")
    )
