"""Search log ingestion from raw documents, and log compaction."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.calendar import day_of
from aislewise.functions.text import click_count
from aislewise.operators.documents import INDEXED, parse_documents
from aislewise.sources.document_log import read_raw_documents
from aislewise.sources.journal import Journal, Step
from aislewise.sources.schemas import (
    INCOMING_SEARCHES,
    SEARCHES,
    SEARCHES_BY_DAY,
    Table,
)

FAILED = Table("failed_documents", {**INCOMING_SEARCHES.columns, "status": "string"})

# Searches parsed from documents keep ``doc_seq``, the document's position in the source files.
_SEARCHES_WITH_DOC_SEQ = Table(SEARCHES.name, {"doc_seq": "bigint", **SEARCHES.columns})

_log = logging.getLogger(__name__)


class SearchLog:
    """The search log and its quarantine table in an output folder, both created if missing."""

    def __init__(self, spark: SparkSession, folder: str):
        self.journal = Journal(spark, folder)
        self.journal.create_if_absent(SEARCHES, FAILED)

    @property
    def searches(self) -> DataFrame:
        return self.journal.read(SEARCHES)

    @property
    def failed(self) -> DataFrame:
        """The documents that could not be indexed, with their body and status."""
        return self.journal.read(FAILED)

    def documents(self) -> DataFrame:
        """Return each ingested document with its status and parsed search, or body if it failed."""
        searches = self.journal.routed(_SEARCHES_WITH_DOC_SEQ, INCOMING_SEARCHES.name)
        indexed = searches.withColumn("status", F.lit(INDEXED))
        ingested = indexed.unionByName(self.failed, allowMissingColumns=True)
        return ingested.select("doc_seq", "status", *SEARCHES.columns, "body")

    def ingest(self, documents: DataFrame) -> dict[str, int]:
        """Ingest raw documents and return the 'indexed' and 'failed' counts.

        Not idempotent: searches have no key, so reloading a batch adds duplicates; see ``compact``.
        """
        with self.journal.step("ingest") as step:
            return write_documents(step, documents)

    def ingest_files(self, folder: str) -> dict[str, int]:
        """Ingest a folder of JSON Lines files with one raw document per line; see ``ingest``."""
        return self.ingest(read_raw_documents(self.journal.spark, folder))


def write_documents(step: Step, documents: DataFrame) -> dict[str, int]:
    """Parse documents once, route each to the log or quarantine table, and record both counts."""
    is_indexed = F.col("status") == INDEXED
    parsed = parse_documents(INCOMING_SEARCHES.require(documents))
    records = parsed.withColumn("body", F.when(~is_indexed, F.col("body")))
    step.route(INCOMING_SEARCHES.name, records, is_indexed, SEARCHES, FAILED)
    counts = {
        "indexed": step.written(SEARCHES).count(),
        "failed": step.written(FAILED).count(),
    }
    step.notes["documents"] = counts
    _log.info("indexed %(indexed)d documents, %(failed)d failed", counts)
    return counts


def compact(searches: DataFrame, output_dir: str) -> DataFrame:
    """Deduplicate the log, write it partitioned by ``search_day``, and return the result.

    Rebalancing splits large partitions across several files and writes small ones as one file each.
    """
    deduplicated = searches.select(*SEARCHES.columns).distinct()
    by_day = deduplicated.withColumn("search_day", day_of("search_time"))
    with Journal(searches.sparkSession, output_dir).step("compact") as step:
        return step.replace(SEARCHES_BY_DAY, by_day.hint("rebalance", "search_day"))


def compaction_report(searches: DataFrame, compacted: DataFrame) -> DataFrame:
    """Return daily row counts before compaction, and row and click counts after it."""
    before = searches.select(day_of("search_time").alias("search_day"))
    after = compacted.select("search_day", click_count().alias("clicks"))
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("search_day")
        .agg(
            F.count_if(F.col("clicks").isNull()).alias("rows_before"),
            F.count("clicks").alias("rows_after"),
            F.sum("clicks").alias("clicks_after"),
        )
    )
