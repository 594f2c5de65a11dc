"""Search log ingestion, export and analysis."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aislewise.functions.calendar import TimeWindow
from aislewise.operators import journeys, searches
from aislewise.plans.search_log import SearchLog, compact, compaction_report
from aislewise.queries import AS_OF
from aislewise.sources import csv_exports, document_log
from aislewise.sources.journal import Journal
from aislewise.sources.scratch import scratch_folder
from aislewise.sources.tables import ShopData


def last_30_days(shop: ShopData, as_of: datetime) -> DataFrame:
    """Return the last 30 days of searches, the input to segmentation and most search reports."""
    return searches.filter_recent_searches(shop.searches, TimeWindow(as_of, days=30))


def search_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw search documents into a new log and return each one's status and parsed fields."""
    search_log = SearchLog(spark, scratch_folder(spark, "search-log"))
    search_log.ingest(ShopData(spark, data_dir).incoming_searches)
    return search_log.documents().drop("body")


def search_log_append(
    spark: SparkSession, data_dir: str, num_runs: int = 2
) -> DataFrame:
    """Append the searches to a JSON document log ``num_runs`` times and count the duplicates."""
    log_dir = scratch_folder(spark, "documents")
    for _ in range(num_runs):
        document_log.append_documents(ShopData(spark, data_dir).searches, log_dir)
    return searches.count_duplicates(document_log.read_documents(spark, log_dir))


def search_log_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact the log by day, and return daily row counts before and after."""
    log_df = ShopData(spark, data_dir).searches
    return compaction_report(
        log_df, compact(log_df, scratch_folder(spark, "compacted-log"))
    )


def recent_searches(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the last 30 days of searches, with each click list reduced to a count."""
    return searches.flatten(last_30_days(ShopData(spark, data_dir), as_of))


def export_searches_csv(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Export the last 30 days of searches to CSV and read them back."""
    journal = Journal(spark, scratch_folder(spark, "export"))
    with journal.step("export searches") as step:
        csv_exports.export_searches(step, recent_searches(spark, data_dir, as_of))
    return csv_exports.read_exported_searches(journal)


def latest_searches(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the latest 10,000 searches from the last 30 days for inspection."""
    return searches.get_latest_searches(
        ShopData(spark, data_dir).searches, TimeWindow(as_of)
    )


def distinct_queries(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return search, user and click counts for each distinct query in the last 30 days."""
    return searches.query_usage(last_30_days(ShopData(spark, data_dir), as_of))


def top_queries_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent queries per category across the whole log."""
    return searches.top_queries(ShopData(spark, data_dir).searches)


def search_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's searches, splitting on more than 30 minutes of inactivity."""
    return journeys.search_bursts(ShopData(spark, data_dir).searches)


def search_purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the buyer's latest search with a click on that product.

    The lookback window is one week.
    """
    shop = ShopData(spark, data_dir)
    return journeys.attribute_purchases(shop.events, shop.products, shop.searches)
