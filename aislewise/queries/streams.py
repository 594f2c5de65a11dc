"""Queries that replay a table through a streaming job, with one restart, and return its result."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.plans.search_log import SearchLog
from aislewise.plans.store import Store
from aislewise.queries.loading import create_store_without_events
from aislewise.sources.journal import Journal
from aislewise.sources.scratch import scratch_folder
from aislewise.sources.tables import ShopData
from aislewise.streaming.landing import replay
from aislewise.streaming.loads import EventLoadStream, SearchIngestStream
from aislewise.streaming.reports import (
    RetentionStream,
    RevenueStream,
    SearchProfileStream,
    WeeklyUsersStream,
)


def stream_event_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events into a store exactly once and count events and users per day and outcome."""
    shop = ShopData(spark, data_dir)
    folder = create_store_without_events(shop)
    return replay(shop, lambda: EventLoadStream(Store(spark, folder)))


def stream_search_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw documents into a search log and count documents and clicks per status and day."""
    shop = ShopData(spark, data_dir)
    folder = scratch_folder(spark, "search-log")
    return replay(shop, lambda: SearchIngestStream(SearchLog(spark, folder)))


def stream_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute exact weekly active user counts from an event stream."""
    shop = ShopData(spark, data_dir)
    folder = scratch_folder(spark, "weekly-users")
    return replay(shop, lambda: WeeklyUsersStream(Journal(spark, folder)))


def stream_revenue_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute weekly revenue per category from an event stream."""
    shop = ShopData(spark, data_dir)
    folder = scratch_folder(spark, "revenue")
    return replay(shop, lambda: RevenueStream(Journal(spark, folder), shop.products))


def stream_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute eight-week cohort retention from an event stream."""
    shop = ShopData(spark, data_dir)
    folder = scratch_folder(spark, "retention")
    return replay(shop, lambda: RetentionStream(Journal(spark, folder), shop.users))


def stream_user_search_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each user's search totals and main category from a search stream."""
    shop = ShopData(spark, data_dir)
    folder = scratch_folder(spark, "search-profiles")
    return replay(shop, lambda: SearchProfileStream(Journal(spark, folder)))
