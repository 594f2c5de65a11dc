"""Jobs that build a stored table, update it incrementally and report the changes."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.calendar import TimeWindow, wall_clock
from aislewise.operators.searches import get_distinct_queries
from aislewise.operators.word_vectors import word_encoder
from aislewise.plans.catalogue import Catalogue, StoredRevenue
from aislewise.plans.search_totals import StoredSearchTotals
from aislewise.plans.stored_activity import StoredRetention, StoredWeeklyUsers
from aislewise.plans.vector_cache import VectorCache
from aislewise.queries import AS_OF
from aislewise.sources.scratch import scratch_folder
from aislewise.sources.tables import ShopData


def product_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the product feed into the catalogue and return each product with its merge action."""
    shop = ShopData(spark, data_dir)
    catalogue = Catalogue(spark, scratch_folder(spark, "catalogue"))
    catalogue.start(shop.products)
    catalogue.merge(shop.incoming_products)
    return catalogue.read()


def weekly_active_users_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly active users before and after merging new and late-arriving events."""
    shop = ShopData(spark, data_dir)
    weekly_users = StoredWeeklyUsers(spark, scratch_folder(spark, "weekly-users"))
    weekly_users.start(shop.events)
    before = weekly_users.read().withColumnRenamed("active_users", "users_before")
    weekly_users.merge(shop.incoming_events)
    return before.join(weekly_users.read(), "week", "right").fillna({"users_before": 0})


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per category before and after merging new purchases and catalogue changes."""
    shop = ShopData(spark, data_dir)
    revenue = StoredRevenue(spark, scratch_folder(spark, "revenue"))
    revenue.start(shop.products, shop.events)
    before = revenue.read().select("category", F.col("revenue").alias("earlier"))
    revenue.merge(shop.incoming_products, shop.incoming_events)
    return before.join(revenue.read(), "category", "full").select(
        "category",
        F.zeroifnull("earlier").alias("revenue_before"),
        F.zeroifnull("revenue").alias("revenue_after"),
        F.zeroifnull("purchases").alias("purchases"),
    )


def cohort_retention_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by cohort and week before and after merging the user and event feeds."""
    shop = ShopData(spark, data_dir)
    retention = StoredRetention(spark, scratch_folder(spark, "retention"))
    join_keys = ["cohort_month", "week_number"]
    retention.start(shop.users, shop.events)
    before = retention.read().select(
        *join_keys, F.col("active_users").alias("active_before")
    )
    retention.merge_feeds(shop.incoming_users, shop.incoming_events)
    return before.join(retention.read(), join_keys, "right").fillna(
        {"active_before": 0}
    )


def user_totals_window_advance(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Advance last week's stored 30-day search totals to ``as_of`` and return per-user changes."""
    searches = ShopData(spark, data_dir).searches
    window = TimeWindow(as_of)
    totals = StoredSearchTotals(spark, scratch_folder(spark, "search-totals"))
    totals.advance(searches, window.earlier(7))
    totals.advance(searches, window)
    return totals.changes()


def query_vector_cache_merge(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Cache embeddings of queries older than 30 days, merge in the rest and return L2 norms."""
    shop = ShopData(spark, data_dir)
    cache = VectorCache(
        spark, scratch_folder(spark, "vectors"), word_encoder(shop.token_vectors)
    )
    is_old = F.col("search_time") < wall_clock(TimeWindow(as_of).start)
    cache.merge(get_distinct_queries(shop.searches.filter(is_old)), origin="cached")
    cache.merge(
        get_distinct_queries(shop.searches.filter(~is_old | is_old.isNull())),
        origin="added",
    )
    squared_norm = F.aggregate("embedding", F.lit(0.0), lambda acc, x: acc + x * x)
    return cache.read().select(
        "search_query", "origin", F.sqrt(squared_norm).alias("vector_norm")
    )
