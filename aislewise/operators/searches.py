"""Search log reports. The log has no primary key, so duplicates count unless stated otherwise."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.calendar import TimeWindow, wall_clock, full_periods_between
from aislewise.functions.planning import with_optimizer_barrier
from aislewise.functions.text import click_count, normalize_query
from aislewise.operators.ranking import top_per_group
from aislewise.sources.schemas import SEARCHES


def between(searches: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the searches from ``start`` to ``end``, inclusive.

    Partitions are pruned when the log is partitioned by ``search_day``.
    """
    if "search_day" in searches.columns:
        searches = searches.filter(
            F.col("search_day").between(start.date(), end.date())
        )
    return searches.filter(
        F.col("search_time").between(wall_clock(start), wall_clock(end))
    )


def filter_recent_searches(searches: DataFrame, window: TimeWindow) -> DataFrame:
    """Filter searches to a trailing time window."""
    return between(searches, window.start, window.end)


def click_count_column(searches: DataFrame) -> Column:
    """Return the click count per search, for either raw or flattened searches."""
    return (
        F.col("clicked_products")
        if "clicked_products" in searches.columns
        else click_count()
    )


def flatten(searches: DataFrame) -> DataFrame:
    """Replace each search's click list with its length, ``clicked_products``."""
    clicks = click_count_column(searches).alias("clicked_products")
    return searches.select("user_id", "search_query", "category", clicks, "search_time")


def get_latest_searches(
    searches: DataFrame, window: TimeWindow, limit: int = 10_000
) -> DataFrame:
    """Return the window's latest searches, flattened. Other columns break ties deterministically.

    A plain sort and limit would send every task's top ``limit`` rows to a single partition. Instead,
    rows are first counted in log-scale age buckets, each 20% wider than the last (about 120 cover a
    month). The counts give a cutoff time, and older rows are filtered out before the sort.
    """
    searches = filter_recent_searches(searches, window)
    age_unit = timedelta(milliseconds=1)
    age = full_periods_between("search_time", wall_clock(window.end), age_unit) + 1
    age_buckets = searches.groupBy(F.floor(F.log(1.2, age))).agg(
        F.count("*"), F.max(age)
    )

    cumulative_rows = 0
    for _, num_rows, max_age in sorted(age_buckets.collect()):
        cumulative_rows += num_rows
        if cumulative_rows >= limit:
            searches = between(searches, window.end - max_age * age_unit, window.end)
            break
    order_cols = [
        F.desc("search_time"),
        "user_id",
        "search_query",
        "category",
        "clicked_products",
    ]
    return flatten(searches).orderBy(*order_cols).limit(limit)


def get_distinct_queries(searches: DataFrame) -> DataFrame:
    """Return the distinct non-null ``search_query`` values, without normalization."""
    return searches.select("search_query").dropna().distinct()


def query_usage(searches: DataFrame) -> DataFrame:
    """Count searches, distinct users and clicks per exact query text."""
    return (
        searches.dropna(subset="search_query")
        .groupBy("search_query")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("user_id").alias("users"),
            F.sum(click_count()).alias("clicks"),
            F.count_if(click_count() == 0).alias("searches_without_click"),
        )
    )


def top_queries(searches: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's most frequent queries and click ratios, ignoring case and spacing."""
    query_stats = (
        searches.select(
            F.coalesce("category", F.lit("unknown")).alias("category"),
            with_optimizer_barrier(normalize_query("search_query")).alias("query"),
            "user_id",
            click_count().alias("clicks"),
        )
        .filter(F.col("query") != "")
        .groupBy("category", "query")
        .agg(
            F.count("*").alias("searches"),
            F.count_distinct("user_id").alias("users"),
            (F.sum("clicks") / F.count("*")).alias("click_ratio"),
        )
    )
    ranked = top_per_group(
        query_stats, ["category"], [F.desc("searches"), "query"], top_n
    )
    return ranked.select(
        "category", "position", "query", "searches", "users", "click_ratio"
    )


def count_duplicates(searches: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct search as ``copies``, treating nulls as equal."""
    return searches.groupBy(*SEARCHES.columns).agg(F.count("*").alias("copies"))
