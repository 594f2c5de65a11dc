"""User journey analysis: funnels, search bursts and purchase attribution.

A window over all of a user's rows needs one shuffle, but would send a shared guest account to a
single task, so it is used only for regular keys. Hot keys are first pre-aggregated by time slot,
and only those aggregates, whose number is bounded by the time range, are sorted per key. Both
paths give exact results.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.calendar import time_slot
from aislewise.functions.events import CARTED, EVENT_TYPES, PURCHASED, VIEWED, is_type
from aislewise.functions.text import click_count
from aislewise.operators.joins import lookup_join, split_hot_keys
from aislewise.operators.revenue import purchases
from aislewise.sources.scratch import materialize, staged

_USER_PRODUCT_KEY = ["user_id", "product_id"]
_FUNNEL_STAGES = ("viewed", "carted", "purchased")


def category_funnel(events: DataFrame, products: DataFrame) -> DataFrame:
    """Count the user-product pairs per category that were viewed, then carted, then purchased.

    Events with equal timestamps count as in order. A pair counts as purchased if a cart event falls
    between its first view and last purchase. The first and last cart events almost always determine
    this; the others are looked up only when those two fall on opposite sides of that interval.
    """

    def get_event_time(event_type: str) -> Column:
        return F.when(is_type(event_type), F.col("event_time"))

    def in_conversion_window(time_col: str) -> Column:
        return F.col(time_col).between(first_view, last_purchase)

    first_view = F.col("first_view")
    last_purchase = F.col("last_purchase")
    is_ambiguous = (F.col("first_cart") < first_view) & (
        F.col("last_cart") > last_purchase
    )
    ambiguous_interval = F.when(
        is_ambiguous, F.struct("user_id", first_view, last_purchase)
    )
    stage_counts = materialize(
        events.filter(F.col("event_type").isin(*EVENT_TYPES))
        .groupBy(*_USER_PRODUCT_KEY)
        .agg(
            F.min(get_event_time(VIEWED)).alias("first_view"),
            F.min(get_event_time(CARTED)).alias("first_cart"),
            F.max(get_event_time(CARTED)).alias("last_cart"),
            F.max(get_event_time(PURCHASED)).alias("last_purchase"),
        )
        .dropna(subset="first_view")
        .groupBy("product_id", ambiguous_interval.alias("doubt"))
        .agg(
            F.count("*").alias("viewed"),
            F.count_if(F.col("last_cart") >= first_view).alias("carted"),
            F.count_if(
                in_conversion_window("first_cart") | in_conversion_window("last_cart")
            ).alias("purchased"),
        )
    )

    cart_events = events.filter(is_type(CARTED)).select(
        "event_id", *_USER_PRODUCT_KEY, "event_time"
    )
    ambiguous_pairs = staged(
        stage_counts.dropna(subset="doubt").select("product_id", "doubt.*")
    )
    confirmed_purchases = (
        lookup_join(cart_events, ambiguous_pairs, _USER_PRODUCT_KEY)
        .filter(in_conversion_window("event_time"))
        .groupBy("product_id")
        .agg(F.count_distinct("user_id").alias("purchased"))
    )
    return (
        stage_counts.drop("doubt")
        .unionByName(confirmed_purchases, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(*(F.sum(stage).alias(stage) for stage in _FUNNEL_STAGES))
        .join(products, "product_id")
        .groupBy("category")
        .agg(*(F.sum(stage).alias(f"{stage}_pairs") for stage in _FUNNEL_STAGES))
        .withColumn("cart_rate", F.col("carted_pairs") / F.col("viewed_pairs"))
        .withColumn("purchase_rate", F.try_divide("purchased_pairs", "carted_pairs"))
    )


def search_bursts(
    searches: DataFrame, max_gap: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Sessionize each user's searches into bursts, splitting at gaps longer than ``max_gap``."""
    intervals = searches.dropna(subset=["user_id", "search_time"]).select(
        "user_id",
        "search_query",
        F.col("search_time").alias("start_time"),
        F.col("search_time").alias("end_time"),
        F.lit(1).alias("searches"),
        click_count().alias("clicks"),
    )
    regular_rows, hot_rows = split_hot_keys(intervals, ["user_id"])
    bursts = _aggregate_bursts(_with_burst_numbers(regular_rows, max_gap))
    if hot_rows is None:
        return bursts
    return bursts.union(
        _aggregate_bursts(_with_burst_numbers_by_slot(hot_rows, max_gap))
    )


def _with_burst_numbers(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("start_time")
    is_same_burst = F.col("start_time") - F.lag("end_time").over(user_window) <= F.lit(
        max_gap
    )
    flagged = intervals.withColumn("opens", F.when(is_same_burst, 0).otherwise(1))
    return flagged.withColumn("burst_number", F.sum("opens").over(user_window)).drop(
        "opens"
    )


def _with_burst_numbers_by_slot(intervals: DataFrame, max_gap: timedelta) -> DataFrame:
    """Number bursts by time slot. Slots are ``max_gap`` wide, so bursts split only between them."""
    slot_key = ["user_id", "slot"]
    query_stats = materialize(
        intervals.withColumn("slot", time_slot("start_time", max_gap))
        .groupBy(*slot_key, "search_query")
        .agg(*_time_range_aggregates(), *_volume_aggregates())
    )
    slots = _with_burst_numbers(
        query_stats.groupBy(*slot_key).agg(*_time_range_aggregates()), max_gap
    )
    return lookup_join(query_stats, slots.select(*slot_key, "burst_number"), slot_key)


def _aggregate_bursts(intervals: DataFrame) -> DataFrame:
    searches, clicks = _volume_aggregates()
    distinct_queries = F.count_distinct("search_query").alias("distinct_queries")
    return intervals.groupBy("user_id", "burst_number").agg(
        *_time_range_aggregates(), searches, distinct_queries, clicks
    )


def _time_range_aggregates() -> tuple[Column, Column]:
    return F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time")


def _volume_aggregates() -> tuple[Column, Column]:
    return F.sum("searches").alias("searches"), F.sum("clicks").alias("clicks")


def attribute_purchases(
    events: DataFrame,
    products: DataFrame,
    searches: DataFrame,
    lookback: timedelta = timedelta(days=7),
) -> DataFrame:
    """Attribute each purchase to the buyer's last search click on the product within ``lookback``.

    Timestamp ties go to the smallest query. This is an as-of join: clicks and purchases are unioned
    into one timeline per user and product, and the latest click is forward-filled, which avoids
    joining each purchase to all of its candidate searches.
    """
    purchase_events = purchases(events).select(
        "event_id", *_USER_PRODUCT_KEY, F.col("event_time").alias("time")
    )
    clicks = searches.dropna(subset=["user_id", "search_query", "search_time"]).select(
        "user_id",
        F.explode("clicked_product_ids").alias("product_id"),
        F.col("search_time").alias("time"),
        "search_query",
    )
    timeline = clicks.unionByName(purchase_events, allowMissingColumns=True).dropna(
        subset="product_id"
    )

    regular_rows, hot_rows = split_hot_keys(timeline, _USER_PRODUCT_KEY)
    matched = _forward_fill_clicks(
        regular_rows.withColumn("click", _click_struct()), _USER_PRODUCT_KEY
    ).drop("search_query")
    if hot_rows is not None:
        matched = matched.unionByName(
            _forward_fill_clicks_by_slot(materialize(hot_rows))
        )
    in_lookback = F.col("time") - F.col("click.search_time") <= F.lit(lookback)
    attributed = matched.filter(in_lookback).select(
        "event_id", *_USER_PRODUCT_KEY, "click.*"
    )
    priced = lookup_join(
        attributed,
        products.select("product_id", "price"),
        ["product_id"],
        probe=purchase_events,
    )
    return priced.select(
        "event_id", *_USER_PRODUCT_KEY, "price", "search_query", "search_time"
    )


def _click_struct() -> Column:
    is_click = F.col("search_query").isNotNull()
    return F.when(
        is_click, F.struct(F.col("time").alias("search_time"), "search_query")
    )


def _forward_fill_clicks(
    timeline: DataFrame, partition_cols: Sequence[str]
) -> DataFrame:
    """Forward-fill ``click`` within each window partition and return only the purchase rows."""
    order_cols = ["time", F.desc_nulls_last("search_query")]
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = timeline.withColumn(
        "click", F.last("click", ignorenulls=True).over(running_window)
    )
    return filled.dropna(subset="event_id")


def _forward_fill_clicks_by_slot(timeline: DataFrame) -> DataFrame:
    """Aggregate by timestamp and forward-fill per hour, starting from the latest earlier click.

    ``timeline`` is read three times, so it should be checkpointed.
    """
    slot_key = [*_USER_PRODUCT_KEY, "slot"]
    time_key = [*_USER_PRODUCT_KEY, "time"]
    by_timestamp = materialize(
        timeline.groupBy(*time_key)
        .agg(
            F.min("search_query").alias("search_query"),
            F.min("event_id").alias("event_id"),
        )
        .withColumns(
            {"click": _click_struct(), "slot": time_slot("time", timedelta(hours=1))}
        )
    )
    preceding_window = (
        Window.partitionBy(*_USER_PRODUCT_KEY)
        .orderBy("slot")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_clicks = (
        by_timestamp.groupBy(*slot_key)
        .agg(F.max("click").alias("click"))
        .withColumn("click", F.max("click").over(preceding_window))
    )
    # Clicks carried over from earlier slots have a null time, so they sort first in their slot.
    matched = _forward_fill_clicks(
        by_timestamp.unionByName(prior_clicks, allowMissingColumns=True), slot_key
    )
    purchase_events = timeline.dropna(subset="event_id").drop("search_query")
    return lookup_join(purchase_events, matched.select(*time_key, "click"), time_key)
