"""Revenue reports. Events have no amount, so a purchase counts as one unit at the current price."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.calendar import (
    calendar_months_between,
    start_of_day,
    month_label,
    month_start,
    week_start,
)
from aislewise.functions.events import PURCHASED, is_type
from aislewise.functions.ratios import percent
from aislewise.operators.joins import join_preaggregated, lookup_join
from aislewise.operators.ranking import sort_report, top_per_group
from aislewise.sources.scratch import materialize


def purchases(events: DataFrame) -> DataFrame:
    """Filter events to purchases."""
    return events.filter(is_type(PURCHASED))


def aggregate_sales(
    events: DataFrame, products: DataFrame, *dimensions: Column
) -> DataFrame:
    """Partially aggregate ``purchases`` and ``revenue`` by product, category and ``dimensions``.

    A grouping key may appear in several rows, so callers must sum the result.
    """
    purchase_events = purchases(events).select("product_id", *dimensions)
    priced = join_preaggregated(
        purchase_events, products, "product_id", count="purchases"
    )
    return priced.withColumn("revenue", F.col("purchases") * F.col("price"))


def revenue_per_category(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return total revenue for each category with a purchase, highest first."""
    revenue = F.sum("revenue").alias("total_revenue")
    totals = aggregate_sales(events, products).groupBy("category").agg(revenue)
    return sort_report(totals, F.desc("total_revenue"), "category")


def weekly_category_revenue(events: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate purchases and revenue by week and category."""
    return (
        aggregate_sales(events, products, week_start("event_time").alias("week"))
        .groupBy("week", "category")
        .agg(
            F.sum("purchases").alias("purchases"),
            F.sum("revenue").alias("total_revenue"),
        )
        .withColumn("week", start_of_day("week"))
    )


def priced_purchases(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per purchase of a known product, with its week, category and price."""
    return lookup_join(purchases(events), products, ["product_id"]).select(
        "event_id",
        "user_id",
        "product_id",
        "event_time",
        start_of_day(week_start("event_time")).alias("week"),
        "category",
        "price",
    )


def top_products(events: DataFrame, products: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each category's most purchased products and their share of total category revenue."""
    product_sales = materialize(
        purchases(events)
        .groupBy("product_id")
        .agg(
            F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers")
        )
        .join(products, "product_id")
        .withColumn("revenue", F.col("purchases") * F.col("price"))
    )
    category_totals = product_sales.groupBy("category").agg(
        F.sum("revenue").alias("category_revenue")
    )
    ranked = top_per_group(
        product_sales, ["category"], [F.desc("purchases"), "product_id"], top_n
    )
    return ranked.join(category_totals, "category").select(
        "category",
        "position",
        "product_id",
        "purchases",
        "buyers",
        "revenue",
        percent(F.col("revenue"), F.col("category_revenue")).alias("share_pct"),
    )


def _monthly_spend(
    users: DataFrame, products: DataFrame, events: DataFrame, *group_cols: str
) -> DataFrame:
    """Aggregate purchases and revenue by buyer, ``month`` and ``group_cols``, then join to users.

    Aggregating before the join reduces even the most active user to a few rows, avoiding skew.
    """
    return (
        priced_purchases(events, products)
        .groupBy("user_id", month_start("event_time").alias("month"), *group_cols)
        .agg(F.count("*").alias("purchases"), F.sum("price").alias("revenue"))
        .join(users, "user_id")
    )


def revenue_cube(users: DataFrame, products: DataFrame, events: DataFrame) -> DataFrame:
    """Aggregate purchases, distinct buyers and revenue by month, country and category.

    All subtotals are included, marked by a null in the rolled-up dimension. ``cube`` with a distinct
    count would shuffle eight copies of every row. Instead, per-buyer subtotals reuse the join's
    partitioning. Each buyer has one country, so counting those rows gives the distinct buyer count.
    """

    def explode_with_subtotal(dimension: Column | str) -> Column:
        return F.explode(F.array(dimension, F.lit(None)))

    total_purchases = F.sum("purchases").alias("purchases")
    total_revenue = F.sum("revenue").alias("revenue")
    return (
        _monthly_spend(users, products, events, "category")
        .withColumn("purchase_month", explode_with_subtotal(month_label("month")))
        .withColumn("category", explode_with_subtotal("category"))
        .groupBy("user_id", "country", "purchase_month", "category")
        .agg(total_purchases, total_revenue)
        .withColumn("country", explode_with_subtotal("country"))
        .groupBy("purchase_month", "country", "category")
        .agg(total_purchases, F.count("*").alias("buyers"), total_revenue)
    )


def cohort_revenue_curve(
    users: DataFrame, products: DataFrame, events: DataFrame
) -> DataFrame:
    """Return cohort revenue by calendar months since signup, with cumulative revenue per signup."""
    cohort = month_label("signup_date").alias("cohort_month")
    signups = users.groupBy(cohort).agg(F.count("*").alias("signups"))
    cumulative_window = Window.partitionBy("cohort_month").orderBy("month_number")
    return (
        _monthly_spend(users, products, events)
        .groupBy(
            cohort,
            calendar_months_between("signup_date", "month").alias("month_number"),
        )
        .agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
        .withColumn("cumulative_revenue", F.sum("revenue").over(cumulative_window))
        .join(signups, "cohort_month")
        .withColumn(
            "revenue_per_signup", F.col("cumulative_revenue") / F.col("signups")
        )
        .drop("signups")
    )
