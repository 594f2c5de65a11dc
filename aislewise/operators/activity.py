"""Exact weekly and daily active-user counts.

Events are first aggregated per user and period, which Spark does map-side. This leaves at most one
row per user and period, regardless of the user's event volume. Unpartitioned windows run only over
aggregated totals, with one row per week or day.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.calendar import start_of_day, week_start
from aislewise.functions.events import CARTED, PURCHASED, VIEWED, is_type
from aislewise.functions.ratios import percent
from aislewise.operators.presence import DAYS, WEEKS, Grain
from aislewise.operators.ranking import sort_report
from aislewise.operators.revenue import aggregate_sales


def user_weeks(events: DataFrame) -> DataFrame:
    """Return one row per ``user_id`` and active ``week``, identified by its Monday's date."""
    return WEEKS.unpack(WEEKS.pack(events))


def count_weekly_users(active_weeks: DataFrame) -> DataFrame:
    """Count active users per week from the output of ``user_weeks``."""
    counts = active_weeks.groupBy("week").agg(F.count("*").alias("active_users"))
    return counts.withColumn("week", start_of_day("week"))


def weekly_active_users(events: DataFrame) -> DataFrame:
    """Count distinct users with any event per week, oldest first, omitting weeks without events."""
    return sort_report(count_weekly_users(user_weeks(events)), "week")


def weekly_dashboard(events: DataFrame, products: DataFrame) -> DataFrame:
    """Report weekly users, event counts, buyers, revenue and the week-over-week change in users."""
    week = week_start("event_time").alias("week")
    event_types = {"views": VIEWED, "carts": CARTED, "purchases": PURCHASED}
    weekly_usage = (
        events.groupBy(week, "user_id")
        .agg(
            *(
                F.count_if(is_type(event_type)).alias(name)
                for name, event_type in event_types.items()
            )
        )
        .groupBy("week")
        .agg(
            F.count("*").alias("active_users"),
            *(F.sum(name).alias(name) for name in event_types),
            F.count_if(F.col("purchases") > 0).alias("buyers"),
        )
    )
    weekly_revenue = (
        aggregate_sales(events, products, week)
        .groupBy("week")
        .agg(F.sum("revenue").alias("revenue"))
    )

    active_users = F.col("active_users")
    revenue = F.coalesce("revenue", F.lit(0.0))
    prev_week_users = F.max(active_users).over(
        Window.orderBy(F.unix_date("week")).rangeBetween(-7, -7)
    )
    return weekly_usage.join(weekly_revenue, "week", "left").select(
        start_of_day("week").alias("week"),
        "active_users",
        *event_types,
        "buyers",
        revenue.alias("revenue"),
        (revenue / active_users).alias("revenue_per_user"),
        percent(active_users - prev_week_users, prev_week_users).alias(
            "active_change_pct"
        ),
    )


def growth_accounting(events: DataFrame) -> DataFrame:
    """Count new, retained, returning and lost users per week.

    Weeks without events are included if they fall between the first and last active week.
    """
    prev_active_week = F.lag("week").over(Window.partitionBy("user_id").orderBy("week"))
    gap_days = F.col("absence")
    weekly_counts = (
        _user_activity_periods(events, WEEKS)
        .withColumn("absence", F.datediff("week", prev_active_week))
        .groupBy("week")
        .agg(
            F.count("*").alias("active_users"),
            F.count_if(gap_days.isNull()).alias("new_users"),
            F.count_if(gap_days == 7).alias("retained_users"),
            F.count_if(gap_days > 7).alias("returning_users"),
        )
    )
    prev_week_users = F.lag("active_users", default=0).over(Window.orderBy("week"))
    return (
        _fill_missing_dates(weekly_counts, "week", step_days=7)
        .withColumn("lost_users", prev_week_users - F.col("retained_users"))
        .withColumn("week", start_of_day("week"))
    )


def rolling_active_users(
    events: DataFrame, spans: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count distinct users over the trailing ``spans`` days, for each day from first event to last.

    An active day keeps a user counted until the span expires or they are active again. Each
    user-day therefore contributes +1 on its own date and -1 on a later one, and a running sum of
    these deltas gives exact counts without exploding each row into thirty windows. ``stickiness``
    is the shortest span's count divided by the longest span's.
    """
    next_active_day = F.lead("activity_day").over(
        Window.partitionBy("user_id").orderBy("activity_day")
    )
    intervals = (
        _user_activity_periods(events, DAYS)
        .withColumn(
            "gap",
            F.least(F.datediff(next_active_day, "activity_day"), F.lit(max(spans))),
        )
        .groupBy("activity_day", "gap")
        .count()
        .withColumn("span", F.explode(F.lit(list(spans))))
    )
    expiry_date = F.date_add("activity_day", F.least("gap", "span"))
    increment = F.struct("activity_day", F.col("count").alias("change"))
    decrement = F.struct(
        expiry_date.alias("activity_day"), (-F.col("count")).alias("change")
    )
    span_columns = {span: f"users_{span}d" for span in spans}
    daily_deltas = (
        intervals.select("span", F.inline(F.array(increment, decrement)))
        .groupBy("activity_day")
        .agg(
            F.count_if(F.col("change") > 0).alias("entries"),
            *(
                F.sum(
                    F.when(F.col("span") == span, F.col("change")).otherwise(0)
                ).alias(name)
                for span, name in span_columns.items()
            ),
        )
    )

    running_window = Window.orderBy("activity_day").rowsBetween(
        Window.unboundedPreceding, 0
    )
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    last_day = F.max(F.when(F.col("entries") > 0, F.col("activity_day"))).over(
        full_window
    )
    return (
        _fill_missing_dates(daily_deltas, "activity_day", step_days=1)
        .select(
            "activity_day",
            *(
                F.sum(name).over(running_window).alias(name)
                for name in span_columns.values()
            ),
            last_day.alias("last_day"),
        )
        .filter(F.col("activity_day") <= F.col("last_day"))
        .drop("last_day")
        .withColumn(
            "stickiness",
            F.try_divide(span_columns[min(spans)], span_columns[max(spans)]),
        )
    )


def _user_activity_periods(events: DataFrame, grain: Grain) -> DataFrame:
    """Return each user's active periods, repartitioned for per-user windows while still packed."""
    return grain.unpack(grain.pack(events).repartition("user_id"))


def _fill_missing_dates(
    counts: DataFrame, date_column: str, step_days: int
) -> DataFrame:
    """Insert zero-filled rows for missing dates within the range of ``date_column``."""
    next_date = F.lead(date_column).over(Window.orderBy(date_column))
    max_offset = F.coalesce(F.datediff(next_date, date_column) - step_days, F.lit(0))
    offsets = F.sequence(F.lit(0), "last_missing", F.lit(step_days))
    return (
        counts.withColumn("last_missing", max_offset)
        .withColumn("offset", F.explode(offsets))
        .select(
            F.date_add(date_column, F.col("offset")).alias(date_column),
            *(
                F.when(F.col("offset") == 0, F.col(name)).otherwise(0).alias(name)
                for name in counts.columns
                if name != date_column
            ),
        )
    )
