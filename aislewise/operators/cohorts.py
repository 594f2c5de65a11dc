"""Weekly retention analysis for signup-month cohorts.

A user's week 0 is the first calendar week that begins at or after their signup. The rest of the
week in which they signed up is week -1 and does not count as retention. Percentages are relative
to the cohort's active users in week 0, not to its signups, and so can exceed 100.

Events are pre-aggregated to each user's active weeks before the join with the users table. This
removes hot keys from the join and makes a count of user-weeks a count of distinct users.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.calendar import (
    first_full_week,
    start_of_day,
    month_label,
    week_start,
    weeks_between,
)
from aislewise.functions.ratios import percent
from aislewise.operators.presence import WEEKS
from aislewise.operators.ranking import sort_report

HORIZON_WEEKS = 8


def in_horizon(num_weeks: int = HORIZON_WEEKS) -> Column:
    """Return whether ``week_number`` is within the first ``num_weeks`` weeks."""
    return F.col("week_number").between(0, num_weeks - 1)


def with_user_cohorts(users: DataFrame) -> DataFrame:
    """Add each user's ``cohort_month`` and ``first_week``, the Monday of their week 0."""
    return users.withColumns(
        {
            "cohort_month": month_label("signup_date"),
            "first_week": first_full_week("signup_date"),
        }
    )


def cohort_sizes(users: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Count the signups in each cohort, including inactive users."""
    return (
        with_user_cohorts(users)
        .groupBy(*group_cols, "cohort_month")
        .agg(F.count("*").alias("total_users"))
    )


def cohort_activation(users: DataFrame, events: DataFrame) -> DataFrame:
    """Count the signups and the users with at least one event in each cohort."""
    active_users = events.select("user_id").distinct().withColumn("seen", F.lit(True))
    return (
        with_user_cohorts(users)
        .join(active_users, "user_id", "left")
        .groupBy("cohort_month")
        .agg(F.count("*").alias("total_users"), F.count("seen").alias("ever_active"))
    )


def assign_week_numbers(users: DataFrame, user_weeks: DataFrame) -> DataFrame:
    """Add cohort and ``week_number`` to (``user_id``, ``week``) rows, dropping unknown users."""
    return _with_week_number(user_weeks.join(with_user_cohorts(users), "user_id"))


def numbered_user_weeks(users: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row per known user and active week, numbered as in ``assign_week_numbers``."""
    user_activity = WEEKS.pack(events).join(with_user_cohorts(users), "user_id")
    return _with_week_number(WEEKS.unpack(user_activity))


def retained_weeks(
    users: DataFrame, events: DataFrame, num_weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Like ``numbered_user_weeks``, but check the bitmasks only for weeks within the horizon."""
    user_activity = WEEKS.pack(events).join(with_user_cohorts(users), "user_id")
    user_weeks = user_activity.withColumn(
        "week_number", F.explode(F.sequence(F.lit(0), F.lit(num_weeks - 1)))
    )
    return user_weeks.filter(
        WEEKS.is_active(F.date_add("first_week", 7 * F.col("week_number")))
    )


def _with_week_number(user_weeks: DataFrame) -> DataFrame:
    return user_weeks.withColumn("week_number", weeks_between("first_week", "week"))


def active_weeks(
    users: DataFrame, events: DataFrame, num_weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Count events per user and active calendar week, including weeks outside the horizon."""
    event_counts = events.groupBy(
        "user_id", week_start("event_time").alias("week")
    ).count()
    return assign_week_numbers(users, event_counts).select(
        "user_id",
        start_of_day("week").alias("activity_week"),
        "cohort_month",
        "week_number",
        in_horizon(num_weeks).alias("in_horizon"),
        F.col("count").alias("events"),
    )


def activity_counts(users: DataFrame, events: DataFrame) -> DataFrame:
    """Count active users per cohort, calendar week and week number.

    Each user is counted once per week, so the counts can be rolled up by either week column. One
    scan of the events therefore serves both the calendar view and the retention view.
    """
    return (
        numbered_user_weeks(users, events)
        .groupBy(
            "cohort_month", start_of_day("week").alias("activity_week"), "week_number"
        )
        .agg(F.count("*").alias("active_users"))
    )


def cohort_activity(users: DataFrame, events: DataFrame) -> DataFrame:
    """Count active users, grouped and sorted by cohort and calendar week, with no horizon."""
    weekly_counts = (
        numbered_user_weeks(users, events)
        .groupBy("cohort_month", start_of_day("week").alias("activity_week"))
        .agg(F.count("*").alias("active_users"))
    )
    return sort_report(weekly_counts, "cohort_month", "activity_week")


def count_retention_cells(
    user_weeks: DataFrame,
    num_weeks: int = HORIZON_WEEKS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count ``assign_week_numbers`` rows per cohort and week number within the horizon."""
    return (
        user_weeks.filter(in_horizon(num_weeks))
        .groupBy(*group_cols, "cohort_month", "week_number")
        .agg(F.count("*").alias("active_users"))
    )


def cohort_retention(
    users: DataFrame, events: DataFrame, num_weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Return active user counts and cohort sizes, grouped and sorted by cohort and week number."""
    weekly_counts = count_retention_cells(
        retained_weeks(users, events, num_weeks), num_weeks
    )
    return sort_report(
        weekly_counts.join(cohort_sizes(users), "cohort_month"),
        "cohort_month",
        "week_number",
    )


def pivot_weeks(
    weekly_counts: DataFrame,
    num_weeks: int = HORIZON_WEEKS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Pivot ``active_users`` into columns ``week_0``, ``week_1``, ..., with 0 for missing weeks."""

    def sum_active_users(week: int) -> Column:
        active_users = F.when(
            F.col("week_number") == week, F.col("active_users")
        ).otherwise(0)
        return F.sum(active_users).alias(f"week_{week}")

    grouped = weekly_counts.filter(in_horizon(num_weeks)).groupBy(
        *group_cols, "cohort_month"
    )
    return grouped.agg(*map(sum_active_users, range(num_weeks)))


def retention_matrix(
    users: DataFrame,
    events: DataFrame,
    num_weeks: int = HORIZON_WEEKS,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Count active users, with a row per cohort active in the horizon and a column per week."""
    user_weeks = retained_weeks(users, events, num_weeks)
    return pivot_weeks(
        user_weeks.withColumn("active_users", F.lit(1)), num_weeks, group_cols
    )


def retention_percentages(matrix: DataFrame) -> DataFrame:
    """Unpivot a retention matrix and add each count as a percentage of its row's week 0."""
    week_cols = [name for name in matrix.columns if name.startswith("week_")]
    id_cols = [name for name in matrix.columns if name not in week_cols]
    exploded_weeks = F.posexplode(F.array(*week_cols)).alias(
        "week_number", "active_users"
    )
    return (
        matrix.select(*id_cols, "week_0", exploded_weeks)
        .withColumn("retention_pct", percent(F.col("active_users"), F.col("week_0")))
        .drop("week_0")
    )


def percentage_matrix(matrix: DataFrame) -> DataFrame:
    """Convert each count in a retention matrix to a percentage of its row's week 0."""
    week_cols = [name for name in matrix.columns if name.startswith("week_")]
    return matrix.withColumns(
        {name: percent(F.col(name), F.col("week_0")) for name in week_cols}
    )


def retention_by(
    users: DataFrame, events: DataFrame, attribute: str, num_weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Break down cohort retention by a user attribute, alongside the cohort's overall rate."""
    percentages = retention_percentages(
        retention_matrix(users, events, num_weeks, [attribute])
    )
    cohort_window = Window.partitionBy("cohort_month")
    week_total = F.sum("active_users").over(
        cohort_window.orderBy("week_number").rangeBetween(0, 0)
    )
    week_0_total = F.sum(F.when(F.col("week_number") == 0, F.col("active_users"))).over(
        cohort_window
    )
    return percentages.join(
        cohort_sizes(users, [attribute]), [attribute, "cohort_month"]
    ).select(
        attribute,
        "cohort_month",
        "week_number",
        "total_users",
        "active_users",
        "retention_pct",
        percent(week_total, week_0_total).alias("cohort_pct"),
    )


def retention_trend(percentages: DataFrame) -> DataFrame:
    """Compute the mean, median and best retention per week number, weighting cohorts equally.

    Cohorts with no active users in week 0 have null percentages and are excluded. Ties for best go
    to the earliest cohort.
    """
    sort_key = F.struct(-F.col("retention_pct"), "cohort_month")
    return (
        percentages.filter(F.col("retention_pct").isNotNull())
        .groupBy("week_number")
        .agg(
            F.count("*").alias("cohorts"),
            F.avg("retention_pct").alias("mean_pct"),
            F.median("retention_pct").alias("median_pct"),
            F.max("retention_pct").alias("best_pct"),
            F.min_by("cohort_month", sort_key).alias("best_cohort"),
        )
    )


def retention_summary(trend: DataFrame, num_weeks: int = HORIZON_WEEKS) -> DataFrame:
    """Return report metrics: 'trend' for each week and 'mean', 'median' and 'best' for the last."""

    def build_metric(metric: str, value_col: str, cohort: Column) -> Column:
        return F.struct(
            F.lit(metric).alias("metric"),
            "week_number",
            cohort.alias("cohort_month"),
            F.col(value_col).alias("value"),
        )

    all_cohorts = F.lit(None).cast("string")
    metrics = F.array(
        build_metric("trend", "mean_pct", all_cohorts),
        build_metric("mean", "mean_pct", all_cohorts),
        build_metric("median", "median_pct", all_cohorts),
        build_metric("best", "best_pct", F.col("best_cohort")),
    )
    is_reported = (F.col("metric") == "trend") | (F.col("week_number") == num_weeks - 1)
    return trend.select(F.inline(metrics)).filter(is_reported)
