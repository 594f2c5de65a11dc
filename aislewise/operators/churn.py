"""Retention and churn by weeks elapsed since each user's signup timestamp."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.calendar import wall_clock, week_start, full_periods_between
from aislewise.functions.ratios import percent
from aislewise.operators.cohorts import HORIZON_WEEKS, with_user_cohorts


def _weeks_since_signup(timestamp: Column | str) -> Column:
    return full_periods_between("signup_date", timestamp, timedelta(weeks=1)).cast(
        "int"
    )


def retention_from_signup(
    users: DataFrame, events: DataFrame, as_of: datetime, weeks: int = HORIZON_WEEKS
) -> DataFrame:
    """Compute each cohort's retention for every week since signup that is complete by ``as_of``.

    A calendar week overlaps at most two of a user's signup-relative weeks, so its first and last
    events determine in which of them the user was active. Only those two timestamps are joined to
    the users.
    """
    completed_weeks = F.least(_weeks_since_signup(wall_clock(as_of)), F.lit(weeks))
    cohort_users = (
        with_user_cohorts(users)
        .withColumn("completed", completed_weeks)
        .filter(F.col("completed") > 0)
    )
    eligible_counts = (
        cohort_users.withColumn(
            "week_number", F.explode(F.sequence(F.lit(0), F.col("completed") - 1))
        )
        .groupBy("cohort_month", "week_number")
        .agg(F.count("*").alias("eligible_users"))
    )
    active_counts = (
        events.groupBy("user_id", week_start("event_time"))
        .agg(F.array(F.min("event_time"), F.max("event_time")).alias("times"))
        .join(cohort_users, "user_id")
        .withColumn("time", F.explode("times"))
        .withColumn("week_number", _weeks_since_signup("time"))
        .filter(F.col("time") >= F.col("signup_date"))
        .filter(F.col("week_number") < F.col("completed"))
        .groupBy("cohort_month", "week_number")
        .agg(F.count_distinct("user_id").alias("active_users"))
    )
    return (
        eligible_counts.join(active_counts, ["cohort_month", "week_number"], "left")
        .fillna({"active_users": 0})
        .withColumn(
            "retention_pct", percent(F.col("active_users"), F.col("eligible_users"))
        )
    )


def churn_hazard(
    users: DataFrame,
    events: DataFrame,
    as_of: datetime,
    weeks: int = HORIZON_WEEKS,
    inactivity_days: int = 28,
) -> DataFrame:
    """Estimate the Kaplan-Meier hazard and survival for each of the first weeks since signup.

    After ``inactivity_days`` without an event, a user counts as churned in the week of their latest
    event. More recently active users may still return, so they are right-censored: they count as at
    risk but never as churned.
    """
    last_activity = (
        events.filter(F.col("event_time") < wall_clock(as_of))
        .groupBy("user_id")
        .agg(F.max("event_time").alias("last_seen"))
        .join(users, "user_id")
        .filter(F.col("last_seen") >= F.col("signup_date"))
        .withColumn("last_week", _weeks_since_signup("last_seen"))
    )
    is_churned = F.col("last_seen") < wall_clock(
        as_of - timedelta(days=inactivity_days)
    )
    weeks_at_risk = F.sequence(F.lit(0), F.least("last_week", F.lit(weeks - 1)))
    return (
        last_activity.withColumn("week_number", F.explode(weeks_at_risk))
        .groupBy("week_number")
        .agg(
            F.count("*").alias("at_risk"),
            F.count_if(is_churned & (F.col("week_number") == F.col("last_week"))).alias(
                "churned"
            ),
        )
        .withColumn("hazard", F.col("churned") / F.col("at_risk"))
        .withColumn(
            "survival",
            F.product(1 - F.col("hazard")).over(Window.orderBy("week_number")),
        )
    )
