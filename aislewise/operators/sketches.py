"""Approximate aggregates from mergeable sketches, for when exact distinct counts are too expensive.

Exact counts shuffle one row per user and group. These shuffle one fixed-size sketch per task and
group, regardless of the number of users.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.calendar import day_of, start_of_day, month_start, week_start
from aislewise.functions.events import PURCHASED, is_type
from aislewise.functions.ratios import percent
from aislewise.operators import cohorts
from aislewise.operators.joins import fits_broadcast, lookup_join

# 2**14 HyperLogLog registers take at most 16 KiB and have a standard error of 0.8%, so a 5% error
# is six standard deviations away.
_PRECISION = 14


def _user_hash() -> Column:
    """Hash ``user_id`` before sketching, because HLL sketches ignore empty strings."""
    return F.xxhash64("user_id")


def _approx_distinct(values: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(values, _PRECISION))


def estimate_weekly_users(events: DataFrame) -> DataFrame:
    """Return the exact event count and estimated active users and buyers for each week."""
    return (
        events.groupBy(week_start("event_time").alias("week"))
        .agg(
            F.count("*").alias("events"),
            _approx_distinct(_user_hash()).alias("active_users"),
            _approx_distinct(F.when(is_type(PURCHASED), _user_hash())).alias("buyers"),
        )
        .withColumn("week", start_of_day("week"))
    )


def daily_user_sketches(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return the event count and an HLL sketch of users for each day and product category."""
    activity = events.select(
        "product_id",
        "event_id",
        day_of("event_time").alias("day"),
        _user_hash().alias("user"),
    )
    return (
        lookup_join(activity, products.select("product_id", "category"), ["product_id"])
        .groupBy("day", "category")
        .agg(
            F.count("*").alias("events"),
            F.hll_sketch_agg("user", _PRECISION).alias("users"),
        )
    )


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate weekly, monthly and all-time active users.

    Every period also has a rollup row with a null category, which covers all categories.
    """
    starts = {
        "week": week_start("day"),
        "month": month_start("day"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in starts.items()
    ]
    period_cols = ["grain", "period_start"]
    return (
        sketches.select("*", F.inline(F.array(*periods)))
        .groupingSets(
            [[*period_cols, "category"], period_cols], *period_cols, "category"
        )
        .agg(
            F.sum("events").alias("events"),
            F.hll_sketch_estimate(F.hll_union_agg("users")).alias("active_users"),
        )
    )


def estimate_retention(
    users: DataFrame, events: DataFrame, weeks: int = cohorts.HORIZON_WEEKS
) -> DataFrame:
    """Build the retention table with estimated active users; its keys and cohort sizes are exact.

    If ``users`` can be broadcast, only sketches are shuffled. Otherwise activity must be aggregated
    per user for the join to signups, and counting those rows is cheaper than sketching them.
    """
    if fits_broadcast(users):
        retention_counts = (
            cohorts.assign_week_numbers(
                users, events.withColumn("week", week_start("event_time"))
            )
            .filter(cohorts.in_horizon(weeks))
            .groupBy("cohort_month", "week_number")
            .agg(_approx_distinct(_user_hash()).alias("active_users"))
        )
    else:
        retention_counts = cohorts.count_retention_cells(
            cohorts.retained_weeks(users, events, weeks), weeks
        )
    active_users = F.col("active_users")
    cohort_window = Window.partitionBy("cohort_month")
    week_0_users = F.max(F.when(F.col("week_number") == 0, active_users)).over(
        cohort_window
    )
    return retention_counts.join(cohorts.cohort_sizes(users), "cohort_month").select(
        "cohort_month",
        "week_number",
        "total_users",
        "active_users",
        percent(active_users, week_0_users).alias("retention_pct"),
    )


def estimate_quartiles(
    df: DataFrame, group_col: str, features: Sequence[str]
) -> DataFrame:
    """Estimate quartiles per group and feature, as observed values with at most 0.1% rank error."""
    quartiles = {"q1": 0.25, "median": 0.5, "q3": 0.75}
    estimates = df.groupBy(group_col).agg(
        F.count("*").alias("users"),
        *(
            F.percentile_approx(
                F.col(name).cast("double"), [*quartiles.values()], 1000
            ).alias(name)
            for name in features
        ),
    )
    return estimates.unpivot(
        [group_col, "users"], list(features), "feature", "values"
    ).select(
        group_col,
        "feature",
        "users",
        *(F.col("values")[index].alias(name) for index, name in enumerate(quartiles)),
    )
