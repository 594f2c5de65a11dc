"""Sketch-based approximations of reports that need a large shuffle to compute exactly."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import sketches
from aislewise.operators.features import BEHAVIOUR_FEATURES, user_behaviour
from aislewise.queries import AS_OF
from aislewise.queries.search_log import last_30_days
from aislewise.sources.journal import Journal
from aislewise.sources.scratch import scratch_folder
from aislewise.sources.tables import ShopData


def approx_weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly event counts, with active users and buyers estimated to within 5%."""
    return sketches.estimate_weekly_users(ShopData(spark, data_dir).events)


def approx_active_users_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily user sketches per category and roll up to weekly, monthly and all-time reach."""
    shop = ShopData(spark, data_dir)
    daily_sketches = sketches.daily_user_sketches(shop.events, shop.products)
    with Journal(spark, scratch_folder(spark, "sketches")).step(
        "daily sketches"
    ) as step:
        published = step.publish({"daily_user_sketches": daily_sketches})[
            "daily_user_sketches"
        ]
    return sketches.estimate_reach(published)


def approx_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight-week retention table, with active user counts estimated to within 5%."""
    shop = ShopData(spark, data_dir)
    return sketches.estimate_retention(shop.users, shop.events)


def approx_feature_quartiles(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Estimate the quartiles of each behaviour feature, grouping users by main category."""
    users = user_behaviour(last_30_days(ShopData(spark, data_dir), as_of))
    return sketches.estimate_quartiles(users, "main_category", BEHAVIOUR_FEATURES)
