"""Retention and revenue queries for signup cohorts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import churn, cohorts, revenue
from aislewise.plans.cohort_report import publish_cohort_report
from aislewise.queries import AS_OF
from aislewise.sources.scratch import scratch_folder
from aislewise.sources.tables import ShopData


def cohort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cohort analysis; return the retention trend and the week-7 mean, median and best."""
    shop = ShopData(spark, data_dir)
    tables = publish_cohort_report(
        shop.users, shop.events, scratch_folder(spark, "cohort-report")
    )
    return tables["retention_summary"]


def user_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user with their signup cohort and the Monday that starts their week 0."""
    return cohorts.with_user_cohorts(ShopData(spark, data_dir).users)


def user_active_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's active weeks with cohort, week number and event count."""
    shop = ShopData(spark, data_dir)
    return cohorts.active_weeks(shop.users, shop.events)


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each month's signups and how many of them were ever active."""
    shop = ShopData(spark, data_dir)
    return cohorts.cohort_activation(shop.users, shop.events)


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active users, grouped and sorted by cohort and calendar week."""
    shop = ShopData(spark, data_dir)
    return cohorts.cohort_activity(shop.users, shop.events)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active users and cohort size for the first eight weeks, sorted by cohort and week."""
    shop = ShopData(spark, data_dir)
    return cohorts.cohort_retention(shop.users, shop.events)


def retention_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot active user counts into a cohort-by-week matrix, filling gaps with zero."""
    shop = ShopData(spark, data_dir)
    return cohorts.retention_matrix(shop.users, shop.events)


def retention_percentages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's weekly users as a percentage of week 0, for heatmaps and curves."""
    return cohorts.retention_percentages(retention_matrix(spark, data_dir))


def retention_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean and median retention and the best cohort for each of the first eight weeks."""
    return cohorts.retention_trend(retention_percentages(spark, data_dir))


def retention_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retention by cohort and country, alongside the cohort's overall retention."""
    shop = ShopData(spark, data_dir)
    return cohorts.retention_by(shop.users, shop.events, "country")


def retention_from_signup(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return retention by week since each user's signup timestamp, using complete weeks only."""
    shop = ShopData(spark, data_dir)
    return churn.retention_from_signup(shop.users, shop.events, as_of)


def weekly_churn_hazard(
    spark: SparkSession, data_dir: str, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the churn hazard rate and survival probability for each of the first eight weeks."""
    shop = ShopData(spark, data_dir)
    return churn.churn_hazard(shop.users, shop.events, as_of)


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's monthly revenue and cumulative revenue per signup."""
    shop = ShopData(spark, data_dir)
    return revenue.cohort_revenue_curve(shop.users, shop.products, shop.events)
