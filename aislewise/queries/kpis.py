"""Active-user and revenue KPI queries."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import activity, journeys, revenue
from aislewise.plans.sql_reports import publish_kpis
from aislewise.sources.schemas import EVENTS, PRODUCTS
from aislewise.sources.scratch import scratch_folder
from aislewise.sources.tables import ShopData


def weekly_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact number of active users per calendar week, oldest week first."""
    return activity.weekly_active_users(ShopData(spark, data_dir).events)


def revenue_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase revenue per product category, highest first."""
    shop = ShopData(spark, data_dir)
    return revenue.revenue_per_category(shop.events, shop.products)


def kpi_sql_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a report of both KPIs, each computed with a plain SQL query and its CTE rewrite."""
    shop = ShopData(spark, data_dir)
    tables = {table.name: shop.read(table) for table in (EVENTS, PRODUCTS)}
    return publish_kpis(spark, tables, scratch_folder(spark, "kpi-report"))


def priced_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue reports' fact table: each purchase with its week, category and price."""
    shop = ShopData(spark, data_dir)
    return revenue.priced_purchases(shop.events, shop.products)


def weekly_kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly users, views, carts, purchases, buyers, revenue and user growth."""
    shop = ShopData(spark, data_dir)
    return activity.weekly_dashboard(shop.events, shop.products)


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact daily, trailing 7-day and trailing 30-day active user counts for every day."""
    return activity.rolling_active_users(ShopData(spark, data_dir).events)


def weekly_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and churned users per week."""
    return activity.growth_accounting(ShopData(spark, data_dir).events)


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by month, country and category, with all subtotals and the grand total."""
    shop = ShopData(spark, data_dir)
    return revenue.revenue_cube(shop.users, shop.products, shop.events)


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's ten best-selling products and their share of its revenue."""
    shop = ShopData(spark, data_dir)
    return revenue.top_products(shop.events, shop.products)


def category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the view, add-to-cart and purchase conversion funnel for each category."""
    shop = ShopData(spark, data_dir)
    return journeys.category_funnel(shop.events, shop.products)
