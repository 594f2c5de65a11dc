"""Recurring refresh job: load the feeds, rebuild the layouts and publish the KPI reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.plans.layouts import Layouts, extend_layouts, rebuild_layouts
from aislewise.plans.stages import run_stages
from aislewise.plans.store import Delivery, Store, write_delivery
from aislewise.sources.journal import Journal
from aislewise.sources.tables import ShopData


def refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    run_id: str = "first",
    until: str = "reports",
    extend: bool = False,
) -> list[str]:
    """Run the pending stages up to and including ``until``, and return their names.

    Reuse a ``run_id`` to resume an interrupted run, and use a new one for each new delivery.
    The first run also copies the shop tables from ``source_dir`` into a store in ``output_dir``.
    With ``extend``, new events are added to the layouts incrementally, avoiding a full rewrite.
    """
    shop = ShopData(spark, source_dir)
    store = Store.copy_of(shop, output_dir)
    stages = {
        "load": lambda step: write_delivery(step, Delivery.of(shop)),
        "layouts": extend_layouts if extend else rebuild_layouts,
        "reports": lambda step: step.publish(_build_reports(store)),
    }
    return run_stages(store.journal, run_id, stages, until)


def _build_reports(store: Store) -> dict[str, DataFrame]:
    layouts = Layouts(store.journal)
    return {
        "weekly_active_users": layouts.weekly_active_users(),
        "revenue_per_category": layouts.revenue_per_category(),
        "cohort_retention": layouts.cohort_retention(store.users),
    }


def read_published_metrics(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the latest run's three reports as rows of ``report``, ``label`` and ``value``."""
    journal = Journal(spark, output_dir)

    def read_metric(report: str, label: Column, value_col: str) -> DataFrame:
        return journal.table(report).select(
            F.lit(report).alias("report"),
            label.alias("label"),
            F.col(value_col).cast("double").alias("value"),
        )

    cohort_week_label = F.format_string("%s/%d", "cohort_month", "week_number")
    return (
        read_metric(
            "weekly_active_users",
            F.col("week").cast("date").cast("string"),
            "active_users",
        )
        .union(read_metric("revenue_per_category", F.col("category"), "total_revenue"))
        .union(read_metric("cohort_retention", cohort_week_label, "active_users"))
    )
