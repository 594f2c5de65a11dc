"""Derived copies of the events, partitioned and sorted so each main report reads only what it needs.

They act like database indexes. To handle skew, rows are range-partitioned down to the event id
rather than bucketed: a user or product with a third of the events then spans several adjacent
files instead of one oversized bucket.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.calendar import start_of_day, week_start
from aislewise.functions.events import EVENT_TYPES, PURCHASED, is_type
from aislewise.operators.activity import count_weekly_users, user_weeks
from aislewise.operators.cohorts import cohort_retention
from aislewise.operators.ranking import sort_report
from aislewise.operators.revenue import revenue_per_category
from aislewise.session import run_concurrently
from aislewise.sources.journal import HIGH_COMPRESSION_CODEC, Journal, Step
from aislewise.sources.schemas import EVENTS, PRODUCTS, Table

WEEK_USER = Table("events_by_week_user", {**EVENTS.columns, "week": "date"}, ("week",))
TYPE_PRODUCT = Table(
    "events_by_type_product", {**EVENTS.columns, "type_key": "string"}, ("type_key",)
)
PRODUCTS_BY_ID = Table("products_by_id", PRODUCTS.columns)

_COVERED_FOLDERS_KEY = "event folders in the layouts"

# Shuffled rows compress best with numeric columns first, then strings by increasing cardinality.
_SHUFFLE_COLUMNS = ("event_time", "event_id", "event_type", "product_id", "user_id")


def _type_key(event_type: Column) -> Column:
    """Return the partition value for an event type.

    Unknown types are hashed, because directory names do not preserve blanks or case.
    """
    digest = F.concat(F.lit("other-"), F.md5(event_type))
    return F.when(event_type.isin(*EVENT_TYPES), event_type).otherwise(digest)


def _range_partition_and_sort(df: DataFrame, *sort_cols: str) -> DataFrame:
    return df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)


def _write_events(
    step: Step, layout: Table, events: DataFrame, partition_expr: Column, sort_key: str
) -> None:
    """Append events to a layout. The partition column is derived, so it is added after the shuffle."""
    [partition_col], sort_cols = layout.partition_by, (
        sort_key,
        "event_time",
        "event_id",
    )
    partitioned = (
        EVENTS.require(events)
        .select(*_SHUFFLE_COLUMNS)
        .repartitionByRange(partition_expr, *sort_cols)
    )
    step.append(
        layout,
        partitioned.withColumn(partition_col, partition_expr).sortWithinPartitions(
            partition_col, *sort_cols
        ),
        HIGH_COMPRESSION_CODEC,
    )


def write_week_user(step: Step, events: DataFrame) -> None:
    """Append events partitioned by week and sorted by user."""
    _write_events(step, WEEK_USER, events, week_start("event_time"), "user_id")


def write_type_product(step: Step, events: DataFrame) -> None:
    """Append events partitioned by event type and sorted by product."""
    _write_events(
        step, TYPE_PRODUCT, events, _type_key(F.col("event_type")), "product_id"
    )


def write_products_by_id(step: Step, products: DataFrame) -> None:
    """Write the full catalogue sorted by product id."""
    step.replace(PRODUCTS_BY_ID, _range_partition_and_sort(products, "product_id"))


def drop_layouts(step: Step) -> None:
    """Drop the layout tables if they exist, leaving all other tables intact."""
    step.drop(WEEK_USER.name, TYPE_PRODUCT.name, PRODUCTS_BY_ID.name)
    step.notes.pop(_COVERED_FOLDERS_KEY, None)


def rebuild_layouts(step: Step) -> None:
    """Drop and rebuild a store's layouts. Readers see the old ones until the commit."""
    drop_layouts(step)
    extend_layouts(step)


def extend_layouts(step: Step) -> None:
    """Incrementally append the events ingested since the layouts were last written.

    The cost scales with the new events, not the full history. Until the next rebuild, a user's
    events for a week span one contiguous range per increment. If stored events have been replaced
    in the meantime, the layouts are fully rebuilt.
    """
    event_folders = step.folders[EVENTS.name]
    covered_folders = set(step.notes.get(_COVERED_FOLDERS_KEY, ()))
    if not covered_folders or not covered_folders.issubset(event_folders):
        drop_layouts(step)
        covered_folders = set()

    events = step.read_folders(
        EVENTS, [folder for folder in event_folders if folder not in covered_folders]
    )
    run_concurrently(
        step.spark,
        partial(write_week_user, step, events),
        partial(write_type_product, step, events),
        partial(write_products_by_id, step, step.read(PRODUCTS)),
    )
    step.notes[_COVERED_FOLDERS_KEY] = list(event_folders)


class Layouts:
    """Readers and reports backed by the committed layouts."""

    def __init__(self, journal: Journal):
        self._journal = journal

    def by_week(self, monday: date | None = None) -> DataFrame:
        """Read the events with their ``week``; passing a week prunes all other partitions."""
        events = self._journal.read(WEEK_USER)
        return events if monday is None else events.filter(F.col("week") == monday)

    def by_type(self, event_type: str | None = None) -> DataFrame:
        """Read the events; passing an event type prunes all other partitions."""
        events = self._journal.read(TYPE_PRODUCT)
        if event_type is not None:
            events = events.filter(F.col("type_key") == _type_key(F.lit(event_type)))
        return events.drop("type_key")

    @property
    def products(self) -> DataFrame:
        return self._journal.read(PRODUCTS_BY_ID)

    def weekly_active_users(self) -> DataFrame:
        """Count weekly active users. Rows are sorted by user, so most deduplication is map-side."""
        weekly_users = self.by_week().select("week", "user_id").distinct()
        return sort_report(count_weekly_users(weekly_users), "week")

    def cohort_retention(self, users: DataFrame) -> DataFrame:
        """Compute cohort retention. ``week`` is a partition column, so only user ids are read."""
        activity = self.by_week().select(
            "user_id", start_of_day("week").alias("event_time")
        )
        return cohort_retention(users, activity)

    def revenue_per_category(self) -> DataFrame:
        """Compute revenue per category, reading only the product ids of purchase events."""
        return revenue_per_category(self.by_type(PURCHASED), self.products)

    def week_summary(self) -> DataFrame:
        """Return each week's event and user counts, time range and maximum events per user."""
        return (
            self.by_week()
            .groupBy("week", "user_id")
            .agg(
                F.count("*").alias("events"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
            )
            .groupBy("week")
            .agg(
                F.sum("events").alias("events"),
                F.count("*").alias("active_users"),
                F.min("first_time").alias("first_time"),
                F.max("last_time").alias("last_time"),
                F.max("events").alias("busiest_user_events"),
            )
            .withColumn("week", start_of_day("week"))
        )

    def type_summary(self) -> DataFrame:
        """Return the event count, distinct products and total price per event type and category."""
        return (
            self.by_type()
            .groupBy("event_type", "product_id")
            .count()
            .join(self.products, "product_id")
            .groupBy("event_type", "category")
            .agg(
                F.sum("count").alias("events"),
                F.count("*").alias("products"),
                F.sum(F.col("count") * F.col("price")).alias("total_price"),
            )
        )

    def comparison(self) -> DataFrame:
        """Compute the same weekly metrics from each layout; they match when both are up to date.

        Users are counted from bitmasks of their active weeks to avoid shuffling an id once per week.
        """

        def compute_weekly_metrics(
            layout: str, events: DataFrame, week: Column
        ) -> DataFrame:
            activity = events.select("user_id", start_of_day(week).alias("event_time"))
            event_rows = events.select(
                week.alias("week"), "event_type", F.lit(True).alias("is_event")
            )
            combined = event_rows.unionByName(
                user_weeks(activity), allowMissingColumns=True
            )
            metrics = combined.groupBy("week").agg(
                F.count("is_event").alias("events"),
                F.count("user_id").alias("active_users"),
                F.count_if(is_type(PURCHASED)).alias("purchases"),
            )
            labelled = metrics.select(F.lit(layout).alias("layout"), "*")
            return labelled.withColumn("week", start_of_day("week"))

        return compute_weekly_metrics("week_user", self.by_week(), F.col("week")).union(
            compute_weekly_metrics(
                "type_product", self.by_type(), week_start("event_time")
            )
        )
