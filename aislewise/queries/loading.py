"""Store loading and event layout jobs, each run on a fresh copy of the shop tables."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.audits import column_profile, replacement_counts
from aislewise.plans import event_load, layouts
from aislewise.plans.layouts import Layouts
from aislewise.plans.refresh import read_published_metrics, refresh
from aislewise.plans.store import ENTITIES, EVENT, PRODUCT, USER, Delivery, Store
from aislewise.sources.journal import Journal, Step
from aislewise.sources.scratch import scratch_folder
from aislewise.sources.tables import ShopData


def _union_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    tagged_dfs = (
        df.select(F.lit(name).alias("table_name"), "*") for name, df in tables.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def store_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the store's initial load twice to exercise idempotency, then profile its columns."""
    shop = ShopData(spark, data_dir)
    store_dir = scratch_folder(spark, "store")
    Store.copy_of(shop, store_dir)
    return column_profile(Store.copy_of(shop, store_dir).tables())


def _store_with_feeds(shop: ShopData) -> Store:
    store = Store.copy_of(shop, scratch_folder(shop.spark, "store"))
    store.append(Delivery.of(shop))
    return store


def store_bulk_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the three feeds with constraints enforced and return each feed row's outcome."""
    store = _store_with_feeds(ShopData(spark, data_dir))
    outcomes = {
        entity.feed.name: store.outcomes(entity).select("load_seq", "outcome")
        for entity in ENTITIES
    }
    return _union_tables(outcomes)


def event_id_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feeds and return the new events, whose ids continue the sequence without gaps."""
    new_events = _store_with_feeds(ShopData(spark, data_dir)).appended(EVENT)
    return new_events.select(
        "event_id", "load_seq", "user_id", "event_type", "product_id", "event_time"
    )


def quarantine_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events before the users and products they reference, then retry quarantined events.

    Returns event counts by initial and final outcome.
    """
    shop = ShopData(spark, data_dir)
    store = Store(spark, scratch_folder(spark, "store"))
    store.load(shop.users, shop.products)
    store.append(Delivery(events=shop.incoming_events))
    initial_df = store.outcomes(EVENT).select(
        "load_seq", F.col("outcome").alias("first_outcome")
    )

    store.append(Delivery(shop.incoming_users, shop.incoming_products))
    store.retry_rejected_events()
    joined_df = initial_df.join(store.outcomes(EVENT), "load_seq")
    return joined_df.groupBy("first_outcome", "outcome").agg(
        F.count("*").alias("events")
    )


def store_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the store with the feeds and count each table's rows before and after.

    ``distinct_keys`` counts product ids in the products table and user ids in the other two.
    """
    shop = ShopData(spark, data_dir)
    store = Store.copy_of(shop, scratch_folder(spark, "store"))
    before = store.tables()
    store.reload(Delivery.of(shop))
    after = store.tables()
    counts = {
        entity.name: replacement_counts(
            before[entity.table.name],
            after[entity.table.name],
            store.rejected(entity),
            key,
        )
        for entity, key in (
            (USER, "user_id"),
            (PRODUCT, "product_id"),
            (EVENT, "user_id"),
        )
    }
    return _union_tables(counts)


def create_store_without_events(shop: ShopData) -> str:
    """Create a store with only the existing and incoming users and products; return its path."""
    store_dir = scratch_folder(shop.spark, "store")
    store = Store(shop.spark, store_dir)
    store.load(shop.users, shop.products)
    store.append(Delivery(shop.incoming_users, shop.incoming_products))
    return store_dir


def event_load_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash in the daily event load and report each batch after recovery.

    The first run stops halfway with a batch written but uncommitted; a second run finishes.
    """
    shop = ShopData(spark, data_dir)
    store_dir = create_store_without_events(shop)
    feed = shop.incoming_events

    interrupted_store = Store(spark, store_dir)
    batches = event_load.pending_batches(interrupted_store, feed)
    for batch_index, batch in enumerate(batches):
        step = event_load.write_batch(interrupted_store, batch)
        if batch_index == len(batches) // 2:
            break
        step.commit()

    restarted_store = Store(spark, store_dir)
    event_load.load_batches(restarted_store, feed)
    return event_load.batch_report(restarted_store, feed)


def layout_week_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events in the week/user layout and summarise that layout by week."""
    journal = Journal(spark, scratch_folder(spark, "layouts"))
    with journal.step("arrange by week and user") as step:
        layouts.write_week_user(step, ShopData(spark, data_dir).events)
    return Layouts(journal).week_summary()


def layout_type_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events in the type/product layout and summarise that layout by type and category."""
    shop = ShopData(spark, data_dir)
    journal = Journal(spark, scratch_folder(spark, "layouts"))
    with journal.step("arrange by type and product") as step:
        layouts.write_type_product(step, shop.events)
        layouts.write_products_by_id(step, shop.products)
    return Layouts(journal).type_summary()


def _compare_layouts_after_append(
    shop: ShopData, update_fn: Callable[[Step], None]
) -> DataFrame:
    """Build the layouts, append events in trusted mode, then update and compare layouts by week."""
    store = Store(shop.spark, scratch_folder(shop.spark, "store"))
    store.load(events=shop.events)
    with store.journal.step("build the layouts") as step:
        layouts.rebuild_layouts(step)
    store.append(Delivery(events=shop.incoming_events, trusted=True))
    with store.journal.step("bring the layouts up to date") as step:
        update_fn(step)
    return Layouts(store.journal).comparison()


def layout_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and rebuild both layouts after appending events and return their weekly metrics."""
    return _compare_layouts_after_append(
        ShopData(spark, data_dir), layouts.rebuild_layouts
    )


def layout_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append only newly loaded events to both layouts; the weekly metrics match a full rebuild."""
    return _compare_layouts_after_append(
        ShopData(spark, data_dir), layouts.extend_layouts
    )


def analytics_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh through the load step, resume it and return the published metrics."""
    output_dir = scratch_folder(spark, "refresh")
    refresh(spark, data_dir, output_dir, until="load")
    refresh(spark, data_dir, output_dir)
    return read_published_metrics(spark, output_dir)
