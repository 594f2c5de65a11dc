"""Data quality checks for feeds before loading and for events after loading."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import audits
from aislewise.operators.constraints import deduplicate_feed
from aislewise.sources.schemas import INCOMING_EVENTS, INCOMING_PRODUCTS, INCOMING_USERS
from aislewise.sources.tables import ShopData


def null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each required column of the three feeds."""
    shop = ShopData(spark, data_dir)
    feeds = (INCOMING_USERS, INCOMING_PRODUCTS, INCOMING_EVENTS)
    return audits.null_counts({feed.name: shop.read(feed) for feed in feeds})


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate keys that an unvalidated append would store.

    Incoming events have no id yet, so their duplicate ``load_seq`` values are reported instead.
    """
    shop = ShopData(spark, data_dir)
    users = deduplicate_feed(shop.incoming_users.select("load_seq", "user_id"))
    products = deduplicate_feed(shop.incoming_products.select("load_seq", "product_id"))
    events = shop.incoming_events
    return (
        audits.key_violations("users", "user_id", users, shop.users)
        .union(audits.key_violations("products", "product_id", products, shop.products))
        .union(
            audits.key_violations("events", "load_seq", events, stored=events.limit(0))
        )
    )


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming events referencing a user or product that will not exist after the load."""
    shop = ShopData(spark, data_dir)
    events = shop.incoming_events
    return audits.unknown_keys(
        events, "user_id", shop.users, shop.incoming_users
    ).union(
        audits.unknown_keys(events, "product_id", shop.products, shop.incoming_products)
    )


def event_convention_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events per week that have an unknown type, predate signup or are duplicates."""
    shop = ShopData(spark, data_dir)
    return audits.convention_breaches(shop.users, shop.events)
