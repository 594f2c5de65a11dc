"""The persisted product catalogue, and category revenue that is restated when products change."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.constraints import drop_null_rows, deduplicate_feed, has_null
from aislewise.operators.revenue import purchases
from aislewise.plans.merging import StoredTable, upsert_totals, append_new_rows
from aislewise.sources.journal import Step
from aislewise.sources.schemas import DELIVERY, INCOMING_PRODUCTS, PRODUCTS, Table

# ``version`` is the load_seq of a product's source row, or null for the initial catalogue.
# ``action`` records whether the latest merge inserted the product, updated it or left it unchanged.
CATALOGUE = Table(
    "catalogue", {**PRODUCTS.columns, "version": "bigint", "action": "string"}
)
REJECTED = Table("rejected_product_rows", INCOMING_PRODUCTS.columns)
REVENUE = Table(
    "category_revenue",
    {"category": "string", "revenue": "double", "purchases": "bigint"},
)

_UNITS = Table("units_sold", {"product_id": "string", "purchases": "bigint"})
_COUNTED_PURCHASES = Table(
    "counted_purchases", {**DELIVERY, "product_id": "string"}, ("batch_date",)
)


class Catalogue(StoredTable):
    """The latest version of every product, persisted in an output directory."""

    table = CATALOGUE

    def read(self) -> DataFrame:
        return super().read().drop("version")

    def start(self, products: DataFrame) -> None:
        """Write the initial catalogue, unless it is already initialized."""
        if self.is_new:
            with self.journal.step("start") as step:
                _write_initial(step, products)

    def merge(self, feed: DataFrame) -> None:
        """Upsert products from a feed and quarantine rows that contain nulls."""
        with self.journal.step("merge products") as step:
            _upsert_products(step, feed)


class StoredRevenue(StoredTable):
    """Revenue per category, persisted in an output directory together with its catalogue.

    Purchases are valued at the current price, so a price change restates all history. Storing units
    sold per product makes that possible without rescanning historical events.
    """

    table = REVENUE

    def start(self, products: DataFrame, events: DataFrame) -> None:
        """Write the initial revenue from existing events, unless it is already initialized."""
        if self.is_new:
            with self.journal.step("start") as step:
                if not step.has(CATALOGUE):
                    _write_initial(step, products)
                _restate_revenue(step, step.read(CATALOGUE), purchases(events))

    def merge(self, product_feed: DataFrame, event_feed: DataFrame) -> None:
        """Upsert products and add purchases, skipping those with nulls or already counted."""
        valid_purchases = deduplicate_feed(
            purchases(drop_null_rows(event_feed)).select(*_COUNTED_PURCHASES.columns)
        )
        with self.journal.step("merge products and purchases") as step:
            _restate_revenue(
                step,
                _upsert_products(step, product_feed),
                append_new_rows(step, _COUNTED_PURCHASES, valid_purchases),
            )


def _write_initial(step: Step, products: DataFrame) -> None:
    audit_cols = {"version": F.lit(None).cast("bigint"), "action": F.lit("inserted")}
    step.replace(CATALOGUE, products.withColumns(audit_cols))


def _upsert_products(step: Step, feed: DataFrame) -> DataFrame:
    """Upsert each product's latest row without nulls, if it is newer than the stored version."""
    rejected = deduplicate_feed(feed.filter(has_null(feed)))
    step.append(REJECTED, rejected.join(step.read(REJECTED), "load_seq", "left_anti"))

    values = F.struct("category", "price")
    existing = step.read(CATALOGUE).select("product_id", values.alias("old"), "version")
    incoming = (
        drop_null_rows(feed)
        .groupBy("product_id")
        .agg(
            F.max_by(values, "load_seq").alias("new"),
            F.max("load_seq").alias("load_seq"),
        )
    )
    is_stale = F.col("load_seq") <= F.col("version")
    merged_values = F.when(is_stale, F.col("old")).otherwise(F.coalesce("new", "old"))
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(merged_values != F.col("old"), "updated")
        .otherwise("unchanged")
    )
    merged = existing.join(incoming, "product_id", "full").select(
        "product_id",
        merged_values["category"].alias("category"),
        merged_values["price"].alias("price"),
        F.greatest("version", "load_seq").alias("version"),
        action.alias("action"),
    )
    return step.replace(CATALOGUE, merged)


def _restate_revenue(
    step: Step, catalogue: DataFrame, new_purchases: DataFrame
) -> None:
    units_sold = new_purchases.groupBy("product_id").agg(
        F.count("*").alias("purchases")
    )
    revenue = (
        upsert_totals(step, _UNITS, ["product_id"], units_sold)
        .join(catalogue, "product_id")
        .groupBy("category")
        .agg(
            F.sum(F.col("purchases") * F.col("price")).alias("revenue"),
            F.sum("purchases").alias("purchases"),
        )
    )
    step.replace(REVENUE, revenue)
