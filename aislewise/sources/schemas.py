"""Schema definitions for all input tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame


class SchemaMismatch(ValueError):
    """Raised when columns or types do not match a table's declared schema."""


@dataclass(frozen=True)
class Table:
    """A table's name, its columns with their Spark types, and its partition columns."""

    name: str
    columns: Mapping[str, str]
    partition_by: tuple[str, ...] = ()

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{column}` {dtype}" for column, dtype in self.columns.items()
        )

    def require(self, df: DataFrame) -> DataFrame:
        """Return ``df`` in declared column order, or raise if its columns or types differ."""
        if sorted(df.dtypes) != sorted(self.columns.items()):
            raise SchemaMismatch(f"{self.name} needs ({self.ddl}) but got {df.dtypes}")
        return df.select(*self.columns)


USERS = Table(
    "shop_users",
    {"user_id": "string", "signup_date": "timestamp_ntz", "country": "string"},
)
PRODUCTS = Table(
    "shop_products", {"product_id": "string", "category": "string", "price": "double"}
)

_EVENT_COLUMNS = {
    "user_id": "string",
    "event_type": "string",
    "product_id": "string",
    "event_time": "timestamp_ntz",
}
EVENTS = Table("shop_events", {"event_id": "bigint", **_EVENT_COLUMNS})

SEARCHES = Table(
    "user_searches",
    {
        "user_id": "string",
        "search_query": "string",
        "clicked_product_ids": "array<string>",
        "search_time": "timestamp_ntz",
        "category": "string",
    },
)
SEARCHES_BY_DAY = Table(
    "searches_by_day", {**SEARCHES.columns, "search_day": "date"}, ("search_day",)
)
TOKEN_VECTORS = Table("token_vectors", {"token": "string", "embedding": "array<float>"})
ENCODER_VOCAB = Table("encoder_vocab", {"piece": "string", "weights": "array<float>"})
ENCODER_WEIGHTS = Table(
    "encoder_weights",
    {"tensor": "string", "shape": "array<bigint>", "weights": "array<float>"},
)

# Feed metadata: a row's sequence number and the daily batch that first delivered it. Rows with the
# same load_seq are duplicates.
DELIVERY = {"load_seq": "bigint", "batch_date": "date"}
INCOMING_USERS = Table("incoming_users", {**DELIVERY, **USERS.columns})
INCOMING_PRODUCTS = Table("incoming_products", {**DELIVERY, **PRODUCTS.columns})
INCOMING_EVENTS = Table("incoming_events", {**DELIVERY, **_EVENT_COLUMNS})
INCOMING_SEARCHES = Table(
    "incoming_searches", {"doc_seq": "bigint", "batch_date": "date", "body": "string"}
)

ALL_TABLES = (
    USERS,
    PRODUCTS,
    EVENTS,
    SEARCHES,
    SEARCHES_BY_DAY,
    TOKEN_VECTORS,
    ENCODER_VOCAB,
    ENCODER_WEIGHTS,
    INCOMING_USERS,
    INCOMING_PRODUCTS,
    INCOMING_EVENTS,
    INCOMING_SEARCHES,
)
