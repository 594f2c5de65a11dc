"""Small shop datasets for tests. All rows are synthetic, including the corrupt documents."""

import json
import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from aislewise.sources.memory import create_local_df
from aislewise.sources.schemas import ALL_TABLES, Table

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<bigint>": pa.list_(pa.int64()),
    "array<float>": pa.list_(pa.float32()),
}

ONE_MICROSECOND = timedelta(microseconds=1)
WORDS = ["lamp", "desk", "café", "чай", "猫砂", "12", "red", "bike", "tent", "mug"]
EDGE_CASE_TEXTS = [
    "",
    " ",
    "  Lamp\t desk ",
    "null",
    "N/A",
    '"',
    '""',
    'say "red", \\ mug\\',
    "two\nlines",
    "dos\r\nlines\r",
    "\n",
    "#12 CAFÉ",
    "café",
    "ЧАЙ 🎁 猫砂",
    "\ufeffbike_tent",
    "lamp " * 1500 + "mug",
]


def parse_time(text: str) -> datetime:
    return datetime.fromisoformat(text)


def create_df(spark: SparkSession, table: Table, rows: Sequence[tuple]) -> DataFrame:
    return create_local_df(spark, rows, table.ddl)


def write_shop(data_dir: Path, **rows_by_table: Sequence[tuple]) -> str:
    """Write all input tables as Parquet and return the directory. Omitted tables are empty."""
    data_dir.mkdir(exist_ok=True)
    for table in ALL_TABLES:
        if not table.partition_by:
            schema = pa.schema(
                {name: _ARROW_TYPES[dtype] for name, dtype in table.columns.items()}
            )
            records = [
                dict(zip(table.columns, row))
                for row in rows_by_table.get(table.name, [])
            ]
            pq.write_table(
                pa.Table.from_pylist(records, schema),
                data_dir / f"{table.name}.parquet",
            )
    return str(data_dir)


def token_vectors(seed: int = 0) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (word, [rng.gauss(0.1, 1) for _ in range(384)]) for word in [*WORDS, "it's", ""]
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with ties, boundary timestamps, nulls, duplicates, unusual text and skew."""
    rng = random.Random(seed)

    def skewed_choice(values: Sequence):
        return values[0] if rng.random() < 1 / 3 else rng.choice(values)

    def inject_nulls(row: Sequence) -> tuple:
        return tuple(None if rng.random() < 0.06 else value for value in row)

    def timestamp_near(base_dates: Sequence[str]) -> datetime:
        hours = rng.choice(
            [0, 0, 0.5, 1, 2.5, 24, 24 * 7, -24 * 7, 24 * rng.randrange(25) + 9]
        )
        return (
            parse_time(skewed_choice(base_dates))
            + timedelta(hours=hours)
            + rng.choice([0, 0, 1, -1]) * ONE_MICROSECOND
        )

    def make_feed(rows: Sequence[tuple]) -> list[tuple]:
        sequence_numbers = [2**55 + 3 * i if i % 2 else i - 7 for i in range(len(rows))]
        feed_rows = [
            (seq, date(2025, 7, rng.randint(1, 3)), *inject_nulls(row))
            for seq, row in zip(sequence_numbers, rows)
        ]
        return feed_rows + [skewed_choice(feed_rows) for _ in rows]

    users = ["guest", "", "U1", *(f"u{i}" for i in range(30))]
    products = [f"p{i}" for i in range(24)]
    new_users = ["n1", "n2", "n3", "u1 "]
    new_products = ["q1", "q2", "P1"]
    categories = ["Toys", "toys", "Toys ", "", "unknown", "Bébé/Kids", "\uffff", "😀"]
    event_types = [
        "viewed",
        *["purchased", "add-to-cart"] * 3,
        "Purchased",
        "purchased ",
        "",
        "a/b=c",
    ]
    # DST starts in New York on 2025-03-09: clocks skip from 02:00 to 03:00.
    event_dates = (
        "2025-06-02 2025-03-09 2025-04-20 2025-06-03 2024-12-30 2025-07-01".split()
    )
    search_dates = (
        "2025-06-02 2025-06-01 2025-07-01 2025-05-02 2025-05-25 2025-06-24".split()
    )

    def make_user(user_id: str) -> tuple:
        signup_time = timestamp_near(["2025-03-02", *event_dates, "1970-01-01"])
        return user_id, signup_time, skewed_choice(["NA", "de", "DE", " DE", ""])

    def make_product(product_id: str) -> tuple:
        return (
            product_id,
            skewed_choice(categories),
            rng.choice([0.0, -2.5, 9.99, 20.0, 1e6]),
        )

    def make_event(user_ids: Sequence[str], product_ids: Sequence[str]) -> tuple:
        return (
            skewed_choice(user_ids),
            skewed_choice(event_types),
            skewed_choice(product_ids),
            timestamp_near(event_dates),
        )

    def make_search() -> tuple:
        query = " ".join(rng.choices([*WORDS, "zzz"], k=rng.randint(1, 3)))
        clicks = [
            skewed_choice([*products, None])
            for _ in range(rng.choice([0, 0, 0, 0, 1, 1, 3]))
        ]
        text = rng.choice(EDGE_CASE_TEXTS) if rng.random() < 0.2 else query
        user_id = users[int(len(users) * rng.random() ** 3)]
        return inject_nulls(
            (
                user_id,
                text,
                clicks,
                timestamp_near(search_dates),
                skewed_choice(categories),
            )
        )

    def make_document(row: tuple) -> str:
        fields = (
            "user_id",
            "search_query",
            "clicked_product_ids",
            "timestamp",
            "category",
        )
        body = json.dumps(
            {"_source": dict(zip(fields, row))}, default=datetime.isoformat
        )
        return body[: rng.randrange(len(body))] if rng.random() < 0.1 else body

    events = [
        make_event(users[:-3] + new_users[:1], products[:-2] + ["q1"])
        for _ in range(1500)
    ]
    searches = [make_search() for _ in range(900)]
    searches += [(None,) * 5, ("mute", None, ["p1"], parse_time("2025-06-10"), None)]
    searches += [
        ("u1", "mug", [], parse_time(day), "Toys")
        for day in ("1969-12-31T23:45", "2037-01-01")
    ]
    return {
        "shop_users": [make_user(user_id) for user_id in users],
        "shop_products": [
            *map(make_product, products[:-3]),
            (products[-3], "Odd", math.nan),
        ],
        "shop_events": [
            (2**40 - 5 * i, *row) for i, row in enumerate(events + events[:50])
        ],
        "user_searches": searches + searches[:40],
        "token_vectors": token_vectors(),
        "incoming_users": make_feed(
            [make_user(skewed_choice(new_users + users[:6])) for _ in range(30)]
        ),
        "incoming_products": make_feed(
            [
                make_product(skewed_choice(new_products + products[:8]))
                for _ in range(30)
            ]
            + [(products[-3], "Odd", math.nan)]
        ),
        "incoming_events": make_feed(
            [make_event(users + new_users, products + new_products) for _ in range(600)]
        ),
        "incoming_searches": [
            (7 * i, date(2025, 7, 1), make_document(row))
            for i, row in enumerate(searches[-200:])
        ],
    }
