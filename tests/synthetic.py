"""Synthetic shop data at any scale, for tests and benchmarks.

Every value is derived from a hash of the seed and the row key, so the same arguments produce the
same rows on any cluster. Activity can be generated for synthetic or real users.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.calendar import TimeWindow, wall_clock, full_periods_between
from aislewise.functions.draws import uniform
from aislewise.functions.events import CARTED, PURCHASED, VIEWED
from aislewise.functions.text import words
from aislewise.operators.ranking import with_running_total
from aislewise.sources.memory import create_local_df
from aislewise.sources.schemas import EVENTS, SEARCHES
from aislewise.sources.scratch import materialize

HISTORY_DAYS = 365

# Minimum and maximum price per product category.
PRICE_RANGES = {
    "Electronics": (50, 2000),
    "Clothing": (20, 200),
    "Home & Kitchen": (30, 500),
    "Books": (10, 100),
    "Sports": (25, 300),
    "Beauty": (15, 150),
    "Toys": (10, 100),
    "Food": (5, 50),
}

# Probability of each event type.
EVENT_MIX = {VIEWED: 0.7, CARTED: 0.2, PURCHASED: 0.1}

# Probability distribution of a user's event count per active day.
DAILY_RATES = {0: 0.4, 3: 0.3, 5: 0.2, 10: 0.1}

# Probability of churning permanently at the start of each week after signup.
WEEKLY_CHURN = (0.0, 0.1, 0.15, 0.2, 0.25, 0.3, 0.35, 0.4)

COUNTRIES = (
    "AR",
    "AU",
    "BR",
    "CA",
    "DE",
    "ES",
    "FR",
    "GB",
    "IN",
    "JP",
    "MA",
    "MX",
    "NG",
    "US",
)

# Synthetic search queries per category.
SEARCH_PHRASES = {
    "Electronics": (
        "usb charger",
        "4k monitor",
        "mesh router",
        "action camera",
        "e-reader",
    ),
    "Clothing": (
        "wool scarf",
        "linen blazer",
        "rain coat",
        "leather belt",
        "hiking socks",
    ),
    "Home & Kitchen": (
        "cast iron pan",
        "floor lamp",
        "bread knife",
        "bath towel",
        "tea kettle",
    ),
    "Books": (
        "travel guide",
        "crime paperback",
        "poetry anthology",
        "world atlas",
        "memoir",
    ),
    "Sports": (
        "tennis racket",
        "bike helmet",
        "swim goggles",
        "jump rope",
        "climbing chalk",
    ),
}


def uniform_int(draw: Column, limit: Column | int) -> Column:
    """Map a uniform draw to an integer from 0 to ``limit`` - 1."""
    return F.floor(draw * limit)


def choice(draw: Column, values: Sequence) -> Column:
    """Map a uniform draw to one of ``values`` with equal probability."""
    return F.lit(list(values))[uniform_int(draw, len(values))]


def weighted_choice(draw: Column, probabilities: Mapping) -> Column:
    """Map a uniform draw to a key of ``probabilities``, whose values must sum to 1."""
    *thresholds, (last_value, _) = zip(
        probabilities, accumulate(probabilities.values())
    )
    return F.coalesce(
        *(F.when(draw < limit, value) for value, limit in thresholds), F.lit(last_value)
    )


def generate_users(
    spark: SparkSession, count: int, as_of: datetime, seed: int = 0
) -> DataFrame:
    """Generate users with UUID-formatted IDs and signups uniform over the year before ``as_of``."""
    digest = F.md5(F.format_string(f"{seed}/user/%d", "id"))
    window = TimeWindow(as_of, HISTORY_DAYS)
    signup_time = _uniform_timestamp(
        uniform(seed, "signup", "id"), wall_clock(window.start), window.end
    )
    return spark.range(count).select(
        F.regexp_replace(
            digest, "(.{8})(.{4})(.{4})(.{4})(.+)", "$1-$2-$3-$4-$5"
        ).alias("user_id"),
        signup_time.alias("signup_date"),
        choice(uniform(seed, "country", "id"), COUNTRIES).alias("country"),
    )


def generate_products(spark: SparkSession, count: int, seed: int = 0) -> DataFrame:
    """Generate products by uniformly sampling a category and a price within its range."""
    category_draw = uniform(seed, "category", "id")
    low, high = (
        choice(category_draw, bounds) for bounds in zip(*PRICE_RANGES.values())
    )
    return spark.range(count).select(
        F.format_string("P%08x", "id").alias("product_id"),
        choice(category_draw, list(PRICE_RANGES)).alias("category"),
        F.round(low + (high - low) * uniform(seed, "price", "id"), 2).alias("price"),
    )


def generate_events(
    users: DataFrame,
    products: DataFrame,
    as_of: datetime,
    per_user: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Generate events by uniformly sampling a user, a product and a time since signup.

    Users average ``per_user`` events each, none more than a year before ``as_of``.
    """
    indexed_users, user_count = _with_ordinals(
        users.filter(F.col("signup_date") <= wall_clock(as_of)), "user_id"
    )
    start_time = F.greatest(
        "signup_date", wall_clock(TimeWindow(as_of, HISTORY_DAYS).start)
    )
    visits = (
        users.sparkSession.range(1, user_count * per_user + 1)
        .toDF("event_id")
        .withColumn(
            "ordinal", uniform_int(uniform(seed, "user", "event_id"), user_count)
        )
        .join(indexed_users, "ordinal")
        .withColumn(
            "event_time",
            _uniform_timestamp(uniform(seed, "time", "event_id"), start_time, as_of),
        )
    )
    return _visits_to_events(visits, products, seed)


def generate_churn_events(
    users: DataFrame, products: DataFrame, as_of: datetime, seed: int = 0
) -> DataFrame:
    """Generate events at each user's daily rate until they churn, for at most eight weeks.

    Weeks and days are measured from the signup timestamp. The day containing ``as_of`` is the last
    one and is generated in full, so events may occur up to a day after ``as_of``.
    """
    churn_flags = [
        uniform(seed, f"churn {w}", "user_id") < p for w, p in enumerate(WEEKLY_CHURN)
    ]
    retained_weeks = F.array_position(F.array(*churn_flags, F.lit(True)), True) - 1
    tenure_days = (
        full_periods_between("signup_date", wall_clock(as_of), timedelta(days=1)) + 1
    )
    event_count = F.col("rate") * F.col("days")
    active_users = materialize(
        users.filter(F.col("signup_date") <= wall_clock(as_of))
        .withColumn(
            "rate", weighted_choice(uniform(seed, "rate", "user_id"), DAILY_RATES)
        )
        .withColumn("days", F.least(7 * retained_weeks, tenure_days))
        .filter(event_count > 0)
        .withColumn("shuffled", F.xxhash64("user_id"))
    )

    week_start_day = 7 * F.floor(F.col("turn") / (7 * F.col("rate")))
    minutes_in_week = 1440 * F.least(F.col("days") - week_start_day, F.lit(7))
    minute_offset = 1440 * week_start_day + uniform_int(
        uniform(seed, "time", "event_id"), minutes_in_week
    )
    visits = (
        with_running_total(
            active_users, "last_id", event_count, ["shuffled", "user_id"]
        )
        .withColumn("turn", F.explode(F.sequence(F.lit(0), event_count - 1)))
        .withColumn("event_id", F.col("last_id") - event_count + 1 + F.col("turn"))
        .withColumn(
            "event_time",
            F.col("signup_date") + minute_offset * F.lit(timedelta(minutes=1)),
        )
    )
    return _visits_to_events(visits, products, seed)


def generate_searches(
    users: DataFrame, window: TimeWindow, num_bursts: int = 10, seed: int = 0
) -> DataFrame:
    """Generate per-user bursts of 1-3 searches in one category, with up to three clicks each.

    Timestamps are uniform over the window. Clicked IDs are arbitrary, not actual product IDs.
    """
    burst_keys = ("user_id", "burst")
    search_keys = ("user_id", "burst", "search")
    category_draw = uniform(seed, "topic", *burst_keys)
    phrase_draw = uniform(seed, "phrase", *search_keys)
    phrases = F.array(
        *(choice(phrase_draw, options) for options in SEARCH_PHRASES.values())
    )
    numeric_ids = (
        uniform_int(uniform(seed, f"click {i}", *search_keys), 16**8) for i in range(3)
    )
    product_ids = F.array(
        *(F.format_string("P%08x", numeric_id) for numeric_id in numeric_ids)
    )
    click_count = uniform_int(uniform(seed, "clicks", *search_keys), 4)
    last_search_index = uniform_int(uniform(seed, "size", *burst_keys), 3)
    search_time = _uniform_timestamp(
        uniform(seed, "time", *search_keys), wall_clock(window.start), window.end
    )
    return (
        users.select(
            "user_id", F.explode(F.lit(list(range(num_bursts)))).alias("burst")
        )
        .withColumn("search", F.explode(F.sequence(F.lit(0), last_search_index)))
        .withColumns(
            {
                "search_query": phrases[
                    uniform_int(category_draw, len(SEARCH_PHRASES))
                ],
                "clicked_product_ids": F.slice(product_ids, 1, click_count),
                "search_time": search_time,
                "category": choice(category_draw, list(SEARCH_PHRASES)),
            }
        )
        .select(*SEARCHES.columns)
    )


def generate_token_vectors(
    spark: SparkSession, dimensions: int = 384, seed: int = 0
) -> DataFrame:
    """Generate an embedding for each token in the search phrases, clustered by category."""
    texts = (
        (category, " ".join(phrases)) for category, phrases in SEARCH_PHRASES.items()
    )

    def embedding_element(index: Column) -> Column:
        category_draw = uniform(seed, "theme", "category", index)
        token_draw = uniform(seed, "word", "token", index)
        return (2 * category_draw + token_draw - 1.5).cast("float")

    indices = F.sequence(F.lit(1), F.lit(dimensions))
    return (
        create_local_df(spark, texts, "category string, text string")
        .select("category", F.explode(words("text")).alias("token"))
        .groupBy("token")
        .agg(F.min("category").alias("category"))
        .select("token", F.transform(indices, embedding_element).alias("embedding"))
    )


def _uniform_timestamp(draw: Column, start: Column, end: datetime) -> Column:
    return start + (wall_clock(end) - start) * draw


def _with_ordinals(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return ``df`` with a zero-based ``ordinal`` determined only by its keys, and its row count."""
    hashed_df = materialize(df.withColumn("shuffled", F.xxhash64(key)))
    indexed_df = with_running_total(hashed_df, "ordinal", F.lit(1), ["shuffled", key])
    return (
        indexed_df.select(*df.columns, (F.col("ordinal") - 1).alias("ordinal")),
        hashed_df.count(),
    )


def _visits_to_events(visits: DataFrame, products: DataFrame, seed: int) -> DataFrame:
    """Add an event type and a uniformly sampled product to each (event ID, user, time) row."""
    indexed_products, product_count = _with_ordinals(
        products.select("product_id"), "product_id"
    )
    return (
        visits.withColumn(
            "ordinal", uniform_int(uniform(seed, "product", "event_id"), product_count)
        )
        .join(indexed_products, "ordinal")
        .withColumn(
            "event_type", weighted_choice(uniform(seed, "type", "event_id"), EVENT_MIX)
        )
        .select(*EVENTS.columns)
    )
