"""Per-user search behaviour features. Searches with a null ``user_id`` are excluded."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.searches import click_count_column

BEHAVIOUR_FEATURES = ("search_count", "click_count", "search_click_ratio")
UNKNOWN_CATEGORY = "unknown"


def user_totals(searches: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each user's search count, click count and click ratio, followed by ``extra_aggs``.

    Only rows with a query count as searches, but clicks are counted on all rows. The ratio can
    exceed 1 and is null for users with no queries. Also supports streaming DataFrames.
    """
    totals = _behaviour_columns(
        F.count("search_query"), F.sum(click_count_column(searches))
    )
    return (
        searches.dropna(subset="user_id").groupBy("user_id").agg(*totals, *extra_aggs)
    )


def main_category() -> Column:
    """Return an aggregate for the most searched category, breaking ties by the smallest value."""
    top_category = F.mode("category", deterministic=True)
    return F.coalesce(top_category, F.lit(UNKNOWN_CATEGORY)).alias("main_category")


def category_profiles(searches: DataFrame) -> DataFrame:
    """Return ``user_totals`` with ``category_counts`` sorted by category, and the main category."""
    by_category = searches.dropna(subset="user_id").groupBy("user_id", "category")
    return _aggregate_profiles(
        by_category.agg(*_category_aggregates(searches, F.lit(True)))
    )


def word_profiles(searches: DataFrame, tokens_col: str) -> DataFrame:
    """Compute ``category_profiles`` and each user's ``word_weights`` in one pass, without a join.

    Each search splits a weight of 1 evenly across the tokens in ``tokens_col``. Weights are summed
    per ``token`` and sorted by token, so the array length is bounded by the vocabulary size.
    """
    # Explode each search into one null-token row, used to count the search, plus a row per token.
    tokens = F.array_prepend(F.coalesce(tokens_col, F.array()), None)
    exploded = searches.dropna(subset="user_id").withColumn("token", F.explode(tokens))
    is_search = F.col("token").isNull()
    category = F.when(is_search, F.col("category")).alias("category")
    weight = F.sum(F.try_divide(F.lit(1), F.array_size(tokens_col))).alias("weight")
    subtotals = exploded.groupBy("user_id", category, "token").agg(
        weight, *_category_aggregates(exploded, is_search)
    )
    weights = F.collect_list(F.when(~is_search, F.struct("token", "weight")))
    return _aggregate_profiles(subtotals, F.sort_array(weights).alias("word_weights"))


def user_behaviour(searches: DataFrame) -> DataFrame:
    """Return the totals and main category for each user with at least one query."""
    return user_totals(searches, main_category()).filter(F.col("search_count") > 0)


def _category_aggregates(df: DataFrame, is_search: Column) -> list[Column]:
    return [
        F.count_if(is_search).alias("searches"),
        F.count(F.when(is_search, F.col("search_query"))).alias("queries"),
        F.sum(F.when(is_search, click_count_column(df))).alias("clicks"),
    ]


def _aggregate_profiles(subtotals: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Roll up per-user, per-category ``_category_aggregates`` to one row per user."""
    has_category = F.col("category").isNotNull()
    category_counts = F.collect_list(
        F.when(has_category, F.struct("category", "searches"))
    )
    top_category = F.min(
        F.when(has_category, F.struct((-F.col("searches")).alias("rank"), "category"))
    )
    return subtotals.groupBy("user_id").agg(
        *_behaviour_columns(F.sum("queries"), F.sum("clicks")),
        F.sort_array(category_counts).alias("category_counts"),
        F.coalesce(top_category["category"], F.lit(UNKNOWN_CATEGORY)).alias(
            "main_category"
        ),
        *extra_aggs,
    )


def _behaviour_columns(search_count: Column, click_count: Column) -> list[Column]:
    features = search_count, click_count, F.try_divide(click_count, search_count)
    return [feature.alias(name) for feature, name in zip(features, BEHAVIOUR_FEATURES)]
