"""Encoder-agnostic embeddings for search queries and users."""

from abc import ABC, abstractmethod

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.features import category_profiles, user_behaviour
from aislewise.operators.joins import lookup_join, never_broadcast
from aislewise.operators.searches import get_distinct_queries
from aislewise.operators.vector_format import VectorFormat
from aislewise.session import shuffle_partitions


class QueryEncoder(ABC):
    """Base class for encoders whose embeddings depend only on the query text."""

    format: VectorFormat

    @abstractmethod
    def pack(self, queries: DataFrame) -> DataFrame:
        """Add ``embedding``, stored in ``format``, to distinct non-null ``search_query`` rows."""

    def encode(self, queries: DataFrame) -> DataFrame:
        """Like ``pack``, but return ``embedding`` as a plain array."""
        return self.format.expand(self.pack(queries), "embedding")

    def pack_users(
        self, searches: DataFrame, category_counts: bool = False
    ) -> DataFrame:
        """Return ``user_behaviour`` features and a ``query_embedding`` for each user with a query.

        The embedding is the mean over the user's queries, including repeats, stored in ``format``.
        """
        user_features = (
            category_profiles(searches) if category_counts else user_behaviour(searches)
        )
        user_embeddings = (
            attach_embeddings(searches, self.encode(get_distinct_queries(searches)))
            .groupBy("user_id")
            .agg(weighted_mean("embedding", "searches").alias("query_embedding"))
        )
        return user_features.join(never_broadcast(user_embeddings), "user_id")

    def encode_users(
        self, searches: DataFrame, category_counts: bool = False
    ) -> DataFrame:
        """Like ``pack_users``, but return ``query_embedding`` as a plain array."""
        return self.format.expand(
            self.pack_users(searches, category_counts), "query_embedding"
        )


def attach_embeddings(searches: DataFrame, embeddings: DataFrame) -> DataFrame:
    """Return each user's distinct queries with their ``searches`` count and embedding.

    Searches are aggregated before the join, so an embedding is copied per user, not per search.
    """
    query_counts = (
        searches.dropna(subset=["user_id", "search_query"])
        .groupBy("user_id", "search_query")
        .agg(F.count("*").alias("searches"))
    )
    joined = lookup_join(
        query_counts, embeddings, ["search_query"], probe=searches, has_vectors=True
    )
    return joined.select("user_id", "search_query", "searches", "embedding")


def weighted_mean(vector_col: str, weight_col: str) -> Column:
    """Return the element-wise weighted mean of an array column, pre-aggregated on the map side."""
    return vector_to_array(
        Summarizer.mean(array_to_vector(vector_col), F.col(weight_col).cast("double"))
    )


def repartition_texts(queries: DataFrame) -> DataFrame:
    """Pin the partition count so Spark doesn't coalesce these small but expensive rows."""
    return queries.repartition(
        shuffle_partitions(queries.sparkSession), F.xxhash64("search_query")
    )
