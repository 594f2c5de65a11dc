"""Encode a query as the mean vector of its in-vocabulary words, or a zero vector if it has none."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.planning import with_optimizer_barrier
from aislewise.functions.text import words
from aislewise.functions.vectors import weighted_row_sums, to_matrix
from aislewise.operators.embedding import QueryEncoder, repartition_texts, weighted_mean
from aislewise.operators.features import word_profiles
from aislewise.operators.joins import lookup_join, never_broadcast
from aislewise.operators.vector_format import VectorFormat

# Maximum size, in bytes, of a word vector table that is broadcast to executors.
BROADCAST_BYTES = 64 << 20

# Vector length to use when the word vector table is empty.
DEFAULT_DIMENSIONS = 384


def word_encoder(
    token_vectors: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> QueryEncoder:
    """Create an encoder from a table of ``token`` and ``embedding``; it also adds ``known_words``.

    The table's size is checked first: a small table is broadcast and a large one is joined.
    """
    dimensions, size_bytes = token_vectors.agg(
        F.max(F.size("embedding")),
        F.sum(8 * F.size("embedding") + F.octet_length("token")),
    ).first()
    if size_bytes is not None and size_bytes <= broadcast_bytes:
        return _BroadcastWordEncoder(token_vectors)
    return _JoinedWordEncoder(token_vectors, dimensions or DEFAULT_DIMENSIONS)


class _JoinedWordEncoder(QueryEncoder):
    def __init__(self, token_vectors: DataFrame, dimensions: int):
        self._token_vectors = token_vectors
        self.format = VectorFormat(dimensions)

    def pack(self, queries: DataFrame) -> DataFrame:
        tokens = queries.select(
            "search_query", F.explode(words("search_query")).alias("token")
        )
        token_counts = tokens.groupBy("search_query", "token").count()
        mean_embeddings = (
            lookup_join(
                token_counts,
                self._token_vectors,
                ["token"],
                probe=tokens,
                has_vectors=True,
            )
            .groupBy("search_query")
            .agg(
                F.sum("count").cast("int").alias("known_words"),
                weighted_mean("embedding", "count").alias("embedding"),
            )
        )
        zero_vector = F.array_repeat(F.lit(0.0), self.format.dimensions)
        return queries.join(
            never_broadcast(mean_embeddings), "search_query", "left"
        ).select(
            *queries.columns,
            F.coalesce("known_words", F.lit(0)).alias("known_words"),
            F.coalesce("embedding", zero_vector).alias("embedding"),
        )


class _BroadcastWordEncoder(QueryEncoder):
    """Packs each vector as a struct of tokens, their weights and a divisor for the weighted sum."""

    def __init__(self, token_vectors: DataFrame):
        arrow_table = token_vectors.select("token", "embedding").toArrow()
        tokens = arrow_table["token"].combine_chunks()
        vectors = to_matrix(arrow_table["embedding"].combine_chunks())
        model = token_vectors.sparkSession.sparkContext.broadcast((tokens, vectors))

        def unpack_vectors(packed: pa.Array) -> np.ndarray:
            vocabulary, embeddings = model.value
            token_lists, weights, divisors = packed.flatten()
            token_ids = pc.index_in(token_lists.flatten(), vocabulary).to_numpy()
            lengths = token_lists.value_lengths().fill_null(0).to_numpy()
            sums = weighted_row_sums(
                embeddings, token_ids, weights.flatten().to_numpy(), lengths
            )
            return sums / np.maximum(divisors.to_numpy(), 1)[:, None]

        self.format = VectorFormat(vectors.shape[1], unpack_vectors)
        self._vocabulary = tokens.to_pylist()

    def pack(self, queries: DataFrame) -> DataFrame:
        word_count = F.size("_words")
        embedding = _packed_vector(
            F.sort_array("_words"), F.array_repeat(F.lit(1.0), word_count), word_count
        )
        return self._with_known_words(repartition_texts(queries)).select(
            *queries.columns,
            word_count.alias("known_words"),
            embedding.alias("embedding"),
        )

    def pack_users(
        self, searches: DataFrame, category_counts: bool = False
    ) -> DataFrame:
        """Compute each user's packed mean query embedding without shuffling any vectors.

        A mean of query means is a weighted sum of word vectors, so only one weight per user and
        word is aggregated. Each user's list is bounded by the vocabulary size, checked earlier.
        """
        weights = F.col("word_weights")
        search_count = F.col("search_count")
        users = (
            word_profiles(self._with_known_words(searches), "_words")
            .filter(search_count > 0)
            .withColumn(
                "query_embedding",
                _packed_vector(weights["token"], weights["weight"], search_count),
            )
            .drop("word_weights")
        )
        return users if category_counts else users.drop("category_counts")

    def _with_known_words(self, df: DataFrame) -> DataFrame:
        """Add ``_words``, the query's in-vocabulary words, using a set lookup in the JVM."""
        # One SQL IN list is much faster to build than a literal per word. Hex needs no escaping.
        vocab_sql = ", ".join(
            f"X'{token.encode().hex()}'" for token in self._vocabulary
        )
        known_words = F.expr(
            f"filter(_words, word -> CAST(word AS BINARY) IN ({vocab_sql}))"
        )
        tokenized = df.withColumn("_words", words("search_query"))
        return tokenized.withColumn("_words", with_optimizer_barrier(known_words))


def _packed_vector(tokens: Column, weights: Column, divisor: Column) -> Column:
    return F.struct(
        tokens.alias("tokens"), weights.alias("weights"), divisor.alias("divisor")
    )
