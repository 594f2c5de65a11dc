"""Topic clustering of search queries, used to interpret the semantic segments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators import kmeans
from aislewise.operators.clusters import ClusteringSpec
from aislewise.operators.embedding import QueryEncoder
from aislewise.sources.scratch import materialize


def query_topics(
    searches: DataFrame, encoder: QueryEncoder, num_topics: int = 12
) -> DataFrame:
    """Return each distinct query with its ``searches`` count and its k-means ``topic``.

    Distinct queries have equal weight regardless of frequency, and those that share an embedding
    are fitted as one weighted point. With a word encoder, a query with no in-vocabulary words has
    no meaningful embedding and gets a null topic. Embeddings stay packed between tasks.
    """
    queries = (
        searches.dropna(subset="search_query")
        .groupBy("search_query")
        .agg(F.count("*").alias("searches"))
    )
    packed = materialize(encoder.pack(queries))
    has_known_words = (
        F.col("known_words") > 0 if "known_words" in packed.columns else F.lit(True)
    )

    embedding_counts = packed.filter(has_known_words).groupBy("embedding").count()
    spec = ClusteringSpec("embedding", encoder.format, num_topics)
    [clustering] = kmeans.fit(
        embedding_counts, [spec], key=["embedding"], weight="count"
    )

    topic = F.when(has_known_words, clustering.cluster("embedding", encoder.format))
    return packed.select("search_query", "searches", topic.alias("topic"))
