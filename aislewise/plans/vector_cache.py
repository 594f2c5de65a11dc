"""A persistent cache of query embeddings, so that each query is encoded only once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.embedding import QueryEncoder
from aislewise.operators.vector_format import VectorFormat
from aislewise.sources.journal import Journal
from aislewise.sources.schemas import Table

# ``origin`` is the label of the merge that inserted the query.
VECTORS = Table(
    "query_vectors",
    {"search_query": "string", "origin": "string", "embedding": "array<double>"},
)


class VectorCache(QueryEncoder):
    """Wraps an encoder and caches its embeddings in an output folder. Use one folder per model."""

    def __init__(self, spark: SparkSession, folder: str, encoder: QueryEncoder):
        self.journal = Journal(spark, folder)
        self.format = VectorFormat(encoder.format.dimensions)
        self._encoder = encoder

    def read(self) -> DataFrame:
        return self.journal.read(VECTORS)

    def merge(self, queries: DataFrame, origin: str = "added") -> None:
        """Encode and append uncached queries, leaving existing entries unchanged.

        ``queries`` must be deduplicated.
        """
        cached = self.read().select("search_query")
        missing = queries.select("search_query").join(
            cached, "search_query", "left_anti"
        )
        encoded = self._encoder.encode(missing).withColumn("origin", F.lit(origin))
        with self.journal.step(f"merge {origin} texts") as step:
            step.append(VECTORS, encoded.select(*VECTORS.columns))

    def pack(self, queries: DataFrame) -> DataFrame:
        self.merge(queries)
        return queries.join(self.read().drop("origin"), "search_query")
