"""Test skew handling: when a third of the rows are identical, no single task receives them all."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm import (
    embedding_dedup,
    quality,
    repeated_spans,
    simhash,
    token_counts,
)
from aislewise.llm.encoding import SharedEncoder, get_tokenizer_path
from aislewise.sources.scratch import staged
from tests.compare import largest_partition_share

ROWS, PARTITIONS = 6000, 16


@pytest.fixture
def hot_table(spark, no_broadcast, configure) -> DataFrame:
    """Build a skewed table of texts and vectors derived from the row id. AQE skew handling is off."""
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.shuffle.partitions", PARTITIONS)
    configure("spark.sql.files.maxPartitionBytes", "1m")
    ids = spark.range(ROWS, numPartitions=PARTITIONS).selectExpr(
        "if(id % 3 = 0, 0, id) AS doc_id"
    )
    hashes = F.transform(
        F.sequence(F.lit(1), F.lit(24)), lambda pos: F.hash("doc_id", pos)
    )
    text = F.translate(
        F.array_join(hashes.cast("array<string>"), " "), "0123456789", "aeinorstlu"
    )
    columns = {
        "text": text,
        "source": F.lit("a"),
        "vec_id": F.col("doc_id"),
        "label": F.lit(1),
    }
    return staged(ids.withColumns(columns | {"embedding": hashes.cast("array<float>")}))


def edit_all(docs: DataFrame) -> DataFrame:
    encoder = SharedEncoder(docs.sparkSession, get_tokenizer_path("byte_bpe_50k.json"))
    edits = docs.selectExpr("doc_id", "0 AS start", "1 AS length", "'x' AS replacement")
    index = token_counts.index_documents(docs, encoder)
    return token_counts.apply_edits(index, edits, encoder, probe=docs)


@pytest.mark.parametrize(
    "operator",
    [
        quality.judge,
        quality.clean,
        repeated_spans.deduplicate,
        simhash.near_duplicates,
        embedding_dedup.near_duplicates,
        edit_all,
    ],
)
def test_duplicate_rows_are_preserved_without_partition_skew(hot_table, operator):
    result = operator(hot_table).checkpoint()
    assert result.count() == ROWS
    assert largest_partition_share(result) < 0.2
