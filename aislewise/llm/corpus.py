"""Helpers for reading a corpus and joining per-document decisions back to the documents.

Operators compute decisions from hashes and counts, and shuffle the text at most once to apply them.
The join key is ``KEY``: the document id (nulls sort last) and a hash of the text. Rows with a null
or duplicate id therefore have distinct keys as long as their texts differ.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.joins import lookup_join, split_hot_keys

KEY = ["sort_id", "digest"]

_MAX_ID = 2**63 - 1
_COPIES_PER_BATCH = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def key_columns() -> list[Column]:
    """Return the ``KEY`` column expressions for a table with ``doc_id`` and ``text``."""
    sort_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_ID))
    return [sort_id.alias("sort_id"), F.xxhash64("text").alias("digest")]


def sanitized_text() -> Column:
    """Return ``text`` with nulls as empty strings and invalid UTF-8 as replacement characters."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit("")).alias("text")


def wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``KEY`` and nest the input columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*key_columns(), F.struct("*").alias("row"))


def unwrap_rows(df: DataFrame, text: Column) -> DataFrame:
    """Flatten the ``row`` struct, replacing its text and updating ``n_chars`` if present."""
    row = F.col("row").withField("text", F.col("new_text"))
    if "n_chars" in df.schema["row"].dataType.names:
        row = row.withField("n_chars", F.length("new_text").cast("bigint"))
    return (
        df.select("row", text.alias("new_text"))
        .select(row.alias("row"))
        .select("row.*")
    )


def join_decisions(
    docs: DataFrame,
    decisions: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skew_probe: DataFrame | None = None,
    stored: bool = False,
) -> DataFrame:
    """Join documents to their decisions on ``keys``, handling skew from duplicate rows.

    The first key is the id. Hot key detection reads only the ids of ``skew_probe``, which defaults
    to ``docs``. Decisions may be broadcast only if materialized (``stored``), so their size is known.
    """
    non_hot_rows, hot_rows = split_hot_keys(
        docs if skew_probe is None else skew_probe, keys[:1]
    )
    hot_candidates = non_hot_rows.limit(0) if hot_rows is None else hot_rows
    return lookup_join(
        docs,
        decisions,
        keys,
        how,
        hot_candidates,
        has_vectors=not stored,
        has_copies=True,
    )


def with_salt(df: DataFrame, keys: Sequence[str], seed: int = 0) -> DataFrame:
    """Add the salt column ``lot``, a hash of ``keys`` for evenly partitioning a materialized table.

    Rows with a hot key are also salted with their position in the table.
    """
    non_hot_rows, hot_rows = split_hot_keys(df, keys)
    salt = F.xxhash64(*keys, F.lit(seed))
    salted = non_hot_rows.withColumn("lot", salt)
    if hot_rows is None:
        return salted
    return salted.union(
        hot_rows.withColumn("lot", F.xxhash64(salt, F.monotonically_increasing_id()))
    )


def repeated(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column."""
    # Explode in bounded batches to avoid building one array with an element for every copy.
    batches = F.explode(
        F.sequence(F.col(count_col), F.lit(1), F.lit(-_COPIES_PER_BATCH))
    )
    copies = F.explode(
        F.sequence(F.lit(1), F.least(count_col, F.lit(_COPIES_PER_BATCH)))
    )
    positive_rows = df.filter(F.col(count_col) > 0)
    return (
        positive_rows.withColumn(count_col, batches)
        .withColumn(count_col, copies)
        .drop(count_col)
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Test if the CRC-32 of ``doc_id`` as a string, mod ``num_folds``, is ``fold``; false if null."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
