"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``. Its result is written as Parquet under
``spark.checkpoint.dir`` and read back as the next stage's ``docs``, so losing an executor only
reruns tasks of the current stage. All stages but the last preserve their input columns.
See the operators' docstrings for how nulls, ties and duplicate rows are handled. Every stage
returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from aislewise.llm import mixing, quality, queries, repeated_spans, simhash
from aislewise.llm.corpus import read_table
from aislewise.sources.scratch import staged


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate, and drop null, short, repetitive and boilerplate-heavy texts."""
    return quality.clean(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per group of exact or near-duplicates, choosing the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep only the first occurrence of each passage, and drop documents that this leaves empty."""
    return repeated_spans.remove_repeated_spans(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. Upsampled documents appear as duplicate rows."""
    weights = mixing.round_robin_weights(queries.MIX_WEIGHTS)
    return mixing.mix_corpus(docs, weights, queries.MIX_BUDGET, queries.MIX_MAX_COPIES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including duplicates, a position in a training sequence."""
    return queries.packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in the ``sf_dir`` directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
