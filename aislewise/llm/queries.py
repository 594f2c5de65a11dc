"""Predefined corpus jobs. Each takes ``(spark, data_dir)`` and processes a full table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.llm import (
    embedding_dedup,
    language_model,
    mixing,
    packing,
    quality,
    repeated_spans,
    simhash,
    toxicity,
    url_filter,
)
from aislewise.llm.corpus import in_fold, read_table
from aislewise.llm.encoding import SharedEncoder, get_tokenizer_path
from aislewise.llm.url_filter import ALLOW, BLOCK

# Source mixing: round-robin source weights, output size relative to the corpus, and maximum copies
# per document.
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_MAX_COPIES = 2

# Sequence packing: vocabulary file, sequence length, and end-of-document token id.
PACKING_VOCABULARY = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_ID = 1

SCORING_VOCABULARY = "piece_bpe_32k.model"

URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)

TOXICITY_THRESHOLD = 0.7


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, along with its source's target."""
    docs = read_table(spark, data_dir, "documents")
    plan = mixing.plan_mix(
        docs, mixing.round_robin_weights(MIX_WEIGHTS), MIX_BUDGET, MIX_MAX_COPIES
    )
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, and the rule that allows or blocks it."""
    rules = url_filter.create_rule_table(spark, URL_RULES)
    return url_filter.classify_urls(read_table(spark, data_dir, "pages"), rules)


def likelihood_scores(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Compute each document's log probability, holding out one of seven folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    counts = language_model.word_counts(docs.filter(~held_out))
    prior = language_model.read_vocabulary(
        get_tokenizer_path(SCORING_VOCABULARY, tokenizer_dir)
    )
    scores = language_model.score_documents(
        docs, language_model.fit_piece_probabilities(prior, counts), counts
    )
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return toxicity scores and supporting examples, holding out a third of the labels."""
    held_out = in_fold(1, 3)
    labels = read_table(spark, data_dir, "labels").filter(~held_out)
    scores = toxicity.score_documents(read_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    return packing_manifest(read_table(spark, data_dir, "documents"), tokenizer_dir)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the token ids and document boundaries of each training sequence."""
    pieces = _encode_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return packing.assemble_sequences(packing.pack(pieces, SEQUENCE_TOKENS))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return the pieces with a checksum in place of their token ids."""
    pieces = _encode_pieces(docs, tokenizer_dir)
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def _encode_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    encoder = SharedEncoder(
        docs.sparkSession, get_tokenizer_path(PACKING_VOCABULARY, tokenizer_dir)
    )
    return packing.split_into_pieces(docs, encoder, SEQUENCE_TOKENS, END_ID)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, removed lines, and whether it passes the filter."""
    return quality.judge(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "removed_words",
        "removed_lines",
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans across the corpus and return each document with its removal counts."""
    texts = repeated_spans.deduplicate(read_table(spark, data_dir, "documents"))
    return texts.withColumn("has_repeats", F.col("removed_sentences") > 0)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's similarity links within its label and its near-duplicate group."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))
