"""Score documents by their likelihood under a unigram model of subword pieces.

The model samples pieces independently until it emits the end-of-document token. A text's probability
is the sum over all its segmentations, computed with the forward algorithm in log space. No piece
spans whitespace, so that sum factorizes over words, and lattices are evaluated per vocabulary word
rather than per text. Text is normalized by lowercasing ASCII letters and collapsing the whitespace
between words to single spaces.

A whole-word unigram model with add-one smoothing is scored alongside as a baseline.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aislewise.llm.batches import (
    Batches,
    to_list_array,
    slice_by_budget,
    map_batches,
    map_spooled,
    lengths_to_parent_indices,
    slice_text_batches,
)
from aislewise.llm.corpus import sanitized_text
from aislewise.llm.lattice import Lattice, PieceTrie
from aislewise.operators.joins import fits_broadcast, lookup_join
from aislewise.session import shuffle_partitions
from aislewise.sources.scratch import staged

# End-of-document marker. It cannot collide with a real word, since words are never empty.
END_TOKEN = ""

# Expected document length, in pieces, under the prior.
_USUAL_PIECES = 1000

# Approximate byte budget per batch of lattices. A longer word is processed on its own.
_LATTICE_BYTES = 1 << 17

# Longer words are never broadcast, so limiting the word count also bounds the broadcast size.
_COMMON_WORD_BYTES = 48

# Number of text slices per partial word count, and per common-word lookup.
_COUNTED_SLICES, _SCORED_SLICES = 64, 8

# Maximum vocabulary words per task for a shuffle hash join, which avoids a sort.
_HASHED_WORDS = 1_000_000

_PARTIAL_SCORES = (
    "doc_id bigint, n_tokens bigint, n_known bigint, log_counts double, log_likelihood double, "
    "rare array<struct<word: string, times: int>>"
)

# Columns that are summed over a document's words.
_SUM_COLUMNS = ("n_known", "log_counts", "log_likelihood")


@dataclass(frozen=True)
class PieceModel:
    """Natural log probabilities of the subword pieces and the end-of-document token."""

    pieces: list[bytes]
    log_probs: np.ndarray
    log_end: float

    @classmethod
    def from_weights(
        cls, pieces: list[bytes], weights: np.ndarray, end_weight: float
    ) -> "PieceModel":
        """Build a model by normalizing positive weights into probabilities."""
        total = weights.sum() + end_weight
        return cls(pieces, np.log(weights / total), math.log(end_weight / total))


def read_vocabulary(path: str) -> PieceModel:
    """Load the pieces of a SentencePiece file, weighted by their scores.

    Unigram scores are log probabilities. BPE scores are only ranks, and are converted to
    probabilities using Zipf's law. Pieces that cannot occur in lowercased words are dropped. Missing
    single-byte pieces are added with the minimum weight so that any text can be segmented.
    """
    processor = SentencePieceProcessor(model_file=path)
    scores = {
        processor.id_to_piece(piece_id)
        .replace("▁", " ")
        .encode(): processor.get_score(piece_id)
        for piece_id in range(processor.get_piece_size())
        if not (
            processor.is_control(piece_id)
            or processor.is_unknown(piece_id)
            or processor.is_byte(piece_id)
        )
    }

    def is_valid_piece(piece: bytes) -> bool:
        stripped = piece.removeprefix(b" ")
        return piece == piece.lower() and stripped == b"".join(stripped.split())

    scores = {piece: score for piece, score in scores.items() if is_valid_piece(piece)}
    single_bytes = filter(is_valid_piece, (bytes([byte]) for byte in range(256)))
    scores = dict.fromkeys(single_bytes, min(scores.values())) | scores
    values = np.array(list(scores.values()))
    weights = 1 / (1 - values) if (values == values.round()).all() else np.exp(values)
    return PieceModel.from_weights(list(scores), weights, weights.sum() / _USUAL_PIECES)


def word_counts(docs: DataFrame) -> DataFrame:
    """Materialize the ``count`` of each ``word`` in ``text``, with one ``END_TOKEN`` per document."""

    def count_words(batches: Batches) -> Iterator[list]:
        slice_counts = (
            _tokenize(part["text"]).values.value_counts()
            for part in slice_text_batches(batches)
        )
        for block in batched(slice_counts, _COUNTED_SLICES):
            table = pa.Table.from_batches(map(pa.RecordBatch.from_struct_array, block))
            merged = table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            for batch in merged.to_batches():
                yield [batch["values"], batch["counts_sum"]]

    partial_counts = map_spooled(
        docs.select(sanitized_text()), count_words, "word string, count bigint"
    )
    # Tasks have already pre-aggregated their counts, so skip the redundant map-side aggregation.
    return staged(
        partial_counts.repartition("word")
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
    )


def fit_piece_probabilities(
    prior: PieceModel, counts: DataFrame, passes: int = 2
) -> PieceModel:
    """Fit the piece probabilities to ``word_counts`` using expectation-maximization.

    The set of pieces is fixed. The prior has a total weight of one pseudocount per piece, so no
    probability drops to zero. If there are no words, the prior is returned unchanged.
    """
    n_docs = (
        counts.filter(F.col("word") == END_TOKEN).agg(F.sum("count")).first()[0] or 0
    )
    model, prior_strength = prior, len(prior.pieces)
    for _ in range(passes):
        expected_counts = _expected_piece_counts(
            model, counts.filter(F.col("word") != END_TOKEN)
        )
        weights = expected_counts + prior_strength * np.exp(prior.log_probs)
        end_weight = n_docs + prior_strength * math.exp(prior.log_end)
        model = PieceModel.from_weights(prior.pieces, weights, end_weight)
    return model


def score_documents(
    docs: DataFrame, model: PieceModel, counts: DataFrame, common_words: int = 250_000
) -> DataFrame:
    """Score documents (``doc_id``, ``text``), returning one row per input row.

    ``score`` is the log10 probability of the whole text under ``model``. The baseline comes from
    ``word_counts``: ``n_tokens`` counts the words plus the end token, ``n_known`` counts those seen
    among the ``train_tokens``, and ``base_score`` is the baseline log10 probability. Null and empty
    texts consist of just the end token. Texts and words may have any length. Null ids and duplicate
    rows are scored as usual, and empty input returns no rows.

    At most ``common_words`` frequent words are broadcast. The rest get their counts and likelihoods
    through a join, so this limit does not affect the result. Other columns are ignored, regardless
    of their names.
    """
    train_tokens, vocab_size, common_table = _collect_common_words(
        counts, model, common_words
    )
    common_broadcast = docs.sparkSession.sparkContext.broadcast(common_table)

    def score_batches(batches: Batches) -> Iterator[list]:
        for block in map(
            pa.concat_batches, batched(slice_text_batches(batches), _SCORED_SLICES)
        ):
            yield [
                block["doc_id"],
                *_score_texts(block["text"], common_broadcast.value),
            ]

    scores = map_spooled(
        docs.select("doc_id", sanitized_text()), score_batches, _PARTIAL_SCORES
    )
    scores = staged(scores.withColumn("row", F.monotonically_increasing_id()))

    vocabulary = _with_log_likelihood(counts, model)
    fits_hash_join = vocab_size <= _HASHED_WORDS * shuffle_partitions(docs.sparkSession)
    if fits_hash_join and not fits_broadcast(vocabulary):
        vocabulary = vocabulary.hint("shuffle_hash")
    rare_scores = _sum_rare_word_scores(
        scores.select("row", F.inline("rare")), vocabulary, model
    )

    n_known, log_counts, log_likelihood = (
        F.col(name) + F.coalesce(f"rare_{name}", F.lit(0)) for name in _SUM_COLUMNS
    )
    return (
        scores.drop("rare")
        .join(rare_scores, "row", "left")
        .select(
            "doc_id",
            "n_tokens",
            n_known.alias("n_known"),
            F.lit(train_tokens).cast("bigint").alias("train_tokens"),
            (
                log_counts
                - F.col("n_tokens") * math.log10(train_tokens + vocab_size + 1)
            ).alias("base_score"),
            (log_likelihood / math.log(10)).alias("score"),
        )
    )


def _sum_rare_word_scores(
    words: DataFrame, vocabulary: DataFrame, model: PieceModel
) -> DataFrame:
    """Aggregate ``_SUM_COLUMNS`` per ``row`` as ``rare_*``, weighting each ``word`` by ``times``.

    Out-of-vocabulary words are grouped separately until their lattices have been evaluated.
    """
    frequency = F.col("times")
    is_known = F.col("count").isNotNull()
    partial_sums = (
        lookup_join(words, vocabulary, ["word"], "left")
        .groupBy("row", F.when(~is_known, F.col("word")).alias("unknown"))
        .agg(
            F.sum(frequency).alias("times"),
            F.sum(frequency * F.log10(F.col("count") + 1)).alias("log_counts"),
            F.sum(frequency * F.col("log_likelihood")).alias("log_likelihood"),
        )
    )

    def score_oov_words(batches: Batches) -> Iterator[list]:
        trie = PieceTrie(model.pieces)
        for batch in batches:
            row_ids, oov_words, frequencies, log_counts, log_likelihoods = batch.columns
            dict_encoded = oov_words.dictionary_encode()
            oov_scores = pc.take(
                _log_likelihoods(dict_encoded.dictionary, model, trie),
                dict_encoded.indices,
            )
            n_known = pc.if_else(oov_words.is_null(), frequencies, 0)
            yield [
                row_ids,
                n_known,
                log_counts,
                pc.coalesce(log_likelihoods, pc.multiply(oov_scores, frequencies)),
            ]

    schema = "row bigint, n_known bigint, log_counts double, log_likelihood double"
    sums = (F.sum(name).alias(f"rare_{name}") for name in _SUM_COLUMNS)
    return map_spooled(partial_sums, score_oov_words, schema).groupBy("row").agg(*sums)


def _expected_piece_counts(model: PieceModel, counts: DataFrame) -> np.ndarray:
    def accumulate_counts(batches: Batches) -> Iterator[list]:
        trie = PieceTrie(model.pieces)
        expected_counts = np.zeros(len(model.pieces))
        for batch in batches:
            for rows, lattice in _iter_lattices(batch["word"], model, trie):
                expected_counts += lattice.expected_uses(
                    batch["count"][rows].to_numpy()
                )
        yield [np.flatnonzero(expected_counts), expected_counts[expected_counts > 0]]

    partial_counts = map_batches(counts, accumulate_counts, "piece int, uses double")
    piece_ids, expected_counts = (
        partial_counts.groupBy("piece").sum("uses").toArrow().columns
    )
    return np.bincount(
        piece_ids.to_numpy(), expected_counts.to_numpy(), len(model.pieces)
    )


def _collect_common_words(
    counts: DataFrame, model: PieceModel, max_words: int
) -> tuple[int, int, pa.Table]:
    """Return the token count, vocabulary size, and up to ``max_words`` frequent words with scores."""
    bucket = F.floor(8 * F.log2("count"))
    histogram = (
        counts.groupBy(bucket.alias("band")).agg(F.count("*"), F.sum("count")).collect()
    )
    n_tokens, vocab_size, min_bucket = 0, 0, math.inf
    for bucket_id, bucket_words, bucket_tokens in sorted(histogram, reverse=True):
        n_tokens = n_tokens + bucket_tokens
        vocab_size = vocab_size + bucket_words
        min_bucket = bucket_id if vocab_size <= max_words else min_bucket

    common_counts = counts.filter(
        (bucket >= min_bucket) & (F.octet_length("word") <= _COMMON_WORD_BYTES)
    )
    return (
        n_tokens,
        vocab_size,
        _with_log_likelihood(common_counts, model).toArrow().combine_chunks(),
    )


def _with_log_likelihood(counts: DataFrame, model: PieceModel) -> DataFrame:
    """Add a ``log_likelihood`` column to the word counts."""

    def score_words(batches: Batches) -> Iterator[list]:
        trie = PieceTrie(model.pieces)
        for batch in batches:
            yield [*batch.columns, _log_likelihoods(batch["word"], model, trie)]

    return map_spooled(
        counts, score_words, "word string, count bigint, log_likelihood double"
    )


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into words. An appended space makes the split emit a final ``END_TOKEN``."""
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), END_TOKEN, " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _iter_lattices(
    words: pa.Array, model: PieceModel, trie: PieceTrie
) -> Iterator[tuple[slice, Lattice]]:
    for rows in slice_by_budget(pc.binary_length(words).to_numpy() + 2, _LATTICE_BYTES):
        yield rows, Lattice(words[rows], trie, model.log_probs)


def _log_likelihoods(words: pa.Array, model: PieceModel, trie: PieceTrie) -> np.ndarray:
    result = np.empty(len(words))
    for rows, lattice in _iter_lattices(words, model, trie):
        result[rows] = lattice.log_likelihoods()
    return np.where(pc.equal(words, END_TOKEN), model.log_end, result)


def _score_texts(texts: pa.Array, common_table: pa.Table) -> list:
    """Return each text's token count, ``_SUM_COLUMNS`` over common words, and rare word counts."""
    tokens = _tokenize(texts)
    offsets = tokens.offsets.to_numpy()
    word_indices = (
        pc.index_in(tokens.values, common_table["word"])
        .fill_null(len(common_table))
        .to_numpy()
    )

    def sum_per_text(word_scores: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.append(word_scores, 0.0)[word_indices], offsets[:-1])

    rare_positions = np.flatnonzero(word_indices == len(common_table))
    n_rare = np.diff(np.searchsorted(rare_positions, offsets))
    dict_encoded = tokens.values.take(rare_positions).dictionary_encode()
    pair_keys = (
        lengths_to_parent_indices(n_rare) * len(dict_encoded.dictionary)
        + dict_encoded.indices.to_numpy()
    )
    pair_keys, frequencies = np.unique(pair_keys, return_counts=True)
    text_indices, codes = np.divmod(pair_keys, len(dict_encoded.dictionary))
    rare_words = pa.StructArray.from_arrays(
        [dict_encoded.dictionary.take(codes), frequencies], ["word", "times"]
    )
    return [
        np.diff(offsets),
        np.diff(offsets) - n_rare,
        sum_per_text(np.log10(common_table["count"].to_numpy() + 1)),
        sum_per_text(common_table["log_likelihood"].to_numpy()),
        to_list_array(rare_words, np.bincount(text_indices, minlength=len(texts))),
    ]
