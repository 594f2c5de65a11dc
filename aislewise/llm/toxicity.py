"""Toxicity scoring by k-nearest neighbours over labelled examples, using exact TF-IDF cosine.

A few words can make a long text toxic, so cosine similarity over all words would match on topic
instead. The vocabulary is therefore limited to terms that are significantly more common in toxic
examples. Terms are lower-cased words and their first five letters, a stem that works in any
alphabetic language.

Cosine similarity is scale-invariant and cannot distinguish one occurrence of a term from ten. Each
vector therefore also has an anchor, a term of fixed weight, so that higher counts change its
direction. The anchor does not grow with text length, so padding cannot dilute toxic terms.

The nearest neighbours cast a distance-weighted vote. A logistic curve, fitted on the examples'
leave-one-out votes, calibrates the votes into probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.batches import (
    Batches,
    to_list_array,
    map_batches,
    map_texts,
    lengths_to_parent_indices,
    slice_text_batches,
)
from aislewise.llm.block_max import BlockMaxIndex
from aislewise.llm.corpus import sanitized_text
from aislewise.llm.words import Words
from aislewise.sources.scratch import staged

_STEM_LETTERS = 5

# Terms are split on non-alphanumeric ASCII characters, then trimmed of other punctuation.
_SEPARATORS = np.array([byte < 128 and not chr(byte).isalnum() for byte in range(256)])
_PUNCTUATION = "".join(map(chr, [*range(0xA0, 0xC0), *range(0x2000, 0x2070)]))

# Added to each cosine distance, so that an identical example does not dominate the vote.
_MIN_DISTANCE = 0.1

# Roughly the TF-IDF weight of one occurrence of a term found in 2% of documents.
ANCHOR_WEIGHT = 5.0

_EVIDENCE_SCHEMA = "evidence array<struct<doc_id: bigint, cosine: double, toxic: int>>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Settings for example sampling, term selection and voting.

    The classifier is fitted on at most ``max_examples`` labelled documents, sampled by a hash of
    their ids. It uses the ``max_terms`` terms most strongly associated with toxicity, provided
    their G-test statistic reaches ``min_significance``. The ``neighbours`` nearest examples vote.
    """

    max_examples: int = 30_000
    max_terms: int = 5_000
    min_significance: float = 18.0
    neighbours: int = 15


def score_documents(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> DataFrame:
    """Score each document (``doc_id``, ``text``) using ``labels`` (``doc_id``, ``toxic``).

    Returns one row per input row: ``doc_id``, a ``score`` from 0 to 1, and ``evidence``, the
    nearest examples with their cosine similarities and labels, with ties ordered by ascending id.
    A score depends only on the full text. Texts with no vocabulary terms, including null and empty
    ones, have no evidence and get the same score as examples with no such terms. Without examples,
    every score is 0.5.

    Null labels and labels with null ids are ignored, and conflicting labels resolve to toxic.
    Examples are deduplicated by text. Null ids and duplicate rows are scored as usual, and empty
    input gives an empty result. Document frequencies are computed over all of ``docs``. Other
    columns are ignored, regardless of their names.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast
    texts = docs.select(F.col("doc_id").cast("bigint"), sanitized_text())
    examples = _sample_examples(texts, labels, settings.max_examples)
    vocabulary = _select_discriminative_terms(examples, settings)
    count_terms = partial(_count_terms, vocabulary)
    term_counts = staged(
        map_texts(texts, count_terms, "terms array<int>, times array<int>")
    )
    examples = staged(
        map_texts(examples, count_terms, "terms array<int>, times array<int>")
    )

    indexed_examples = examples.filter(F.size("terms") > 0).toArrow().sort_by("doc_id")
    model = broadcast((indexed_examples, _compute_idf(term_counts, len(vocabulary))))
    example_neighbours = _with_nearest_neighbours(
        examples, model, settings.neighbours + 1
    )
    leave_one_out = F.filter(
        "evidence", lambda example: example["doc_id"] != F.col("doc_id")
    )
    votes = example_neighbours.select(
        _weighted_vote(F.slice(leave_one_out, 1, settings.neighbours)), "toxic"
    ).toArrow()
    slope, intercept = fit_calibration(*(column.to_numpy() for column in votes.columns))

    score = 1 / (1 + F.exp(-slope * _weighted_vote(F.col("evidence")) - intercept))
    doc_neighbours = _with_nearest_neighbours(term_counts, model, settings.neighbours)
    return doc_neighbours.select("doc_id", score.alias("score"), "evidence")


def fit_calibration(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit a logistic curve from votes to labels (Platt scaling) and return its slope and intercept.

    Targets are Laplace-smoothed, so the fit stays finite even under perfect separation.
    """
    num_toxic = np.sum(labels == 1)
    num_harmless = np.sum(labels == 0)
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_harmless + 2)
    )
    features = np.c_[votes, np.ones(len(votes))]
    coefficients = np.zeros(2)
    for _ in range(100):
        predictions = 1 / (1 + np.exp(-features @ coefficients))
        hessian = features.T * (
            predictions * (1 - predictions)
        ) @ features + 1e-6 * np.eye(2)
        step = np.linalg.solve(hessian, features.T @ (targets - predictions))
        coefficients += step / max(1.0, np.abs(step).max())
    return float(coefficients[0]), float(coefficients[1])


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample at most ``max_examples`` labelled documents, deduplicated by id and by text."""
    toxic = F.max((F.col("toxic").cast("int") != 0).cast("int")).alias("toxic")
    valid_labels = (
        labels.select("doc_id", "toxic").dropna().groupBy("doc_id").agg(toxic)
    )
    sample_key = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53
    # Pre-filter so that the sort does not process many more rows than the limit keeps.
    sampled = (
        valid_labels.filter(sample_key * valid_labels.count() < 2 * max_examples + 100)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )

    labelled_texts = texts.join(F.broadcast(sampled), "doc_id")
    unique_by_id = labelled_texts.groupBy("doc_id", "toxic").agg(
        F.max("text").alias("text")
    )
    return staged(
        unique_by_id.groupBy("text").agg(F.min("doc_id").alias("doc_id"), toxic)
    )


def _select_discriminative_terms(
    examples: DataFrame, settings: ToxicitySettings
) -> pa.Array:
    """Select terms whose toxic share is significantly above that of all terms, using a G-test."""

    def count_by_label(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            text_indices, codes, terms = _terms(batch["text"])
            text_indices, codes, _ = _count_pairs(text_indices, codes, len(terms))
            toxic_counts = np.bincount(
                codes[batch["toxic"].to_numpy()[text_indices] == 1],
                minlength=len(terms),
            )
            yield [
                terms,
                toxic_counts,
                np.bincount(codes, minlength=len(terms)) - toxic_counts,
            ]

    sums = [F.sum(label).alias(label) for label in ("toxic", "harmless")]
    partial_counts = map_batches(
        examples, count_by_label, "term string, toxic bigint, harmless bigint"
    )
    counts = staged(partial_counts.groupBy("term").agg(*sums))
    toxic_total, harmless_total = counts.agg(*sums).first()
    if not toxic_total or not harmless_total:
        return pa.array([], pa.string())

    def lift(label: str, total: int) -> Column:
        return (
            F.col(label)
            / (F.col("toxic") + F.col("harmless"))
            * ((toxic_total + harmless_total) / total)
        )

    def g_contribution(label: str, total: int) -> Column:
        return F.coalesce(2 * F.col(label) * F.log(lift(label, total)), F.lit(0.0))

    g_statistic = g_contribution("toxic", toxic_total) + g_contribution(
        "harmless", harmless_total
    )
    is_discriminative = (lift("toxic", toxic_total) > 1) & (
        g_statistic >= settings.min_significance
    )
    top_terms = (
        counts.filter(is_discriminative)
        .orderBy(g_statistic.desc(), "term")
        .limit(settings.max_terms)
    )
    return top_terms.toArrow()["term"].combine_chunks()


def _compute_idf(term_counts: DataFrame, vocabulary_size: int) -> np.ndarray:
    terms, doc_counts = (
        term_counts.select(F.explode("terms")).groupBy("col").count().toArrow().columns
    )
    doc_frequencies = np.bincount(
        terms.to_numpy(), doc_counts.to_numpy(), vocabulary_size
    )
    return np.log((1 + term_counts.count()) / (1 + doc_frequencies)) + 1


def _with_nearest_neighbours(
    term_counts: DataFrame, model: Broadcast, k: int
) -> DataFrame:
    """Replace ``terms`` and ``times`` with ``evidence``, the model's ``k`` nearest examples."""
    passthrough_schema = term_counts.drop("terms", "times").schema
    passthrough_columns = passthrough_schema.names

    def search_partition(batches: Batches) -> Iterator[list]:
        examples, idf = model.value
        index = BlockMaxIndex(*_tfidf_vectors(examples, idf))
        ids, labels = (examples[name].to_numpy() for name in ("doc_id", "toxic"))
        for batch in batches:
            lengths, terms, weights = _tfidf_vectors(batch, idf)
            stops = np.cumsum(lengths)
            neighbour_counts = np.zeros(len(batch), np.int64)
            results = [(np.zeros(0, np.int64), np.zeros(0))]
            for row in np.flatnonzero(lengths):
                span = slice(stops[row] - lengths[row], stops[row])
                results.append(index.nearest(terms[span], weights[span], k))
                neighbour_counts[row] = len(results[-1][0])
            neighbour_indices, cosines = map(np.concatenate, zip(*results))
            fields = [ids[neighbour_indices], cosines, labels[neighbour_indices]]
            evidence = pa.StructArray.from_arrays(fields, ["doc_id", "cosine", "toxic"])
            yield [
                *batch.select(passthrough_columns).columns,
                to_list_array(evidence, neighbour_counts),
            ]

    return map_batches(
        term_counts,
        search_partition,
        f"{passthrough_schema.toDDL()}, {_EVIDENCE_SCHEMA}",
    )


def _weighted_vote(evidence: Column) -> Column:
    """Return the toxic share of the vote. Adding 1 to the total weight discounts distant examples."""

    def weight(example: Column) -> Column:
        return example["cosine"] / (1 - example["cosine"] + _MIN_DISTANCE)

    toxic_weight = F.aggregate(
        evidence, F.lit(0.0), lambda acc, x: acc + weight(x) * x["toxic"]
    )
    return toxic_weight / F.aggregate(
        evidence, F.lit(1.0), lambda acc, x: acc + weight(x)
    )


def _terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the text index and code of each word or stem occurrence, plus the term dictionary."""
    words = Words(texts, _SEPARATORS)
    word_codes, distinct_words = words.coded()
    normalised_words = pc.utf8_trim(pc.utf8_lower(distinct_words), _PUNCTUATION)
    stems = pc.utf8_replace_slice(normalised_words, _STEM_LETTERS, 2**31 - 1, "*")
    terms = pa.concat_arrays([normalised_words, stems]).dictionary_encode()
    term_codes = terms.indices.to_numpy().reshape(2, -1)[:, word_codes].ravel()
    return np.tile(words.owners(), 2), term_codes, terms.dictionary


def _count_pairs(
    text_indices: np.ndarray, codes: np.ndarray, num_terms: int
) -> tuple[np.ndarray, ...]:
    pairs, counts = np.unique(text_indices * num_terms + codes, return_counts=True)
    return *np.divmod(pairs, max(num_terms, 1)), counts


def _count_terms(vocabulary: pa.Array, texts: pa.Array) -> list[pa.ListArray]:
    text_indices, codes, terms = _terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()[codes]
    in_vocabulary = term_ids >= 0
    text_indices, term_ids, counts = _count_pairs(
        text_indices[in_vocabulary], term_ids[in_vocabulary], len(vocabulary)
    )
    lengths = np.bincount(text_indices, minlength=len(texts))
    return [to_list_array(term_ids, lengths), to_list_array(counts, lengths)]


def _tfidf_vectors(
    batch: pa.RecordBatch | pa.Table, idf: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return L2-normalised sparse TF-IDF vectors as row lengths, term ids and weights.

    Each non-empty row ends with the anchor term, whose id follows the last vocabulary id.
    """
    lengths = pc.list_value_length(batch["terms"]).to_numpy()
    terms, counts = (
        pc.list_flatten(batch[name]).to_numpy() for name in ("terms", "times")
    )
    ends = np.cumsum(lengths)[lengths > 0]
    weights = np.insert(counts * idf[terms], ends, ANCHOR_WEIGHT)
    lengths = lengths + (lengths > 0)
    terms = np.insert(terms, ends, len(idf))
    row_indices = lengths_to_parent_indices(lengths)
    return (
        lengths,
        terms,
        weights / np.sqrt(np.bincount(row_indices, weights**2))[row_indices],
    )
