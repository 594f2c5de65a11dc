"""Test lattice likelihoods and the word baseline against brute-force implementations."""

import math
import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislewise.llm import language_model, queries, queries_sql
from aislewise.llm.corpus import in_fold, read_table
from aislewise.llm.encoding import get_tokenizer_path
from aislewise.llm.language_model import (
    END_TOKEN,
    PieceModel,
    fit_piece_probabilities,
    score_documents,
    word_counts,
)
from aislewise.llm.lattice import Lattice, PieceTrie
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpora import documents, lower_ascii, generate_prose, words_of

PIECES = [b" ", b"a", b"b", b" a", b"ab", b"ba", b"aba", b" bab", b"bbbb"]
PROBS = np.arange(1, 10) / 50


@pytest.fixture(scope="module")
def prior() -> PieceModel:
    return language_model.read_vocabulary(
        get_tokenizer_path(queries.SCORING_VOCABULARY)
    )


def segmentations(text: bytes) -> list[list[int]]:
    if not text:
        return [[]]
    prefix_ids = (
        piece_id for piece_id, piece in enumerate(PIECES) if text.startswith(piece)
    )
    return [
        [n, *rest] for n in prefix_ids for rest in segmentations(text[len(PIECES[n]) :])
    ]


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=8), min_size=1, max_size=5))
def test_forward_backward_sums_over_all_segmentations(words):
    lattice = Lattice(pa.array(words), PieceTrie(PIECES), np.log(PROBS))
    likelihoods = []
    expected_counts = np.zeros(len(PIECES))
    for word in words:
        paths = segmentations(f" {word}".encode())
        likelihoods.append(sum(PROBS[path].prod() for path in paths))
        for path in paths:
            np.add.at(expected_counts, path, 3 * PROBS[path].prod() / likelihoods[-1])
    np.testing.assert_allclose(lattice.log_likelihoods(), np.log(likelihoods))
    np.testing.assert_allclose(
        lattice.expected_uses(np.full(len(words), 3)), expected_counts
    )


def brute_force(
    docs: list[tuple], train_texts: list[str], model: PieceModel
) -> list[tuple]:
    counts = Counter(
        word
        for text in train_texts
        for word in [*words_of(lower_ascii(text)), END_TOKEN]
    )
    total = counts.total()
    log_probs = dict(zip(model.pieces, model.log_probs))
    max_piece_len = max(map(len, log_probs))

    @cache
    def log_likelihood(word: str) -> float:
        encoded, forward = f" {word}".encode(), [0.0]
        for end in range(1, len(encoded) + 1):
            starts = (
                i
                for i in range(max(0, end - max_piece_len), end)
                if encoded[i:end] in log_probs
            )
            terms = [forward[i] + log_probs[encoded[i:end]] for i in starts]
            forward.append(
                max(terms)
                + math.log(sum(math.exp(term - max(terms)) for term in terms))
            )
        return forward[-1] if word else model.log_end

    def score_text(text: str | None) -> tuple:
        tokens = [*words_of(lower_ascii(text)), END_TOKEN]
        baseline = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        return (
            len(tokens),
            n_known,
            total,
            baseline,
            sum(map(log_likelihood, tokens)) / math.log(10),
        )

    return [(doc_id, *score_text(text)) for doc_id, text in docs]


def test_scores_match_brute_force_regardless_of_broadcast_size(any_corpus, prior):
    train_docs = any_corpus.filter(~in_fold(1, 2))
    counts = word_counts(train_docs)
    model = fit_piece_probabilities(prior, counts, passes=1)
    texts = [text for (text,) in rows(train_docs.select("text"))]
    expected = brute_force(rows(any_corpus.select("doc_id", "text")), texts, model)
    for common_words in (0, 300):
        assert_same_rows(
            score_documents(any_corpus, model, counts, common_words), expected
        )
    assert np.exp(model.log_probs).sum() + math.exp(model.log_end) == pytest.approx(1)


@settings(deadline=None)
@given(st.lists(st.text("aZÉ \t\n\x0b\x0c\r\x00\x1c\x85\xa0", max_size=8), min_size=1))
def test_tokenize_returns_words_and_end_token(texts):
    expected = [[*words_of(lower_ascii(text)), END_TOKEN] for text in texts]
    assert language_model._tokenize(pa.array(texts)).to_pylist() == expected


def test_word_likelihood_is_not_recomputed_per_task(spark, no_broadcast, prior):
    edge_count = spark.sparkContext.accumulator(0)

    class CountingLogProbs:
        """Log probability wrapper that counts lookups, one per lattice edge."""

        def __getitem__(self, piece_ids):
            edge_count.add(len(piece_ids))
            return prior.log_probs[piece_ids]

    def count_evaluated_edges(n_partitions: int) -> int:
        docs = (
            spark.range(0, 8, 1, n_partitions)
            .toDF("doc_id")
            .withColumn("text", F.lit(generate_prose(1)))
        )
        model = PieceModel(prior.pieces, CountingLogProbs(), prior.log_end)
        initial_count = edge_count.value
        assert (
            len(rows(score_documents(docs, model, word_counts(docs), common_words=0)))
            == 8
        )
        return edge_count.value - initial_count

    assert count_evaluated_edges(8) == count_evaluated_edges(1) > 0


def test_fitting_improves_held_out_scores_and_penalizes_gibberish(
    spark, sample_shop, prior
):
    docs = read_table(spark, sample_shop, "documents")
    counts = word_counts(docs.filter(~in_fold(2, 7)))
    held_out = docs.filter(in_fold(2, 7))
    model = fit_piece_probabilities(prior, counts)

    def sum_scores(df, scorer: PieceModel) -> float:
        return score_documents(df, scorer, counts).agg(F.sum("score")).first()[0]

    # Deliberately corrupt each text by shuffling its characters.
    rng = random.Random(0)
    originals = rows(held_out.select("doc_id", "text"))
    shuffled = [(i, "".join(rng.sample(text, len(text)))) for i, text in originals]
    fitted_score = sum_scores(held_out, model)
    assert fitted_score > 0.9 * sum_scores(held_out, prior)
    assert fitted_score > 0.7 * sum_scores(documents(spark, shuffled), model)


def test_query_baseline_matches_sql(spark, sample_shop):
    baseline = queries.likelihood_scores(spark, sample_shop).drop("score")
    assert_matches_sql(baseline, sample_shop, queries_sql.WORD_BASELINE)
