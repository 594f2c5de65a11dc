"""Test toxicity scoring: exact nearest neighbours, calibration, held-out accuracy and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.llm import queries
from aislewise.llm.block_max import BlockMaxIndex
from aislewise.llm.corpus import read_table
from aislewise.llm.toxicity import (
    ANCHOR_WEIGHT,
    ToxicitySettings,
    fit_calibration,
    score_documents,
)
from aislewise.sources.memory import create_local_df
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import documents, edge_case_rows, generate_prose, with_clashes

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Nonsense words used as placeholders for insults.
INSULTS = ["zugwump", "quibbox", "vumpkix", "gzorpy"]


def labelled_corpus(size: int) -> tuple[list[tuple], list[tuple]]:
    rng, docs, labels = random.Random(0), [], []
    for doc_id in range(1000, 1000 + size):
        insults = rng.choices(INSULTS, k=rng.randint(1, 5)) if doc_id % 5 == 0 else []
        docs.append((doc_id, " ".join([generate_prose(doc_id, 3), *insults])))
        labels.append((doc_id, int(bool(insults))))
    return docs, labels


@pytest.mark.parametrize(("block_size", "k"), [(1, 3), (4, 1), (16, 10), (64, 500)])
def test_index_top_k_matches_brute_force(block_size, k):
    rng = np.random.default_rng(block_size)
    items = rng.integers(1, 4, (400, 30)) * (rng.random((400, 30)) < 0.1)
    items = items[items.any(axis=1)].astype(float)
    index = BlockMaxIndex(
        (items > 0).sum(axis=1), items.nonzero()[1], items[items > 0], block_size
    )

    for query in rng.integers(1, 3, (80, 33)) * (rng.random((80, 33)) < 0.15):
        dot_products = items @ query[:30]
        top_k = [
            item
            for item in np.argsort(-dot_products, kind="stable")[:k]
            if dot_products[item] > 0
        ]
        neighbours, scores = index.nearest(
            np.flatnonzero(query), query[query > 0].astype(float), k
        )
        assert (neighbours.tolist(), scores.tolist()) == (
            top_k,
            dot_products[top_k].tolist(),
        )


def test_calibration_recovers_logistic_parameters():
    rng = np.random.default_rng(0)
    votes = rng.random(50_000)
    labels = (rng.random(50_000) < 1 / (1 + np.exp(3 - 5 * votes))).astype(int)
    assert fit_calibration(votes, labels) == pytest.approx((5, -3), abs=0.15)


def test_evidence_lists_nearest_examples_by_tf_idf_cosine(spark):
    docs, labels = labelled_corpus(500)
    labels_df = create_local_df(spark, labels[:400], LABELS_SCHEMA)
    result = rows(
        score_documents(
            documents(spark, docs), labels_df, ToxicitySettings(neighbours=5)
        )
    )

    term_counts = np.array(
        [[text.count(insult) for insult in INSULTS] for _, text in docs]
    )
    idf = np.log(501 / (1 + (term_counts > 0).sum(axis=0))) + 1
    word_weights = stem_weights = term_counts * idf
    vectors = np.c_[word_weights, stem_weights, ANCHOR_WEIGHT * term_counts.any(axis=1)]
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    for doc_id, score, evidence in result:
        similarities = (vectors[:400] @ vectors[doc_id - 1000]).round(11)
        nearest = [
            i
            for i in np.argsort(-similarities, kind="stable")[:5]
            if similarities[i] > 0
        ]
        expected = [(1000 + i, similarities[i], 1) for i in nearest]
        assert_same_rows(
            [tuple(example.values()) for example in evidence], expected, ordered=True
        )
        assert score > 0.9 if doc_id % 5 == 0 else score < 0.05


def test_distinguishes_single_insult_from_repeated_abuse_regardless_of_padding(spark):
    def make_text(seed: int, n_insults: int, sentences: int = 3) -> str:
        return " ".join([generate_prose(seed, sentences), *[INSULTS[0]] * n_insults])

    insult_counts = {
        doc_id: {0: 4, 1: 5, 2: 1}.get(doc_id % 10, 0) for doc_id in range(400)
    }
    labels_df = create_local_df(
        spark,
        [(doc_id, int(n > 1)) for doc_id, n in insult_counts.items()],
        LABELS_SCHEMA,
    )
    unlabelled = [
        (-3, make_text(900, 1)),
        (-2, make_text(901, 4)),
        (-1, make_text(902, 4, sentences=3000)),
    ]
    docs = documents(
        spark,
        [
            *unlabelled,
            *((doc_id, make_text(doc_id, n)) for doc_id, n in insult_counts.items()),
        ],
    )

    scores = score_documents(docs, labels_df).filter("doc_id < 0").orderBy("doc_id")
    single_score, repeated_score, padded_score = (score for _, score, _ in rows(scores))
    assert single_score < 0.1 and repeated_score == padded_score > 0.9


def test_scores_depend_only_on_text_with_edge_case_rows_and_labels(spark, no_broadcast):
    docs, labels = labelled_corpus(300)
    trailing_insult_text = f"{generate_prose(0, 4000)} «ZUGWUMP»,quibboxes!"
    edge_cases = [
        *edge_case_rows(),
        (None, trailing_insult_text),
        (12, trailing_insult_text),
        docs[0],
        docs[0],
    ]
    labels += [(None, 1), (1, None), (4, 0), (5, 0), (1000, 0), (1000, 1), (99_999, 1)]
    input_dfs = documents(spark, docs + edge_cases), create_local_df(
        spark, labels, LABELS_SCHEMA
    )

    result = rows(
        score_documents(
            *map(with_clashes, input_dfs), ToxicitySettings(max_examples=250)
        )
    )
    lowercased = [
        (doc_id, (text or "").lower()) for doc_id, text, *_ in docs + edge_cases
    ]
    expected = [
        (doc_id, any(insult in text for insult in INSULTS))
        for doc_id, text in lowercased
    ]
    assert_same_rows([(doc_id, score >= 0.7) for doc_id, score, _ in result], expected)
    assert (
        len({example["doc_id"] for *_, evidence in result for example in evidence}) < 60
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0.5), ([(1, 0), (7, 0)], 0.25), ([(7, 1)], 2 / 3)]
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    scores = score_documents(
        documents(spark, edge_case_rows()),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )
    assert [row[1] for row in rows(scores)] == pytest.approx(
        [score] * len(edge_case_rows()), abs=1e-4
    )


def test_empty_input_returns_no_rows(spark):
    assert not rows(
        score_documents(
            documents(spark, []), create_local_df(spark, [(1, 1)], LABELS_SCHEMA)
        )
    )


def test_query_is_accurate_on_held_out_labels(spark, sample_shop):
    scores = queries.toxicity_scores(spark, sample_shop)
    held_out = scores.filter("held_out").join(
        read_table(spark, sample_shop, "labels"), "doc_id"
    )
    positive_rates = dict(rows(held_out.groupBy("toxic").agg(F.avg("predicted"))))
    assert positive_rates[1] >= 0.7 and positive_rates[0] <= 0.02
