"""Test source mixing: target redistribution and balanced, unbiased cube-method sampling."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.llm import mixing, queries, queries_sql
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.llm.corpora import documents, edge_case_rows, with_clashes, words_of


def expected_mixture_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    targets, active_sources = dict.fromkeys(sizes, 0.0), {
        name for name in sizes if weights[name] > 0
    }
    excess = budget * sum(sizes.values())
    while excess > 1e-9 and active_sources:
        total = sum(weights[name] for name in active_sources)
        targets |= {
            name: targets[name] + excess * weights[name] / total
            for name in active_sources
        }
        caps = {name: float(max_copies * sizes[name]) for name in active_sources}
        capped = {name: cap for name, cap in caps.items() if targets[name] >= cap}
        excess = sum(targets[name] - cap for name, cap in capped.items())
        targets, active_sources = targets | capped, active_sources - set(capped)
    return targets


def generate_skewed_documents(spark, count: int):
    """Generate documents with long-tailed sizes, about a third of them from one source."""
    rng = random.Random(0)
    sources = ["hot"] * 4 + list("abcdefg") + [None]
    texts = ("w " * int(rng.lognormvariate(3, 1)) for _ in range(count))
    return documents(
        spark, [(i, text, rng.choice(sources)) for i, text in enumerate(texts)]
    )


def with_word_counts(docs) -> list[tuple]:
    doc_rows = rows(docs.select("doc_id", "source", "text"))
    return [(doc_id, source, len(words_of(text))) for doc_id, source, text in doc_rows]


def test_plan_assigns_size_and_source_target_to_every_row(any_corpus):
    docs = with_word_counts(any_corpus)
    sizes = Counter()
    for _, source, size in docs:
        sizes[source] += size
    order = sorted(sizes, key=lambda source: (source is None, source))
    targets = expected_mixture_targets(
        sizes, {source: (3, 1, 2)[i % 3] for i, source in enumerate(order)}, 1.5, 2
    )

    plan = mixing.plan_mix(any_corpus, mixing.round_robin_weights([3, 1, 2]), 1.5, 2)
    actual = rows(
        plan.select("doc_id", "source", "size", "source_size", "target", "copies")
    )
    expected = [(*doc, sizes[doc[1]], targets[doc[1]]) for doc in docs]
    assert_same_rows([row[:-1] for row in actual], expected)
    assert all(
        abs(copies - target / max(total, 1)) < 1 for *_, total, target, copies in actual
    )


@pytest.mark.parametrize("budget", [0.0, 0.4, 1.7, 9.0])
def test_budget_is_redistributed_by_weight_up_to_source_caps(spark, budget):
    sizes = {"a": 100, "b": 10, "c": 0, "d": 50, None: 40}
    weights = {"a": 1, "b": 5.5, "c": 2, "d": 0, None: 1}
    sizes_df = spark.createDataFrame(list(sizes.items()), "source string, size bigint")
    actual = mixing.source_targets(
        sizes_df, mixing.weights_by_source(weights), budget, 3
    )
    expected = expected_mixture_targets(sizes, weights, budget, 3)
    assert_same_rows(actual.select("source", "target"), list(expected.items()))


def test_multilevel_sampling_is_balanced_and_independent_of_partitioning(spark):
    docs = generate_skewed_documents(spark, 3000)
    weights = mixing.round_robin_weights([3, 1, 2])
    plan = mixing.plan_mix(docs, weights, 0.9, block_size=120).cache()
    source_totals = plan.groupBy("source", "target", "source_size").agg(
        F.sum(F.col("copies") * F.col("size")), F.sum("copies"), F.count("*")
    )
    for _, target, size, n_words, n_copies, n_docs in rows(source_totals):
        assert abs(n_words - target) <= 0.002 * target + 1
        assert abs(n_copies - n_docs * target / size) < 4
    assert_same_rows(
        mixing.plan_mix(docs.repartition(7), weights, 0.9, block_size=120), plan
    )
    plan.unpersist()


def test_mix_meets_budget_with_heavily_duplicated_row(spark):
    other_rows = [(i, "four words in all") for i in range(2, 1002)]
    docs = documents(spark, [(1, "one two three")] * 3000 + other_rows)
    mixed = mixing.mix_corpus(docs, F.lit(1), budget=0.5)
    assert (
        abs(sum(len(words_of(text)) for (text,) in rows(mixed.select("text"))) - 6500)
        <= 2
    )


def test_flight_phase_preserves_totals_and_inclusion_probabilities():
    rng = np.random.default_rng(0)
    sizes = np.r_[rng.lognormal(4, 1, 50).round(), [7] * 10]
    inclusion_probs = rng.random(60)
    samples = np.array(
        [mixing.run_flight_phase(inclusion_probs, sizes, rng) for _ in range(1500)]
    )
    np.testing.assert_allclose(samples @ sizes, inclusion_probs @ sizes)
    np.testing.assert_allclose(samples.sum(axis=1), inclusion_probs.sum())
    assert (samples % 1 > 0).sum(axis=1).max() <= mixing.LANDING_SIZE
    np.testing.assert_allclose(samples.mean(axis=0), inclusion_probs, atol=0.05)


def test_mix_contains_planned_copies_of_each_document(spark):
    docs = with_clashes(documents(spark, edge_case_rows()))
    weights = mixing.round_robin_weights([3, 1, 2])
    plan = rows(
        mixing.plan_mix(docs, weights, 1.5).select("doc_id", "source", "size", "copies")
    )
    mixed = mixing.mix_corpus(docs, weights, 1.5)
    assert mixed.columns == docs.columns
    assert_same_rows(
        with_word_counts(mixed), [row[:-1] for row in plan for _ in range(row[-1])]
    )


def test_query_meets_targets_within_tolerance_even_for_small_sources(
    spark, sample_shop
):
    mix = queries.source_mix(spark, sample_shop)
    planned = mix.select("doc_id", "size", "source_size", "target")
    assert_matches_sql(planned, sample_shop, queries_sql.SOURCE_TARGETS)
    for _, target, sampled_words in rows(mix.groupBy("source", "target").sum("taken")):
        assert sampled_words == pytest.approx(target, rel=0.01)
