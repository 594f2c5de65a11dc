"""Test embedding near-deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from aislewise.llm import queries
from aislewise.llm.corpus import read_table
from aislewise.llm.embedding_dedup import near_duplicates, fit_principal_axes
from aislewise.sources.memory import create_local_df
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import with_clashes
from tests.llm.graphs import reachable_nodes, min_non_null_id

VECTORS_SCHEMA = "vec_id bigint, embedding array<float>, label int"


def brute_force(df, threshold: float) -> list[tuple]:
    vectors = rows(df.select("vec_id", "embedding", "label"))
    edges = []
    groups = {}
    for idx, (_, values, label) in enumerate(vectors):
        is_finite = all(
            value is not None and math.isfinite(value) for value in values or []
        )
        if label is not None and is_finite and any(values or []):
            groups.setdefault((label, len(values)), []).append(idx)
    for members in groups.values():
        matrix = np.array([vectors[idx][1] for idx in members])
        norms = np.linalg.norm(matrix, axis=1)
        matches = np.argwhere(
            np.triu(matrix @ matrix.T / np.outer(norms, norms) >= threshold, 1)
        )
        edges += [(members[a], members[b]) for a, b in matches]

    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(vectors)).tolist()
    components = reachable_nodes(range(len(vectors)), edges)
    min_ids = [
        min_non_null_id(vectors[node][0] for node in components[idx])
        for idx in components
    ]
    return [
        (vec_id, degree, min_id, vec_id is not None and vec_id == min_id)
        for (vec_id, _, _), degree, min_id in zip(vectors, degrees, min_ids)
    ]


def test_embedding_groups_match_brute_force(spark, sample_shop):
    expected = brute_force(read_table(spark, sample_shop, "embeddings"), 0.93)
    assert_same_rows(queries.embedding_groups(spark, sample_shop), expected)


@pytest.mark.parametrize(("threshold", "tile_size"), [(0.93, 300), (0.99, 40)])
def test_finds_dense_clusters_chains_and_duplicates_across_tiles(
    spark, no_broadcast, threshold, tile_size
):
    rng = np.random.default_rng(0)
    scattered = rng.normal(size=(700, 24)) * 0.6 ** np.arange(24)
    dense_cluster = rng.normal(size=24) + 0.22 * rng.normal(size=(500, 24))
    matrix = np.vstack([scattered, dense_cluster, np.tile(scattered[0], (600, 1))])
    ids = rng.permutation(1800).tolist()
    vectors = [(i, row, int(i % 7 == 0)) for i, row in zip(ids, matrix.tolist())]
    df = create_local_df(spark, vectors, VECTORS_SCHEMA)
    assert_same_rows(
        near_duplicates(df, threshold, tile_size), brute_force(df, threshold)
    )


def test_handles_edge_case_vectors_ids_and_conflicting_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    vectors = [(10 + i, values, 1) for i, values in enumerate(invalid_vectors * 2)] + [
        (1, [3.0, 4.0], 1),
        (1, [3.0, 4.0], 1),
        (2, [0.0, 5.0], 1),
        (3, [0.0, 3e38], 1),
        (4, [0.0, 1e-44], 1),
        (5, [3.0, 4.0], None),
        (6, [3.0, 4.0], None),
        (7, [3.0, 4.0, 0.0], 1),
        (8, [1.0] * 3000, 1),
        (9, [1.0] * 2999 + [2.0], 1),
        (None, [3.0, 4.0], 1),
        (None, [3.0, 4.0], 2),
    ]
    df = with_clashes(create_local_df(spark, vectors, VECTORS_SCHEMA))
    actual = rows(near_duplicates(df, threshold=0.8))
    assert_same_rows(actual, brute_force(df, 0.8))
    assert (2, 5, 1, False) in actual


@pytest.mark.parametrize("vectors", [[], [(1, None, 1)], [(1, [2.0], 1)]])
def test_empty_or_single_row_input_has_no_duplicates(spark, vectors):
    result = near_duplicates(create_local_df(spark, vectors, VECTORS_SCHEMA))
    assert rows(result) == [(1, 0, 1, True)] * len(vectors)


def test_principal_axes_are_orthonormal_and_sorted_by_descending_variance(spark):
    matrix = (
        np.random.default_rng(0).normal(size=(400, 5)) * [1, 9, 3, 0.1, 5]
    ).astype(np.float32)
    axes = fit_principal_axes(
        create_local_df(spark, zip(matrix.tolist()), "embedding array<float>")
    )
    np.testing.assert_allclose(axes.T @ axes, np.eye(5), atol=1e-12)
    variances = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True) @ axes).var(
        axis=0
    )
    assert variances.tolist() == sorted(variances, reverse=True)
