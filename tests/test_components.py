"""Test query embeddings, PCA and the reports that use them."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_allclose

from aislewise.functions.vectors import blocks, weighted_row_sums
from aislewise.operators.partials import BatchAggregator
from aislewise.operators.pca import Projection
from aislewise.operators.searches import get_distinct_queries
from aislewise.operators.segments import box_plot_stats, silhouette, with_segment_names
from aislewise.operators.vector_format import VectorFormat
from aislewise.operators.word_vectors import word_encoder
from aislewise.queries import AS_OF, features, features_sql, segments
from aislewise.queries.search_log import last_30_days
from aislewise.sources.memory import create_local_df
from aislewise.sources.schemas import TOKEN_VECTORS
from aislewise.sources.tables import ShopData
from tests import brute_force
from tests.compare import assert_matches_sql, assert_same_rows, rows
from tests.shops import parse_time, create_df, token_vectors, write_shop

BOTH_ENCODERS = pytest.mark.parametrize(
    "limit", [1 << 30, 0], ids=["broadcast", "joined"]
)


@BOTH_ENCODERS
def test_query_embedding_is_mean_of_known_word_vectors(spark, limit):
    vocabulary = create_df(
        spark, TOKEN_VECTORS, [("red", [3, 0]), ("café", [0, 3]), ("12", [6, 6])]
    )
    expected = [
        ("RED_red, Café!", 3, [2.0, 1.0]),
        ("cafe\u0301 12", 1, [6.0, 6.0]),
        ("red12", 0, [0.0, 0.0]),
        ("", 0, [0.0, 0.0]),
        ("x " * 5000 + "red", 1, [3.0, 0.0]),
    ]
    queries = create_local_df(
        spark, [row[:1] for row in expected], "search_query string"
    )
    assert_same_rows(word_encoder(vocabulary, limit).encode(queries), expected)


def test_vocabulary_over_broadcast_limit_produces_same_embeddings(
    spark, awkward_shop, no_broadcast
):
    shop = ShopData(spark, awkward_shop)
    searches = last_30_days(shop, AS_OF)
    encoder = word_encoder(shop.token_vectors, broadcast_bytes=0)
    vectors = encoder.encode(get_distinct_queries(searches))
    assert_matches_sql(vectors, awkward_shop, features_sql.EMBED_QUERIES)
    assert_matches_sql(
        encoder.encode_users(searches), awkward_shop, features_sql.USER_FEATURES
    )


def test_weighted_row_sums_match_naive_sums():
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(20, 4))
    lengths = np.array([0, 3000, *rng.integers(0, 4, 2000)])
    indices = rng.integers(0, 20, lengths.sum())
    weights = rng.random(lengths.sum())
    groups = np.split(matrix[indices] * weights[:, None], lengths.cumsum()[:-1])
    assert_allclose(
        weighted_row_sums(matrix, indices, weights, lengths),
        [g.sum(axis=0) for g in groups],
    )


@pytest.mark.parametrize(("dimensions", "count"), [(1, 2), (384, 4), (10**6, 1503)])
def test_blocks_preserve_rows_and_shrink_as_dimensions_grow(dimensions, count):
    batches = [
        pa.array(range(1500)),
        pa.array([], pa.int64()),
        pa.array(range(1500, 1503)),
    ]
    row_blocks = list(blocks(batches, dimensions))
    assert pa.concat_arrays(row_blocks).to_pylist() == list(range(1503))
    assert len(row_blocks) == count


@pytest.mark.parametrize("direct_cells", [0, 1000], ids=["shuffled", "direct"])
def test_aggregates_partial_sums_across_partitions(spark, direct_cells):
    aggregator = BatchAggregator(spark.range(25_000, numPartitions=2), direct_cells)
    total = aggregator.total(
        lambda batch: [len(batch), 0, batch["id"].to_numpy().sum()], 3
    )
    assert total.tolist() == [25_000, 0, sum(range(25_000))]


def test_pca_matches_reference_svd(spark, filled_shop):
    users = brute_force.user_features(filled_shop)
    projected = features.pca_project(spark, filled_shop).toPandas()
    projected = projected.set_index("user_id").sort_index()
    assert list(projected.index) == list(users.index)
    assert_allclose(projected, brute_force.components(users), atol=1e-8)

    _, variance_ratios = brute_force.principal_axes(brute_force.embedding_matrix(users))
    expected = list(
        zip(range(1, 6), variance_ratios.tolist(), variance_ratios.cumsum().tolist())
    )
    assert_same_rows(features.pca_explained_variance(spark, filled_shop), expected)


def test_pca_on_collinear_points_has_zero_second_component(spark):
    points = create_local_df(
        spark, [([1.0, 2.0],), ([2.0, 4.0],), ([3.0, 6.0],)], "v array<double>"
    )
    projection = Projection.fit(points, "v", VectorFormat(2))
    assert_allclose(projection.axes, [[5**-0.5, 2 * 5**-0.5], [0, 0]])
    assert projection.variance_ratios.tolist() == [1, 0]
    expected = [(-(5**0.5), 0.0), (0.0, 0.0), (5**0.5, 0.0)]
    assert_same_rows(
        projection.apply(points, "v", VectorFormat(2)), expected, ordered=True
    )


def test_identical_embeddings_have_zero_variance_and_components_capped_at_user_count(
    spark, tmp_path
):
    searches = [
        (user, "red desk lamp", [], parse_time("2025-06-09"), None) for user in "aaab"
    ]
    data_dir = write_shop(
        tmp_path, user_searches=searches, token_vectors=token_vectors()
    )
    expected = [(user, 0.0, 0.0, None, None, None) for user in "ab"]
    assert sorted(rows(features.pca_project(spark, data_dir))) == expected
    assert features.pca_explained_variance(spark, data_dir).isEmpty()


def test_segment_names_points_and_categories_match_reference(spark, filled_shop):
    users = brute_force.user_features(filled_shop)
    clusters = brute_force.rule_segments(users)
    components = brute_force.components(users)
    expected_names, category_counts = [], {}
    for cluster, members in users.groupby(clusters):
        stats = (
            cluster,
            members["search_count"].mean(),
            members["search_click_ratio"].mean(),
        )
        profile = components[clusters == cluster].mean(axis=0).tolist()
        name = brute_force.segment_name(*stats, profile)
        expected_names.append(
            (*stats, profile, name, brute_force.segment_name(*stats, []))
        )
        for category, count in brute_force.top_three_categories(
            members["main_category"]
        ):
            category_counts.setdefault((name, category), []).append(count)
    assert_same_rows(segments.segment_names(spark, filled_shop), expected_names)

    expected_categories = [
        (*key, len(counts), sum(counts) / len(counts))
        for key, counts in category_counts.items()
    ]
    assert_same_rows(
        segments.segment_name_categories(spark, filled_shop), expected_categories
    )

    user_features = users.assign(
        embedding_pc_1=components[:, 0], embedding_pc_2=components[:, 1]
    )
    expected_points = [
        (f"{x}_vs_{y}", user, int(clusters[user]), float(row[x]), float(row[y]))
        for user, row in user_features.iterrows()
        for x, y in [
            ("search_count", "click_count"),
            ("search_count", "search_click_ratio"),
            ("click_count", "search_click_ratio"),
            ("embedding_pc_1", "embedding_pc_2"),
        ]
    ]
    assert_same_rows(segments.segment_points(spark, filled_shop), expected_points)


def test_naming_rules_apply_in_order_with_strict_inequalities(spark):
    cases = [
        (0, 0.71, 25.0, [1.0, 0.0, 0.0], "High-Intent Shoppers"),
        (1, 0.1, 21.0, [1.0, 0.0, 0.0], "Research-Oriented Users"),
        (2, 0.29, 20.0, [1.0, 0.0, 0.0], "Window Shoppers"),
        (3, 0.7, 20.0, [1.0, 1.0, 0.0], "Tech-Focused Users"),
        (4, 0.3, 5.0, [-9.0, 1.0, 0.0], "Fashion-Focused Users"),
        (5, 0.5, 5.0, [0.0, 0.0, 1.0], "Semantic Group 5"),
        (6, 0.5, 5.0, [], "Balanced Users"),
    ]
    schema = "cluster int, avg_click_ratio double, avg_searches double, semantic_profile array<double>"
    profiles = create_local_df(spark, [case[:4] for case in cases], schema)
    assert_same_rows(with_segment_names(profiles).drop("fallback_name"), cases)


def test_box_plot_interpolates_quartiles_and_excludes_outliers_from_whiskers(spark):
    values = [(0, 1.0), (0, 2.0), (0, 3.0), (0, 10.0), (1, 7.0)]
    stats = box_plot_stats(
        create_local_df(spark, values, "cluster int, ratio double"), "ratio"
    )
    expected = [
        (0, 4, 1.75, 2.5, 4.75, 1.0, 3.0, 1),
        (1, 1, 7.0, 7.0, 7.0, 7.0, 7.0, 0),
    ]
    assert_same_rows(stats, expected)


@pytest.mark.parametrize(
    ("points", "expected"),
    [
        ([(0, 1.0), (0, 5.0)], [(0, 2, 0.0)]),
        ([(0, 1.0), (0, 1.0), (1, 9.0)], [(0, 2, 1.0), (1, 1, 0.0)]),
        ([(0, 1.0), (0, 1.0), (1, 1.0), (1, 1.0)], [(0, 2, 0.0), (1, 2, 0.0)]),
    ],
    ids=["one cluster", "lone user", "no distances"],
)
def test_silhouette_is_zero_when_undefined(spark, points, expected):
    users = create_local_df(spark, points, "cluster int, x double")
    assert_same_rows(silhouette(users, ["x"]), expected)
