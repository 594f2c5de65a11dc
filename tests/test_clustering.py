"""Test k-means and the jobs that use it against a reference k-means++ on the same points."""

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from aislewise.functions.calendar import TimeWindow
from aislewise.operators import kmeans
from aislewise.operators.clusters import Clustering, ClusteringSpec
from aislewise.operators.features import BEHAVIOUR_FEATURES
from aislewise.operators.pairs import FEATURE_PAIRS
from aislewise.operators.segment_model import BEHAVIOUR_ARCHETYPES
from aislewise.operators.vector_format import VectorFormat
from aislewise.operators.word_vectors import word_encoder
from aislewise.plans import segmentation
from aislewise.queries import AS_OF, clustering, features, features_sql, segments
from aislewise.queries.search_log_sql import searches_between_sql
from aislewise.sources import csv_exports
from aislewise.sources.journal import Journal
from aislewise.sources.memory import create_local_df
from aislewise.sources.tables import ShopData
from tests import brute_force
from tests.brute_force import assert_good_clustering, cluster_means, squared_distances
from tests.compare import (
    CSV_READ_OPTIONS,
    assert_matches_sql,
    assert_same_rows,
    rows,
    run_sql,
)
from tests.shops import parse_time, token_vectors, write_shop


def index_by_user(result) -> pd.DataFrame:
    pdf = result if isinstance(result, pd.DataFrame) else result.toPandas()
    return pdf.set_index("user_id").sort_index()


def create_points_df(spark, points: np.ndarray):
    return create_local_df(
        spark, enumerate(points.tolist()), "id bigint, point array<double>"
    )


def predict_labels(df, model: Clustering) -> list[int]:
    return [label for _, label in sorted(rows(df.select("id", model.cluster("point"))))]


@pytest.fixture(scope="module")
def long_tailed_points() -> np.ndarray:
    rng = np.random.default_rng(3)
    return np.vstack([rng.lognormal(size=(6000, 3)), [[900, 700, 1], [2, 400, 300]]])


def test_fit_finds_outliers_and_is_independent_of_partitioning(
    spark, long_tailed_points
):
    df = create_points_df(spark, long_tailed_points)
    specs = [ClusteringSpec("point", VectorFormat(3), 6)]
    [model], [refitted_model] = (
        kmeans.fit(df.repartition(n), specs, ["id"]) for n in (1, 5)
    )
    assert_good_clustering(long_tailed_points, predict_labels(df, model), 6)
    assert_allclose(refitted_model.centers, model.centers)


def test_fit_finds_small_distant_cluster_in_large_input_and_converges(spark):
    rng = np.random.default_rng(5)
    inliers = rng.normal(size=(120_000, 2)) + 5 * rng.integers(2, size=(120_000, 2))
    points = np.vstack([inliers, rng.normal(size=(12, 2)) + 400])
    df = create_points_df(spark, points)
    specs = [ClusteringSpec("point", VectorFormat(2), 5)]
    [model], [refitted_model] = (
        kmeans.fit(df.repartition(n), specs, ["id"]) for n in (3, 8)
    )

    labels = np.array(predict_labels(df, model))
    assert_good_clustering(points, labels, 5)
    assert model.sizes[-1] == 12
    assert np.array_equal(
        squared_distances(points, cluster_means(points, labels)).argmin(axis=1), labels
    )
    assert_allclose(refitted_model.centers, model.centers)


def test_scoring_reproduces_training_labels(spark, sample_shop, tmp_path):
    shop = ShopData(spark, sample_shop)
    job_args = (
        shop.searches,
        word_encoder(shop.token_vectors),
        str(tmp_path),
        TimeWindow(AS_OF),
    )
    fitted = index_by_user(
        segmentation.train_model(*job_args, components=3, clusters=7)
    )
    assert fitted["cluster"].nunique() == 7 and "embedding_pc_4" not in fitted
    assert index_by_user(segmentation.score_users(*job_args))["cluster"].equals(
        fitted["cluster"]
    )


def test_rare_point_near_mean_gets_own_cluster(spark):
    points = np.array([[-1.0], [1.0]] * 2000 + [[0.01]])
    specs = [ClusteringSpec("point", VectorFormat(1), 5)]
    [model] = kmeans.fit(create_points_df(spark, points), specs, ["id"])
    assert model.sizes.tolist() == [2000, 1, 2000]


def test_kmeans_segments_match_reference_quality(spark, filled_shop):
    users = brute_force.user_features(filled_shop)
    points = brute_force.segment_points(users)
    result = index_by_user(clustering.kmeans_segments(spark, filled_shop))
    labels = result["cluster"].to_numpy()
    assert result[["search_count", "click_count"]].equals(
        users[["search_count", "click_count"]]
    )
    assert_good_clustering(points, labels, 5)
    distances_sq = ((points - cluster_means(points, labels)[labels]) ** 2).sum(axis=1)
    assert_allclose(result["distance_sq"], distances_sq, atol=1e-8)


def test_user_segmentation_adds_segment_profile_to_each_user(spark, filled_shop):
    users = brute_force.user_features(filled_shop)
    result = index_by_user(clustering.user_segmentation(spark, filled_shop))
    assert result["main_category"].equals(users["main_category"])
    assert_good_clustering(brute_force.segment_points(users), result["cluster"], 5)

    components = brute_force.components(users)
    for cluster, members in users.groupby(result["cluster"]):
        avg_searches, avg_clicks, avg_ratio = members[list(BEHAVIOUR_FEATURES)].mean()
        profile = components[result["cluster"] == cluster].mean(axis=0)
        top_categories = [
            category
            for category, _ in brute_force.top_three_categories(
                members["main_category"]
            )
        ]
        for row in result.loc[members.index].itertuples():
            assert (row.segment_size, list(row.top_categories)) == (
                len(members),
                top_categories,
            )
            assert row.segment_name == brute_force.segment_name(
                cluster, avg_searches, avg_ratio, profile
            )
            metrics = [
                row.avg_searches,
                row.avg_clicks,
                row.avg_click_ratio,
                *row.semantic_profile,
            ]
            assert_allclose(
                metrics, [avg_searches, avg_clicks, avg_ratio, *profile], atol=1e-8
            )


def test_segmentation_job_publishes_exports_model_and_charts(
    spark, awkward_shop, tmp_path
):
    shop = ShopData(spark, awkward_shop)
    output_dir = str(tmp_path)
    encoder = word_encoder(shop.token_vectors)
    user_count = len(brute_force.user_features(awkward_shop))
    for days in (20, 30):
        segmentation.segment_users(
            shop.searches, encoder, output_dir, AS_OF, days, 2, 3
        )

    assert (
        spark.read.csv(f"{output_dir}/user_features_csv", **CSV_READ_OPTIONS).count()
        == user_count
    )
    journal = Journal(spark, output_dir)
    expected_counts = {
        "user_segments": user_count,
        "segment_report": 3,
        "explained_variance": 2,
        "chart_shares": 3,
        "chart_points": 4 * user_count,
        "chart_ratio_quartiles": 3,
        "pair_clusters": 3 * user_count,
        "pair_report": 9,
    }
    actual_counts = {
        name: spark.read.parquet(*journal.paths(name)).count()
        for name in expected_counts
    }
    assert actual_counts == expected_counts
    assert journal.paths("chart_categories") and journal.paths("chart_search_histogram")
    assert not csv_exports.read_exported_searches(journal).isEmpty()
    exported = csv_exports.read_exported_features(journal)
    assert_matches_sql(exported, awkward_shop, features_sql.EXPORT_FEATURES_CSV)

    projection = segmentation.load_model(spark, output_dir).space.projection
    assert 0 < journal.notes["variance kept"] == projection.variance_ratios.sum() < 1


def test_segmentation_with_zero_components_uses_only_behaviour_features(
    spark, awkward_shop, tmp_path
):
    shop = ShopData(spark, awkward_shop)
    job_args = (shop.searches, word_encoder(shop.token_vectors), str(tmp_path))
    tables = segmentation.segment_users(*job_args, AS_OF, components=0)

    behaviour = brute_force.user_features(awkward_shop)[
        list(BEHAVIOUR_FEATURES)
    ].to_numpy(float)
    labels = index_by_user(tables["user_segments"])["cluster"]
    assert_good_clustering(brute_force.z_scores(behaviour), labels, 5)
    for row in tables["segment_report"].collect():
        naming_args = (row.cluster, row.avg_searches, row.avg_click_ratio, [])
        assert (row.segment_name, row.semantic_profile) == (
            brute_force.segment_name(*naming_args),
            [],
        )
    assert index_by_user(segmentation.score_users(*job_args, TimeWindow(AS_OF)))[
        "cluster"
    ].equals(labels)


def test_sweep_reports_converged_clusters_for_each_k(spark, filled_shop):
    points = brute_force.segment_points(brute_force.user_features(filled_shop))
    sweep = clustering.segment_count_sweep(spark, filled_shop).toPandas()
    assert set(sweep["k"]) == set(range(2, 9)) and set(sweep["total_users"]) == {
        len(points)
    }
    for k, cluster_stats in sweep.sort_values("cluster").groupby("k"):
        centers = np.vstack(cluster_stats["center"])
        distances_sq = squared_distances(points, centers)
        labels = distances_sq.argmin(axis=1)
        assert_good_clustering(points, labels, k)
        assert cluster_stats["size"].tolist() == np.bincount(labels).tolist()
        assert_allclose(
            cluster_stats["inertia"],
            np.bincount(labels, distances_sq.min(axis=1)),
            atol=1e-7,
        )
        assert (
            np.linalg.norm(centers - cluster_means(points, labels), axis=1).max()
            <= 0.05
        )


def test_saved_model_scores_later_period_without_refitting(spark, filled_shop):
    may_users = brute_force.user_features(
        filled_shop, searches_between_sql("2025-05-02", "2025-06-01")
    )
    june_users = brute_force.user_features(filled_shop)
    result = clustering.segment_model_scoring(spark, filled_shop).toPandas()
    fitted, scored = (
        index_by_user(result[result["period"] == period]) for period in ("fit", "score")
    )
    assert list(fitted.index) == list(may_users.index) and list(scored.index) == list(
        june_users.index
    )

    points = brute_force.segment_points(may_users)
    assert_good_clustering(points, fitted["cluster"], 5)
    centers = cluster_means(points, fitted["cluster"].to_numpy())
    expected_labels = squared_distances(
        brute_force.segment_points(june_users, fitted_on=may_users), centers
    ).argmin(axis=1)
    assert scored["cluster"].tolist() == expected_labels.tolist()


def test_warm_start_matches_reference_lloyd_iterations(spark, filled_shop):
    values = brute_force.user_features(filled_shop)[list(BEHAVIOUR_FEATURES)].to_numpy(
        dtype=float
    )
    centers = np.array(BEHAVIOUR_ARCHETYPES)
    labels = None
    for _ in range(20):
        scaled = (brute_force.z_scores(matrix, values) for matrix in (values, centers))
        previous_labels, labels = labels, squared_distances(*scaled).argmin(axis=1)
        centers[np.unique(labels)] = cluster_means(values, labels)
        if np.array_equal(previous_labels, labels):
            break
    expected = [
        (i, int((labels == i).sum()), *center)
        for i, center in enumerate(centers.tolist())
    ]
    assert_same_rows(clustering.kmeans_warm_start(spark, filled_shop), expected)


def test_pairwise_cluster_quality_and_report_match_reference(spark, filled_shop):
    users = brute_force.user_features(filled_shop)
    assignments = clustering.pairwise_kmeans(spark, filled_shop).toPandas()
    expected = []
    for pair, columns in FEATURE_PAIRS.items():
        members = index_by_user(assignments[assignments["pair"] == pair])
        unscaled = users[list(columns)].to_numpy(dtype=float)
        labels = members["cluster"].to_numpy()
        points = brute_force.z_scores(unscaled)
        assert_allclose(members[["x", "y"]], unscaled)
        assert_good_clustering(points, labels, 3)

        centers = cluster_means(points, labels)
        inertia = ((points - centers[labels]) ** 2).sum()
        for cluster, center in enumerate(centers):
            mask = labels == cluster
            metrics = [
                *unscaled[mask].mean(axis=0),
                *unscaled[mask].std(axis=0),
                *center,
                inertia,
            ]
            top_categories = map(
                list,
                zip(*brute_force.top_three_categories(users["main_category"][mask])),
            )
            expected.append(
                (pair, cluster, int(mask.sum()), *map(float, metrics), *top_categories)
            )
    assert_same_rows(clustering.pairwise_cluster_report(spark, filled_shop), expected)


def test_topics_match_reference_quality_for_in_vocabulary_queries(spark, filled_shop):
    vectors = run_sql(
        filled_shop, features_sql.query_vectors_sql("user_searches")
    ).to_pandas()
    topics = clustering.query_topic_clusters(spark, filled_shop)
    counts_sql = (
        "SELECT search_query, count(*) AS searches FROM user_searches GROUP BY 1"
    )
    assert_matches_sql(
        topics.drop("topic"), filled_shop, f"{counts_sql} HAVING search_query NOT NULL"
    )

    queries = vectors.merge(topics.toPandas(), on="search_query").sort_values(
        "search_query"
    )
    has_known_words = queries["known_words"] > 0
    assert queries["topic"].notna().equals(has_known_words)
    assert_good_clustering(
        np.vstack(queries["embedding"][has_known_words]),
        queries["topic"][has_known_words],
        12,
    )


@pytest.mark.parametrize(
    "query",
    [
        clustering.user_segmentation,
        clustering.kmeans_segments,
        clustering.segment_count_sweep,
        clustering.segment_model_scoring,
        clustering.pairwise_kmeans,
        clustering.pairwise_cluster_report,
        clustering.query_topic_clusters,
        features.pca_project,
        features.pca_explained_variance,
        segments.segment_names,
        segments.segment_name_categories,
        segments.segment_points,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_shop, query):
    assert rows(query(spark, empty_shop)) == []


def test_warm_start_keeps_initial_centers_on_empty_input(spark, empty_shop):
    expected = [
        (i, 0, *map(float, center)) for i, center in enumerate(BEHAVIOUR_ARCHETYPES)
    ]
    assert_same_rows(clustering.kmeans_warm_start(spark, empty_shop), expected)


def test_single_user_gets_segment_0_and_no_pairwise_sweep_or_scoring_rows(
    spark, tmp_path
):
    searches = [
        ("a", "lamp", clicks, parse_time("2025-06-09"), "Toys")
        for clicks in (["p1"], None)
    ]
    data_dir = write_shop(
        tmp_path, user_searches=searches, token_vectors=token_vectors()
    )
    assert rows(clustering.user_segmentation(spark, data_dir)) == [
        ("a", 2, 1, "Toys", 0, "Tech-Focused Users", 1, 2.0, 1.0, 0.5, ["Toys"], [0.0])
    ]
    updated_cluster, empty_cluster, *_ = rows(
        clustering.kmeans_warm_start(spark, data_dir)
    )
    assert (updated_cluster, empty_cluster) == ((0, 1, 2, 1, 0.5), (1, 0, 5, 3, 0.6))
    for query in (clustering.pairwise_kmeans, clustering.segment_count_sweep):
        assert query(spark, data_dir).isEmpty()
    assert clustering.segment_model_scoring(spark, data_dir).isEmpty()


def test_cluster_count_is_capped_at_distinct_point_count(spark, tmp_path):
    query_by_user = {
        "a": "red lamp",
        "b": "lamp red",
        "c": "RED lamp",
        "d": "tent",
        "e": "tent tent tent",
    }
    searches = [
        (user, text, [], parse_time("2025-06-09"), None)
        for user, text in query_by_user.items()
    ]
    data_dir = write_shop(
        tmp_path, user_searches=searches, token_vectors=token_vectors()
    )
    clusters = index_by_user(clustering.kmeans_segments(spark, data_dir))[
        "cluster"
    ].tolist()
    assert clusters in ([0, 0, 0, 1, 1], [1, 1, 1, 0, 0])
    assert {
        topic for *_, topic in rows(clustering.query_topic_clusters(spark, data_dir))
    } == {0, 1}
    assert {
        cluster for *_, cluster in rows(clustering.pairwise_kmeans(spark, data_dir))
    } == {0}
