"""Tests that incremental segment refresh matches a full recomputation of features and labels."""

import pytest

from aislewise.functions.calendar import TimeWindow
from aislewise.operators.word_vectors import word_encoder
from aislewise.plans.search_log import SearchLog
from aislewise.plans.segment_refresh import refresh_segments
from aislewise.plans.segmentation import train_model
from aislewise.queries import AS_OF
from aislewise.queries.clustering import segmentation_refresh
from aislewise.queries.search_log_sql import SEARCH_LOG_INGEST
from aislewise.sources.tables import ShopData
from tests import brute_force
from tests.compare import rows
from tests.shops import parse_time, generate_edge_case_tables, write_shop

FINAL_WINDOW = f"""(
    FROM (FROM user_searches UNION ALL BY NAME FROM ({SEARCH_LOG_INGEST}) WHERE status = 'indexed')
    WHERE search_time BETWEEN TIMESTAMP '2025-06-15' AND TIMESTAMP '2025-07-15'
)"""


def test_refresh_assigns_clusters_using_initial_model(spark, filled_shop):
    train = brute_force.user_features(filled_shop)
    final = brute_force.user_features(filled_shop, FINAL_WINDOW)
    result = (
        segmentation_refresh(spark, filled_shop)
        .toPandas()
        .set_index("user_id")
        .sort_index()
    )
    before = result["cluster_before"].dropna()
    after = result.dropna(subset="cluster")
    assert list(result.index) == sorted({*train.index, *final.index})
    assert list(before.index) == list(train.index) and list(after.index) == list(
        final.index
    )
    for column in ("search_count", "click_count", "main_category"):
        assert after[column].tolist() == final[column].tolist()

    points = brute_force.segment_points(train)
    brute_force.assert_good_clustering(points, before, 5)
    centers = brute_force.cluster_means(points, before.to_numpy())
    distances = brute_force.squared_distances(
        brute_force.segment_points(final, fitted_on=train), centers
    )
    assert after["cluster"].tolist() == distances.argmin(axis=1).tolist()


def test_assigns_no_clusters_without_training_data(spark, empty_shop, tmp_path):
    shop = write_shop(tmp_path, **(generate_edge_case_tables() | {"user_searches": []}))
    assert {row[-2:] for row in rows(segmentation_refresh(spark, shop))} == {
        (None, None)
    }
    assert not rows(segmentation_refresh(spark, empty_shop))


def test_restart_does_not_reingest_documents(spark, awkward_shop, tmp_path):
    shop = ShopData(spark, awkward_shop)
    model_dir = str(tmp_path / "model")
    encoder = word_encoder(shop.token_vectors)

    def run_refresh(until: str) -> list[str]:
        log = SearchLog(spark, str(tmp_path / "log"))
        window = TimeWindow(parse_time("2025-07-15"))
        return refresh_segments(
            shop.incoming_searches, log, model_dir, encoder, window, "one", until
        )

    with pytest.raises(FileNotFoundError, match="no segment model"):
        run_refresh("append")
    train_model(shop.searches, encoder, model_dir, TimeWindow(AS_OF))
    assert [*map(run_refresh, ["append", "segments", "segments"])] == [
        ["append"],
        ["segments"],
        [],
    ]
    documents = SearchLog(spark, str(tmp_path / "log")).documents()
    assert documents.count() == shop.incoming_searches.count()
