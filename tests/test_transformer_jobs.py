"""Tests for the clustering jobs using dense embeddings from the stub transformer."""

import numpy as np

from aislewise.operators.searches import get_distinct_queries
from aislewise.operators.topics import query_topics
from aislewise.plans.segmentation import segment_users
from aislewise.queries import AS_OF
from aislewise.queries.search_log import last_30_days
from aislewise.sources.tables import ShopData
from tests.brute_force import assert_good_clustering, segment_points
from tests.onnx_model import build_stub_encoder


def test_segments_users_with_transformer_embeddings(spark, awkward_shop, tmp_path):
    shop = ShopData(spark, awkward_shop)
    encoder = build_stub_encoder(shop.token_vectors)
    segments = segment_users(shop.searches, encoder, str(tmp_path), AS_OF)[
        "user_segments"
    ]
    features = encoder.encode_users(last_30_days(shop, AS_OF))
    users = features.join(
        segments.select("user_id", "cluster"), "user_id", "full"
    ).toPandas()
    assert_good_clustering(segment_points(users), users["cluster"], 5)


def test_clusters_queries_into_topics_with_transformer_embeddings(spark, awkward_shop):
    shop = ShopData(spark, awkward_shop)
    encoder = build_stub_encoder(shop.token_vectors)
    vectors = encoder.encode(get_distinct_queries(shop.searches))
    queries = (
        query_topics(shop.searches, encoder)
        .join(vectors, "search_query", "full")
        .toPandas()
    )
    assert_good_clustering(np.vstack(queries["embedding"]), queries["topic"], 12)
