"""Tests for the ONNX encoder against an unbatched NumPy implementation of the stub model."""

import numpy as np
import pytest
from numpy.testing import assert_allclose

from aislewise.operators.searches import get_distinct_queries
from aislewise.plans.segmentation import segment_users
from aislewise.queries import AS_OF
from aislewise.queries.search_log import last_30_days
from aislewise.queries.search_log_sql import DISTINCT_QUERIES
from aislewise.sources.memory import create_local_df
from aislewise.sources.schemas import TOKEN_VECTORS
from aislewise.sources.tables import ShopData
from tests.compare import assert_matches_sql, rows
from tests.onnx_model import build_stub_encoder
from tests.shops import create_df, token_vectors

TEXTS = ["", "lamp", "RED desk", "desk red", "zzz mug", "lamp desk " * 40 + "tent"]
WINDOW = 16


def mean_hidden_state(text: str) -> np.ndarray:
    embeddings = dict(token_vectors())
    words = text.lower().split()
    states = []
    for start in range(0, max(len(words), 1), WINDOW - 2):
        tokens = ["[CLS]", *words[start : start + WINDOW - 2], "[SEP]"]
        inputs = np.array([embeddings.get(token, np.zeros(384)) for token in tokens])
        attention = np.exp(inputs @ inputs.T / np.sqrt(384))
        states.append(
            inputs + attention / attention.sum(axis=1, keepdims=True) @ inputs
        )
    return np.vstack(states).mean(axis=0)


@pytest.mark.parametrize(("tasks", "batch_tokens"), [(1, 8192), (4, 1)])
def test_full_text_embeddings_are_independent_of_batching(
    spark, configure, tasks, batch_tokens
):
    configure("spark.sql.shuffle.partitions", tasks)
    weights = create_df(spark, TOKEN_VECTORS, token_vectors())
    encoder = build_stub_encoder(weights, window=WINDOW, batch_tokens=batch_tokens)
    vectors = dict(
        rows(encoder.encode(create_local_df(spark, zip(TEXTS), "search_query string")))
    )
    for text in TEXTS:
        assert_allclose(vectors[text], mean_hidden_state(text), atol=1e-5)


@pytest.mark.parametrize("name", ["sample_shop", "awkward_shop", "empty_shop"])
def test_every_query_is_encoded_once(spark, request, name):
    shop_dir = request.getfixturevalue(name)
    shop = ShopData(spark, shop_dir)
    encoded = build_stub_encoder(shop.token_vectors).encode(
        get_distinct_queries(last_30_days(shop, AS_OF))
    )
    expected_sql = f"SELECT search_query, 384 AS length FROM ({DISTINCT_QUERIES})"
    lengths = encoded.selectExpr("search_query", "size(embedding) AS length")
    assert_matches_sql(lengths, shop_dir, expected_sql)


def test_segmentation_runs_with_transformer_encoder(spark, awkward_shop, tmp_path):
    shop = ShopData(spark, awkward_shop)
    encoder = build_stub_encoder(shop.token_vectors)
    tables = segment_users(shop.searches, encoder, str(tmp_path), AS_OF)
    assert tables["segment_report"].count() == 5
