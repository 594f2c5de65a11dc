"""Test the BERT encoder with the sample weights against an unbatched reference implementation."""

import math
import re
import unicodedata

import numpy as np
import pytest
from numpy.testing import assert_allclose

from aislewise.operators.transformer import TransformerEncoder
from aislewise.queries.features import embed_queries_transformer
from aislewise.queries.search_log_sql import DISTINCT_QUERIES
from aislewise.sources.memory import create_local_df
from aislewise.sources.tables import ShopData
from tests.compare import assert_matches_sql, rows

TEXTS = [
    "",
    "lamp",
    "Wireless  HEADPHONES, red",
    "café 🎁",
    "desk lamps " * 300 + "tent",
]


def word_pieces(text: str, vocabulary: dict) -> list[str]:
    normalized = re.sub(
        "[\u0300-\u036f]", "", unicodedata.normalize("NFD", text.lower())
    )

    def tokenize_word(rest: str, prefix: str = "") -> list[str | None]:
        end = max(
            (n for n in range(1, len(rest) + 1) if prefix + rest[:n] in vocabulary),
            default=0,
        )
        return (
            [prefix + rest[:end], *tokenize_word(rest[end:], "##")]
            if end
            else [None] * bool(rest)
        )

    words = map(tokenize_word, normalized.replace(",", " , ").split())
    return [token for word in words for token in (["[UNK]"] if None in word else word)]


def hidden_states(inputs: np.ndarray, tensors: dict) -> np.ndarray:
    def dense(name: str, x: np.ndarray) -> np.ndarray:
        return x @ tensors[name + ".weight"].T + tensors[name + ".bias"]

    def layer_norm(name: str, x: np.ndarray) -> np.ndarray:
        z = np.array([(row - row.mean()) / math.sqrt(row.var() + 1e-12) for row in x])
        return z * tensors[name + "LayerNorm.weight"] + tensors[name + "LayerNorm.bias"]

    position_embeddings = tensors["embeddings.position_embeddings.weight"][
        : len(inputs)
    ]
    x = layer_norm(
        "embeddings.",
        inputs
        + position_embeddings
        + tensors["embeddings.token_type_embeddings.weight"][0],
    )
    for layer in ("encoder.layer.0.", "encoder.layer.1."):
        qkv = (
            dense(f"{layer}attention.self.{name}", x)
            for name in ("query", "key", "value")
        )
        heads = []
        for query, key, value in zip(
            *(np.hsplit(projection, 12) for projection in qkv)
        ):
            weights = np.exp(query @ key.T / math.sqrt(32))
            heads.append(weights / weights.sum(axis=1, keepdims=True) @ value)
        attention_output = dense(layer + "attention.output.dense", np.hstack(heads))
        x = layer_norm(layer + "attention.output.", x + attention_output)
        intermediate = dense(layer + "intermediate.dense", x)
        intermediate *= (1 + np.vectorize(math.erf)(intermediate / math.sqrt(2))) / 2
        x = layer_norm(
            layer + "output.", x + dense(layer + "output.dense", intermediate)
        )
    return x


@pytest.mark.parametrize("batch_tokens", [1, 4096])
def test_mean_pools_last_hidden_state_without_truncation(
    spark, sample_shop, batch_tokens
):
    shop = ShopData(spark, sample_shop)
    vocabulary = dict(rows(shop.encoder_vocab))
    tensors = {
        name: np.reshape(data, shape)
        for name, shape, data in rows(shop.encoder_weights)
    }
    model_tables = (shop.encoder_vocab, shop.encoder_weights)
    encoder = TransformerEncoder.from_tables(*model_tables, batch_tokens=batch_tokens)

    for text, embedding in rows(
        encoder.encode(create_local_df(spark, zip(TEXTS), "search_query string"))
    ):
        tokens = word_pieces(text, vocabulary)
        starts = range(0, len(tokens) or 1, 510)
        windows = (["[CLS]", *tokens[start : start + 510], "[SEP]"] for start in starts)
        states = [
            hidden_states(np.array([*map(vocabulary.get, window)]), tensors)
            for window in windows
        ]
        assert_allclose(embedding, np.vstack(states).mean(axis=0), atol=2e-5)


def test_rejects_oversized_or_missing_model(spark, sample_shop, empty_shop):
    for shop in (ShopData(spark, sample_shop), ShopData(spark, empty_shop)):
        with pytest.raises(ValueError, match="bytes of weights"):
            TransformerEncoder.from_tables(
                shop.encoder_vocab, shop.encoder_weights, max_bytes=1000
            )


def test_every_query_is_encoded_once(spark, sample_shop):
    encoded = embed_queries_transformer(spark, sample_shop)
    lengths = encoded.selectExpr("search_query", "size(embedding) AS length")
    expected_sql = f"SELECT search_query, 384 AS length FROM ({DISTINCT_QUERIES})"
    assert_matches_sql(lengths, sample_shop, expected_sql)
