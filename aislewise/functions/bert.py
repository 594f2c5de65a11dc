"""The forward pass of a BERT encoder, which tasks apply to one batch of token ids at a time."""

import math
import sys
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark import cloudpickle

# Tasks receive these functions inside their closures, so executors need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD_EMBEDDINGS_KEY = "embeddings.word_embeddings.weight"
POSITION_EMBEDDINGS_KEY = "embeddings.position_embeddings.weight"
TOKEN_TYPE_EMBEDDINGS_KEY = "embeddings.token_type_embeddings.weight"

# Formula 26.2.17 of Abramowitz and Stegun gives the normal distribution's tail to within 1e-7.
_TAIL_SCALE = 0.2316419
_TAIL_COEFFICIENTS = (0.319381530, -0.356563782, 1.781477937, -1.821255978, 1.330274429)


def build_wordpiece_tokenizer(pieces: Sequence[str]):
    """An uncased BERT tokenizer that numbers the pieces in the given order."""
    from tokenizers import BertWordPieceTokenizer

    return BertWordPieceTokenizer(
        {piece: number for number, piece in enumerate(pieces)}
    )


def last_hidden_state(
    tensors: Mapping[str, np.ndarray], heads: int, ids: np.ndarray
) -> np.ndarray:
    """The final vector of each token of some equally long texts, given BERT's usual tensors."""
    texts, length = ids.shape

    def linear(name: str, rows: np.ndarray) -> np.ndarray:
        return rows @ tensors[f"{name}.weight"].T + tensors[f"{name}.bias"]

    def normalised(name: str, rows: np.ndarray) -> np.ndarray:
        centred = rows - rows.mean(axis=1, keepdims=True)
        scaled = centred / np.sqrt(centred.var(axis=1, keepdims=True) + 1e-12)
        return (
            scaled * tensors[f"{name}.LayerNorm.weight"]
            + tensors[f"{name}.LayerNorm.bias"]
        )

    def attended(name: str, rows: np.ndarray) -> np.ndarray:
        query, key, value = (
            linear(f"{name}.{part}", rows)
            .reshape(texts, length, heads, -1)
            .swapaxes(1, 2)
            for part in ("query", "key", "value")
        )
        scores = query @ key.swapaxes(2, 3) / math.sqrt(query.shape[3])
        shares = np.exp(scores - scores.max(axis=3, keepdims=True))
        mixed = shares @ value / shares.sum(axis=3, keepdims=True)
        return mixed.swapaxes(1, 2).reshape(rows.shape)

    inputs = (
        tensors[WORD_EMBEDDINGS_KEY][ids]
        + tensors[POSITION_EMBEDDINGS_KEY][:length]
        + tensors[TOKEN_TYPE_EMBEDDINGS_KEY][0]
    )
    states = normalised("embeddings", inputs.reshape(ids.size, -1))
    for number in range(sum(name.endswith("query.weight") for name in tensors)):
        layer = f"encoder.layer.{number}"
        context = attended(f"{layer}.attention.self", states)
        states += linear(f"{layer}.attention.output.dense", context)
        states = normalised(f"{layer}.attention.output", states)
        inner = _gelu(linear(f"{layer}.intermediate.dense", states))
        states = normalised(
            f"{layer}.output", states + linear(f"{layer}.output.dense", inner)
        )
    return states.reshape(texts, length, -1)


def _gelu(values: np.ndarray) -> np.ndarray:
    """Each value times the normal distribution function of it, which NumPy does not have."""
    size = np.abs(values)
    shrunk, series = 1 / (1 + _TAIL_SCALE * size), 0.0
    for coefficient in reversed(_TAIL_COEFFICIENTS):
        series = (series + coefficient) * shrunk
    tail = series * np.exp(-0.5 * size * size) / math.sqrt(2 * math.pi)
    return np.maximum(values, 0) - size * tail
