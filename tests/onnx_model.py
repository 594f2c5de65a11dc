"""A stub ONNX model with a sentence transformer's inputs and output, for testing ONNX inference.

It has an embedding layer whose weights are ``token_vectors``, and one self-attention layer with a
residual connection.
"""

import uuid

import numpy as np
from pyspark.sql import DataFrame

from aislewise.functions.vectors import to_matrix
from aislewise.operators.transformer import TransformerEncoder
from aislewise.sources.files import Folder
from aislewise.sources.scratch import scratch_folder

SPECIAL_TOKENS = ("[UNK]", "[CLS]", "[SEP]")

# ONNX tensor element type codes.
_FLOAT, _INT64 = 1, 7


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 128
        else bytes([number & 127 | 128]) + _encode_varint(number >> 7)
    )


def _encode_message(*fields: tuple[int, int | str | bytes]) -> bytes:
    """Encode numbered fields as a protobuf message, since the ``onnx`` package is not installed."""
    parts = []
    for field_number, value in fields:
        if isinstance(value, int):
            parts += [_encode_varint(field_number << 3), _encode_varint(value)]
        else:
            data = value.encode() if isinstance(value, str) else value
            parts += [
                _encode_varint(field_number << 3 | 2),
                _encode_varint(len(data)),
                data,
            ]
    return b"".join(parts)


def _attention_model(weights: np.ndarray) -> bytes:
    def make_node(
        op_type: str, inputs: list[str], output: str, *attributes
    ) -> tuple[int, bytes]:
        return 1, _encode_message(
            *((1, name) for name in inputs), (2, output), (4, op_type), *attributes
        )

    def make_initializer(name: str, values: np.ndarray) -> tuple[int, bytes]:
        shape = ((1, size) for size in values.shape)
        return 5, _encode_message(
            *shape, (2, _FLOAT), (8, name), (9, values.astype("<f4").tobytes())
        )

    def make_value_info(name: str, element_type: int) -> bytes:
        return _encode_message(
            (1, name), (2, _encode_message((1, _encode_message((1, element_type)))))
        )

    swap_last_axes = (5, _encode_message((1, "perm"), (8, 0), (8, 2), (8, 1), (20, 7)))
    graph = _encode_message(
        make_node("Gather", ["weights", "input_ids"], "words"),
        make_node("Transpose", ["words"], "keys", swap_last_axes),
        make_node("MatMul", ["words", "keys"], "affinity"),
        make_node("Div", ["affinity", "scale"], "scaled"),
        make_node("Softmax", ["scaled"], "attention"),
        make_node("MatMul", ["attention", "words"], "context"),
        make_node("Add", ["words", "context"], "last_hidden_state"),
        (2, "stand_in"),
        make_initializer("weights", weights),
        make_initializer("scale", np.sqrt([weights.shape[1]])),
        (11, make_value_info("input_ids", _INT64)),
        (11, make_value_info("attention_mask", _INT64)),
        (11, make_value_info("token_type_ids", _INT64)),
        (12, make_value_info("last_hidden_state", _FLOAT)),
    )
    return _encode_message((1, 8), (7, graph), (8, _encode_message((2, 13))))


def _tokenizer_json(tokens: list[str]) -> str:
    from tokenizers import Tokenizer, models, normalizers, pre_tokenizers, processors

    vocab = {
        token: token_id for token_id, token in enumerate([*SPECIAL_TOKENS, *tokens])
    }
    tokenizer = Tokenizer(models.WordPiece(vocab, unk_token="[UNK]"))
    tokenizer.normalizer = normalizers.Lowercase()
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    tokenizer.post_processor = processors.BertProcessing(("[SEP]", 2), ("[CLS]", 1))
    return tokenizer.to_str()


def build_stub_encoder(token_vectors: DataFrame, **options) -> TransformerEncoder:
    """Write the stub model and tokenizer to the shared scratch folder and load them as an encoder."""
    spark = token_vectors.sparkSession
    table = token_vectors.toArrow().sort_by("token")
    embeddings = (
        to_matrix(table["embedding"].combine_chunks())
        if len(table)
        else np.empty((0, 384))
    )
    weights = np.vstack(
        [np.zeros((len(SPECIAL_TOKENS), embeddings.shape[1])), embeddings]
    )

    folder = Folder(spark, scratch_folder(spark, "model"))
    name = uuid.uuid4().hex
    folder.create(f"{name}.onnx", _attention_model(weights))
    folder.create(f"{name}.json", _tokenizer_json(table["token"].to_pylist()).encode())
    paths = (f"{folder.path}/{name}.{suffix}" for suffix in ("onnx", "json"))
    return TransformerEncoder.from_onnx(
        spark, *paths, dimensions=weights.shape[1], **options
    )
