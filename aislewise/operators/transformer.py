"""Query embeddings from a sentence transformer, such as all-MiniLM-L6-v2.

The model is either an ONNX file or a BERT encoder with weights stored in two tables. Executors
need the ``tokenizers`` package, plus ``onnxruntime`` for ONNX models.
"""

import posixpath
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.bert import (
    POSITION_EMBEDDINGS_KEY,
    WORD_EMBEDDINGS_KEY,
    last_hidden_state,
    build_wordpiece_tokenizer,
)
from aislewise.functions.vectors import blocks, from_matrix, to_matrix
from aislewise.operators.embedding import QueryEncoder, repartition_texts
from aislewise.operators.vector_format import VectorFormat

# Maximum size, in bytes, of a model that is loaded from tables and broadcast to executors.
MODEL_BYTES = 512 << 20


class TransformerEncoder(QueryEncoder):
    """Encodes a text by mean pooling the model's last hidden state over all of its tokens.

    Texts longer than ``window`` tokens are split into chunks rather than truncated. Only chunks of
    equal length are batched, so there is no padding and no embedding depends on its batch.

    Each task calls ``load_model`` once to get a forward function (token ids to hidden states) and
    a tokenizer.
    """

    def __init__(
        self,
        load_model: Callable[[], tuple],
        dimensions: int,
        window: int,
        batch_tokens: int,
    ):
        self.format = VectorFormat(dimensions)
        self._open_model = load_model
        self._window = window
        self._batch_tokens = batch_tokens

    @classmethod
    def from_onnx(
        cls,
        spark: SparkSession,
        model_file: str,
        tokenizer_file: str,
        dimensions: int = 384,
        window: int = 512,
        batch_tokens: int = 8192,
    ) -> "TransformerEncoder":
        """Create an encoder from an exported ONNX model and a ``tokenizers`` file."""
        for file in (model_file, tokenizer_file):
            spark.sparkContext.addFile(file)
        model_name, tokenizer_name = map(
            posixpath.basename, (model_file, tokenizer_file)
        )

        def load_model() -> tuple:
            import onnxruntime
            from tokenizers import Tokenizer

            # Use a single thread, since Spark already runs one task per core.
            options = onnxruntime.SessionOptions()
            options.intra_op_num_threads = 1
            model = onnxruntime.InferenceSession(SparkFiles.get(model_name), options)

            def forward(ids: np.ndarray) -> np.ndarray:
                available_inputs = {
                    "input_ids": ids,
                    "attention_mask": np.ones_like(ids),
                    "token_type_ids": np.zeros_like(ids),
                }
                inputs = {
                    spec.name: available_inputs[spec.name]
                    for spec in model.get_inputs()
                }
                return model.run(None, inputs)[0]

            return forward, Tokenizer.from_file(SparkFiles.get(tokenizer_name))

        return cls(load_model, dimensions, window, batch_tokens)

    @classmethod
    def from_tables(
        cls,
        vocabulary: DataFrame,
        weights: DataFrame,
        num_heads: int = 12,
        batch_tokens: int = 512,
        max_bytes: int = MODEL_BYTES,
    ) -> "TransformerEncoder":
        """Create an uncased BERT encoder from tables of ``piece`` and other ``tensor`` weights.

        Every task needs the whole model, so its size is first validated against ``max_bytes``.
        """
        sizes = vocabulary.select(F.octet_length("piece") + 4 * F.size("weights")).toDF(
            "bytes"
        )
        sizes = sizes.union(weights.select(4 * F.size("weights").cast("bigint")))
        size = sizes.agg(F.sum("bytes")).first()[0] or 0
        if not 0 < size <= max_bytes:
            raise ValueError(
                f"the model has {size} bytes of weights, not from 1 to {max_bytes}"
            )

        vocab_table = vocabulary.toArrow()
        tensor_table = weights.select("tensor", "shape", "weights").toArrow()
        tensors = {
            name.as_py(): values.values.to_numpy().reshape(shape.as_py())
            for name, shape, values in zip(*tensor_table.columns)
        }
        tensors[WORD_EMBEDDINGS_KEY] = to_matrix(
            vocab_table["weights"].combine_chunks()
        ).astype(np.float32)
        model = weights.sparkSession.sparkContext.broadcast(
            (vocab_table["piece"].to_pylist(), tensors)
        )

        def load_model() -> tuple:
            pieces, model_tensors = model.value
            return lambda ids: last_hidden_state(
                model_tensors, num_heads, ids
            ), build_wordpiece_tokenizer(pieces)

        window, dimensions = tensors[POSITION_EMBEDDINGS_KEY].shape
        return cls(load_model, dimensions, window, batch_tokens)

    def pack(self, queries: DataFrame) -> DataFrame:
        load_model = self._open_model
        dimensions = self.format.dimensions
        window = self._window
        batch_tokens = self._batch_tokens

        def encode_texts(forward, tokenizer, texts: list[str]) -> np.ndarray:
            chunks = sorted(
                (len(chunk), row, chunk.ids)
                for row, encoding in enumerate(tokenizer.encode_batch(texts))
                for chunk in (encoding, *encoding.overflowing)
                if len(chunk)
            )
            sums = np.zeros((len(texts), dimensions))
            token_counts = np.zeros((len(texts), 1))
            for length, group in groupby(chunks, key=lambda chunk: chunk[0]):
                _, rows, ids = map(np.array, zip(*group))
                batch_size = max(1, batch_tokens // length)
                for batch in (
                    slice(start, start + batch_size)
                    for start in range(0, len(rows), batch_size)
                ):
                    np.add.at(
                        sums,
                        rows[batch],
                        forward(ids[batch]).sum(axis=1, dtype=np.float64),
                    )
                np.add.at(token_counts, rows, length)
            return sums / np.maximum(token_counts, 1)

        @F.arrow_udf("array<double>")
        def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            forward, tokenizer = load_model()
            tokenizer.no_padding()
            tokenizer.enable_truncation(window)
            for texts in blocks(batches, dimensions):
                yield from_matrix(encode_texts(forward, tokenizer, texts.to_pylist()))

        return repartition_texts(queries).withColumn("embedding", embed("search_query"))
