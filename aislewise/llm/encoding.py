"""Encode text with a ``tokenizers`` file by splitting it into independently encodable chunks.

A *chunk* is a word with its leading whitespace, or the punctuation following a word's letters.
Byte-level and word-level pre-tokenizers never cross a chunk boundary, so a text's token ids are the
concatenation of its chunks' ids. Most chunks repeat, so each worker encodes them once and caches them.
"""

import os
import string
from array import array
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from xxhash import xxh3_128_digest

from aislewise.llm.batches import (
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    get_utf8_buffers,
)
from aislewise.llm.words import WHITESPACE_MASK

# Per-worker cache capacity in chunks, and maximum ids per chunk. A collision evicts the older entry.
_SLOTS, _IDS_PER_SLOT = 1 << 21, 8

# Chunks per tokenizer call, limited because the tokenizer's result objects are large.
_CHUNKS_PER_BATCH = 2048

# Byte lookup tables for ASCII letters and clause-ending punctuation.
_LETTER_MASK = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_PUNCTUATION_MASK = np.isin(np.arange(256), list(b".,;:!?"))

# Whitespace beyond the ASCII set. A pre-tokenizer may merge it with the whitespace that follows.
_UNICODE_SPACES = [
    chr(code).encode() for code in range(0x1C, 0x3001) if chr(code).isspace()
]

# A tokenizer is rejected if its chunked and unchunked encodings of this text differ.
_PROBE_TEXT = "It's  a trial,\n\n\tof 12 words\u00a0  and cafés.\r\nEnd \n"


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class Chunks(NamedTuple):
    """Encoded chunks for a batch of texts. Text ``t`` spans ``bounds[t]`` to ``bounds[t + 1]``."""

    bounds: np.ndarray
    chars: np.ndarray
    tokens: np.ndarray
    places: np.ndarray
    pool: np.ndarray

    def ids(self) -> np.ndarray:
        """Return the concatenated token ids of all chunks."""
        return self.pool[concat_ranges(self.places, self.tokens)]


class ChunkEncoder:
    """A tokenizer with a fixed-size cache of encoded chunks."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        id_dtype = np.min_scalar_type(self.tokenizer.get_vocab_size())
        self._keys = np.zeros(_SLOTS, np.uint64)
        self._counts = np.zeros(_SLOTS, np.uint8)
        self._ids = np.zeros(_SLOTS * _IDS_PER_SLOT, id_dtype)

    def encode(self, texts: pa.Array) -> Chunks:
        """Split texts into chunks and encode them without special tokens. Nulls count as empty."""
        data, offsets = get_utf8_buffers(texts)
        chunk_offsets = _find_chunk_offsets(data, offsets)
        dict_encoded = to_binary_array(data, chunk_offsets).dictionary_encode()
        codes = dict_encoded.indices.to_numpy()
        distinct_chunks = dict_encoded.dictionary
        counts, token_ids = self._encode_distinct(
            distinct_chunks.to_numpy(zero_copy_only=False)
        )
        char_counts = pc.utf8_length(distinct_chunks.cast(pa.large_string())).to_numpy()
        id_offsets = lengths_to_offsets(counts)[codes]
        return Chunks(
            np.searchsorted(chunk_offsets, offsets),
            char_counts[codes],
            counts[codes],
            id_offsets,
            token_ids,
        )

    def _encode_distinct(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        digests = np.frombuffer(
            b"".join(map(xxh3_128_digest, chunks)), np.uint64
        ).reshape(-1, 2)
        keys = digests[:, 0]
        slots = (digests[:, 1] % _SLOTS).astype(np.int64)
        is_cached = self._keys[slots] == keys
        misses = np.flatnonzero(~is_cached)

        counts = self._counts[slots].astype(np.int64)
        counts[misses], new_ids = self._tokenize(chunks[misses])
        id_offsets = lengths_to_offsets(counts)[:-1]
        token_ids = np.empty(counts.sum(), np.uint32)
        cached_ids = self._ids[
            concat_ranges(slots[is_cached] * _IDS_PER_SLOT, counts[is_cached])
        ]
        token_ids[concat_ranges(id_offsets[is_cached], counts[is_cached])] = cached_ids
        token_ids[concat_ranges(id_offsets[misses], counts[misses])] = new_ids

        cacheable = misses[counts[misses] <= _IDS_PER_SLOT]
        to_cache = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        self._keys[slots[to_cache]], self._counts[slots[to_cache]] = (
            keys[to_cache],
            counts[to_cache],
        )
        ids_to_cache = token_ids[concat_ranges(id_offsets[to_cache], counts[to_cache])]
        self._ids[concat_ranges(slots[to_cache] * _IDS_PER_SLOT, counts[to_cache])] = (
            ids_to_cache
        )
        return counts, token_ids

    def _tokenize(self, chunks: np.ndarray) -> tuple[array, array]:
        counts, token_ids = array("I"), array("I")
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            texts = [
                chunk.decode() for chunk in chunks[start : start + _CHUNKS_PER_BATCH]
            ]
            for encoding in self.tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            ):
                counts.append(len(encoding))
                token_ids.fromlist(encoding.ids)
        return counts, token_ids


class SharedEncoder:
    """A tokenizer that is read from a file once and broadcast to the executors for use in tasks."""

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        encoder = ChunkEncoder(definition)
        added_tokens = encoder.tokenizer.get_added_tokens_decoder().values()
        probe_text = " ".join([*(token.content for token in added_tokens), _PROBE_TEXT])
        expected_ids = encoder.tokenizer.encode(
            probe_text, add_special_tokens=False
        ).ids
        if encoder.encode(pa.array([probe_text])).ids().tolist() != expected_ids:
            raise ValueError(
                f"the pre-tokens of {path} depend on text beyond the end of a word"
            )
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> Chunks:
        """See ``ChunkEncoder.encode``."""
        # Workers reuse broadcast values across tasks, so the encoder's cache is reused too.
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            # Spark already runs one task per core.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            worker_state["encoder"] = ChunkEncoder(worker_state["definition"])
        return worker_state["encoder"].encode(texts)


def _find_chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return all chunk offsets. Within a text, a boundary depends on its two adjacent characters."""
    is_whitespace = WHITESPACE_MASK.take(data)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_whitespace[1:] & ~is_whitespace[:-1]

    ambiguous_offsets = (
        np.flatnonzero(is_boundary[1:] & ((data < 32) | (data > 127))) + 1
    )
    for width in (1, 2, 3):
        preceding_bytes = data[
            np.maximum(ambiguous_offsets[:, None] + np.arange(-width, 0), 0)
        ]
        spaces = [space for space in _UNICODE_SPACES if len(space) == width]
        is_boundary[
            ambiguous_offsets[
                np.isin(preceding_bytes.view(f"S{width}").ravel(), spaces)
            ]
        ] = False
    is_boundary[1:-1] |= _LETTER_MASK.take(data[:-1]) & _PUNCTUATION_MASK.take(data[1:])
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
