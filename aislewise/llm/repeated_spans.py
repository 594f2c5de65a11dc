"""Substring deduplication: remove sentence spans that occur earlier in the corpus.

A sentence ends at a line break or at a word ending in ``.``, ``!`` or ``?``, optionally followed by
a closing quote or bracket. Spans are compared word by word, ignoring whitespace differences.

The shortest qualifying spans starting and ending at each sentence are hashed. A single shuffle
matches equal hashes across the corpus, and the sentences covered by any occurrence after the first
are removed. Longer duplicate passages are fully covered by these minimal spans.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from aislewise.llm.batches import (
    Batches,
    interval_mask,
    map_batches,
    map_texts,
    lengths_to_parent_indices,
    segment_sums,
    slice_text_batches,
)
from aislewise.llm.corpus import (
    KEY,
    wrap_rows,
    key_columns,
    unwrap_rows,
    join_decisions,
)
from aislewise.llm.words import Words

_SENTENCE_TERMINATORS = list(b".!?")
_CLOSING_PUNCTUATION = list(b"\"')]")

# Number of spans a task buffers for map-side duplicate detection before the shuffle.
_SPANS_PER_BATCH = 500_000

# Use 128-bit hashes, since 64 bits would cause thousands of collisions among a trillion spans.
_SPANS_SCHEMA = "high long, low long, sort_id long, digest long, first int, length int, seen boolean"
_RESULT_SCHEMA = (
    "text string, n_sentences bigint, removed_sentences bigint, removed_words bigint"
)


@dataclass(frozen=True)
class SpanRule:
    """Minimum length for a repeated span to count as a duplicate rather than a chance match.

    A span needs at least ``sentences`` sentences and ``min_words`` words in total, or at least
    ``long_words`` words regardless of sentence count.
    """

    sentences: int = 3
    min_words: int = 20
    long_words: int = 30

    def __post_init__(self):
        if min(self.sentences, self.min_words, self.long_words) < 1:
            raise ValueError("a span needs at least one sentence and one word")


def deduplicate(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove duplicate sentence spans from documents (``doc_id``, ``text``), keeping every row.

    Returns ``doc_id``, the remaining ``text``, ``n_sentences``, ``removed_sentences`` and
    ``removed_words``. The first occurrence is the earliest one in the document with the smallest
    id. Null ids sort last, and ties are broken by text hash. Rows with the same id and text count
    as one document and get identical results. Texts without duplicates, including null and empty
    ones, are unchanged; a fully duplicated text becomes empty. Texts of any length are processed
    in full. Empty input returns no rows. Other columns are ignored, regardless of name.
    """
    result = _deduplicate_spans(docs.select("doc_id", "text"), rule)
    return result.select("row.doc_id", *result.drop("row").columns)


def remove_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Remove spans as in ``deduplicate``, preserving all columns and dropping emptied documents."""
    result = _deduplicate_spans(docs, rule)
    num_removed = F.col("removed_sentences")
    return unwrap_rows(
        result.filter((num_removed == 0) | (num_removed < F.col("n_sentences"))),
        F.col("text"),
    )


def find_repeated_spans(docs: DataFrame, rule: SpanRule = SpanRule()) -> DataFrame:
    """Return ``KEY``, ``first`` sentence and ``length`` for each span occurrence after the first.

    To avoid shuffle skew, each task flags its local duplicates as ``seen`` and salts their hashes.
    Even a passage found in every document then sends only one row per task batch to the same key.
    """

    def hash_spans(batches: Batches) -> Iterator[list]:
        buffer = []
        for batch in slice_text_batches(batches):
            buffer.append(_hash_spans(batch, rule))
            if sum(spans.shape[1] for spans in buffer) >= _SPANS_PER_BATCH:
                yield _mark_seen(np.hstack(buffer))
                buffer = []
        if buffer:
            yield _mark_seen(np.hstack(buffer))

    spans = map_batches(docs.select(*key_columns(), "text"), hash_spans, _SPANS_SCHEMA)
    rank = F.rank().over(Window.partitionBy("high", "low").orderBy(*KEY, "first"))
    duplicates = spans.withColumn("place", rank).filter(
        F.col("seen") | (F.col("place") > 1)
    )
    return duplicates.select(*KEY, "first", "length")


def _deduplicate_spans(docs: DataFrame, rule: SpanRule) -> DataFrame:
    spans = F.collect_set(F.struct("first", "length")).alias("spans")
    duplicates = find_repeated_spans(docs, rule).groupBy(*KEY).agg(spans)
    joined = join_decisions(wrap_rows(docs), duplicates, KEY, "left")
    passthrough = F.col("row").withField("text", F.lit("")).alias("row")
    return map_texts(
        joined.select(passthrough, "row.text", "spans"),
        _remove_spans,
        _RESULT_SCHEMA,
        ["text", "spans"],
    )


def _find_sentence_offsets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return sentence boundaries as word offsets, and text boundaries as sentence offsets."""
    last_byte_idx = words.ends - 1
    last_byte_idx -= np.isin(words.data[last_byte_idx], _CLOSING_PUNCTUATION)
    is_sentence_start = np.r_[
        True, np.isin(words.data[last_byte_idx], _SENTENCE_TERMINATORS)
    ]
    is_sentence_start[
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n")))
    ] = True
    offsets = np.flatnonzero(is_sentence_start)
    return offsets, np.searchsorted(offsets, words.bounds)


def _min_span_lengths(offsets: np.ndarray, rule: SpanRule) -> np.ndarray:
    """Return the sentence count of the shortest qualifying span starting at each sentence."""

    def count_sentences_needed(num_words: int) -> np.ndarray:
        return np.searchsorted(offsets, offsets[:-1] + num_words) - np.arange(
            len(offsets) - 1
        )

    base_lengths = np.maximum(rule.sentences, count_sentences_needed(rule.min_words))
    return np.minimum(base_lengths, count_sentences_needed(rule.long_words))


def _hash_spans(batch: pa.RecordBatch, rule: SpanRule) -> np.ndarray:
    """Return a matrix with one column per span: hash, document key, first sentence and length."""
    words = Words(batch["text"])
    offsets, bounds = _find_sentence_offsets(words)
    sentence_idx, doc_idx = np.arange(len(offsets) - 1), np.tile(
        lengths_to_parent_indices(np.diff(bounds)), 2
    )
    forward = _min_span_lengths(offsets, rule)
    backward = _min_span_lengths(-offsets[::-1], rule)[::-1]
    starts = np.r_[sentence_idx, sentence_idx + 1 - backward]
    stops = np.r_[sentence_idx + forward, sentence_idx + 1]

    valid_idx = np.flatnonzero(
        (starts >= bounds[doc_idx]) & (stops <= bounds[doc_idx + 1])
    )
    unique_idx = valid_idx[
        np.unique((starts * len(offsets) + stops)[valid_idx], return_index=True)[1]
    ]
    starts, stops, doc_idx = starts[unique_idx], stops[unique_idx], doc_idx[unique_idx]
    digests = b"".join(
        map(xxh3_128_digest, words.runs(offsets[starts], offsets[stops]))
    )
    hash_halves = np.frombuffer(digests, np.int64).reshape(-1, 2).T
    keys = [batch[name].to_numpy()[doc_idx] for name in KEY]
    return np.stack([*hash_halves, *keys, starts - bounds[doc_idx], stops - starts])


def _mark_seen(spans: np.ndarray) -> list[np.ndarray]:
    spans = spans[:, np.lexsort(spans[::-1])]
    differs_from_prev = np.ones(spans.shape, bool)
    differs_from_prev[:, 1:] = spans[:, 1:] != spans[:, :-1]
    is_distinct = differs_from_prev.any(axis=0)
    high, low, sort_id, digest, first, length = spans[:, is_distinct]
    seen = ~differs_from_prev[:2, is_distinct].any(axis=0)
    salted_low = (low ^ digest) + (sort_id << 24) + first
    return [high, np.where(seen, salted_low, low), sort_id, digest, first, length, seen]


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> list:
    words = Words(texts)
    offsets, bounds = _find_sentence_offsets(words)
    first, length = (field.to_numpy() for field in spans.flatten().flatten())
    first = (
        first
        + bounds[
            lengths_to_parent_indices(
                pc.list_value_length(spans).fill_null(0).to_numpy()
            )
        ]
    )
    is_removed = interval_mask(first, first + length, len(offsets) - 1)
    removed_counts = segment_sums(is_removed, bounds)

    starts = words.starts[offsets[:-1]]
    ends = words.ends[offsets[1:] - 1]
    changed_slices = (
        slice(bounds[row], bounds[row + 1]) for row in np.flatnonzero(removed_counts)
    )
    cleaned_texts = [
        _join_sentences(words.data, starts[s], ends[s], ~is_removed[s])
        for s in changed_slices
    ]
    texts = pc.replace_with_mask(
        texts, pa.array(removed_counts > 0), pa.array(cleaned_texts, texts.type)
    )
    return [
        texts,
        np.diff(bounds),
        removed_counts,
        segment_sums(is_removed * np.diff(offsets), bounds),
    ]


def _join_sentences(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, keep_mask: np.ndarray
) -> str:
    """Join runs of retained sentences with a space, or a newline if the removed gap had one."""
    edges = np.flatnonzero(np.diff(keep_mask, prepend=False, append=False))
    parts, prev_end = [], None
    for start, end in zip(starts[edges[::2]], ends[edges[1::2] - 1]):
        if prev_end is not None:
            parts.append(b"\n" if ord("\n") in data[prev_end:start] else b" ")
        parts.append(data[start:end].tobytes())
        prev_end = end
    return b"".join(parts).decode(errors="replace")
