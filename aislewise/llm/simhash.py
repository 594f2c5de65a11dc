"""Near-duplicate detection with SimHash and an inverted index of fingerprint bytes.

Fingerprints within Hamming distance ``d`` have the same byte in at least ``8 - d`` of their eight
positions. An index from (position, byte) to fingerprints counts the matching bytes of each pair.
Pairs that reach this minimum are candidates, and are verified by their exact Hamming distance.

A single index over the corpus would have only 2,048 posting lists, each growing with the corpus.
It is therefore built per *cell*, a bucket of fingerprints that agree on some byte positions. The
positions are chosen so that every pair within the distance shares at least one cell.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.batches import (
    Batches,
    slice_by_budget,
    map_batches,
    map_texts,
    lengths_to_parent_indices,
    concat_ranges,
    align_batches_to_groups,
)
from aislewise.llm.components import with_component_minimum
from aislewise.llm.corpus import KEY, wrap_rows, key_columns, sanitized_text
from aislewise.llm.hashing import xxh64_slices
from aislewise.llm.words import Words
from aislewise.operators.joins import lookup_join
from aislewise.sources.scratch import staged

_FINGERPRINT_BYTES = 8

# Shingles are hashed with the same seed as Spark's ``xxhash64``.
_SEED = 42

# Approximate number of index hits that a task processes at once.
_HITS_PER_BATCH = 1 << 20


def near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) into connected components of similar fingerprints.

    Returns one row per input row: ``doc_id``, the signed 64-bit ``fingerprint``, and
    ``component_id``, the smallest id in its component. Null texts and texts without words have
    fingerprint zero and are matched as usual. Duplicate rows get identical results. Null ids sort
    last, so ``component_id`` is null only if all ids in the component are null. Empty input gives
    an empty result. Texts are never truncated, and a tied bit is 0. Other columns are ignored,
    regardless of their names.
    """
    fingerprints = staged(compute_fingerprints(docs, shingle_words))
    components = staged(_find_canonical_documents(fingerprints, max_distance))
    return lookup_join(
        fingerprints, components, ["fingerprint"], has_copies=True
    ).select("doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of ``near_duplicates``.

    The row with the smallest id is kept. Ties are broken by a hash of the text.
    """
    components = _find_canonical_documents(
        staged(compute_fingerprints(docs, shingle_words)), max_distance
    )
    canonical = components.filter(
        F.col("fingerprint") == F.col("first.fingerprint")
    ).select("first.*")
    deduplicated = (
        wrap_rows(docs)
        .dropDuplicates(KEY)
        .join(staged(canonical.select(*KEY)), KEY, "left_semi")
    )
    return deduplicated.select("row.*")


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Compute each document's SimHash: the bits set in more than half of its shingle hashes.

    ASCII letters are lower-cased. Repeated shingles count each time, and a text shorter than a
    shingle is treated as one shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select("doc_id", *key_columns(), sanitized_text())
    return map_texts(texts, partial(_simhash, shingle_words), "fingerprint bigint")


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int = 2, cell_size: int = 256
) -> DataFrame:
    """Find all pairs of distinct ``fingerprint`` values within Hamming distance ``max_distance``.

    Returns ``left`` and ``right``. A pair may appear more than once. Cells with more than
    ``cell_size`` members are split until all but ``max_distance`` byte positions are fixed, so none
    exceeds ``256 ** max_distance`` members.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1}")
    # However the byte positions are split into blocks, at most ``max_distance`` blocks can differ.
    blocks = np.array_split(
        range(_FINGERPRINT_BYTES), min(max_distance + 2, _FINGERPRINT_BYTES)
    )
    coarse_masks = _byte_masks(
        chain(*subset) for subset in combinations(blocks, len(blocks) - max_distance)
    )
    fine_masks = _byte_masks(
        combinations(range(_FINGERPRINT_BYTES), _FINGERPRINT_BYTES - max_distance)
    )
    mask, cell_keys = F.col("mask"), ["mask", "fixed"]

    def assign_cells(df: DataFrame, masks: Column) -> DataFrame:
        members = df.select("fingerprint", F.explode(masks).alias("mask"))
        return members.withColumn("fixed", F.col("fingerprint").bitwiseAND(mask))

    members = assign_cells(fingerprints, coarse_masks)
    shared_cells = staged(
        members.groupBy(*cell_keys).count().filter(F.col("count") > 1)
    )
    split_masks = F.filter(
        fine_masks, lambda fine_mask: fine_mask.bitwiseAND(mask) == mask
    )
    masks = F.when(F.col("count") > cell_size, split_masks).otherwise(F.array(mask))
    members = (
        assign_cells(lookup_join(members, shared_cells, cell_keys), masks)
        .repartition(*cell_keys)
        .distinct()
    )

    def search_partition(batches: Batches) -> Iterator[list]:
        for cells in align_batches_to_groups(batches, cell_keys):
            yield from _search_cells(cells, max_distance)

    return map_batches(
        members.sortWithinPartitions(*cell_keys),
        search_partition,
        "left bigint, right bigint",
    )


def _find_canonical_documents(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to its component's canonical document, ``first``."""
    first_doc = F.min(F.struct(*KEY, "doc_id", "fingerprint")).alias("first")
    distinct_fingerprints = staged(fingerprints.groupBy("fingerprint").agg(first_doc))
    edges = find_close_pairs(distinct_fingerprints, max_distance)
    nodes = distinct_fingerprints.withColumnRenamed("fingerprint", "node")
    return with_component_minimum(nodes, edges, "first").withColumnRenamed(
        "node", "fingerprint"
    )


def _byte_masks(position_sets: Iterable[Iterable[int]]) -> Column:
    """Build a 64-bit mask for each set of byte positions, with only those bytes set."""
    is_selected = np.array(
        [
            np.isin(range(_FINGERPRINT_BYTES), list(positions))
            for positions in position_sets
        ]
    )
    masks = (is_selected * np.uint8(255)).view(np.int64).ravel().tolist()
    return F.array(*(F.lit(mask).cast("bigint") for mask in masks))


def _simhash(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words = Words(pc.ascii_lower(texts))
    shingle_counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
    text_indices = lengths_to_parent_indices(shingle_counts)
    starts = concat_ranges(words.bounds[:-1], shingle_counts)
    stops = np.minimum(starts + shingle_words, words.bounds[text_indices + 1])
    word_bytes, offsets = words.spaced()
    hashes = xxh64_slices(word_bytes, offsets[starts], offsets[stops] - 1, _SEED)

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1
    ).astype(float)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in _to_byte_matrix(hashes).T
    ]
    return [
        np.packbits(2 * np.hstack(bit_counts) > shingle_counts[:, None], axis=1)
        .view(np.int64)
        .ravel()
    ]


def _to_byte_matrix(values: np.ndarray) -> np.ndarray:
    return values.view(np.uint8).reshape(-1, _FINGERPRINT_BYTES)


def _search_cells(
    cells: pa.RecordBatch, max_distance: int
) -> Iterator[list[np.ndarray]]:
    """Index a batch of complete cells, count matching bytes per pair, and verify the candidates."""
    fingerprints, masks, fixed = (
        cells[name].to_numpy() for name in ("fingerprint", "mask", "fixed")
    )
    num_rows = len(fingerprints)
    min_matches = _FINGERPRINT_BYTES - max_distance
    cell_ids = np.cumsum(
        np.r_[False, (masks[1:] != masks[:-1]) | (fixed[1:] != fixed[:-1])]
    )

    # A cell's fixed bytes count as matches without a lookup, but one hit must remain to find a pair.
    is_fixed = _to_byte_matrix(masks) > 0
    skip_lookup = is_fixed & (is_fixed.cumsum(axis=1) < min_matches)
    hits_needed = min_matches - skip_lookup.sum(axis=1)

    terms = (
        (cell_ids[:, None] * _FINGERPRINT_BYTES + np.arange(_FINGERPRINT_BYTES)) * 256
        + _to_byte_matrix(fingerprints)
    ).ravel()
    order = np.argsort(terms, kind="stable")
    postings = order // _FINGERPRINT_BYTES
    scan_starts = (np.argsort(order) + 1).reshape(num_rows, _FINGERPRINT_BYTES)
    list_ends = np.searchsorted(terms[order], terms, "right").reshape(
        num_rows, _FINGERPRINT_BYTES
    )
    hits = np.where(skip_lookup, 0, list_ends - scan_starts)

    for rows in slice_by_budget(hits.sum(axis=1), _HITS_PER_BATCH):
        probe_rows = rows.start + lengths_to_parent_indices(hits[rows].sum(axis=1))
        matched_rows = postings[
            concat_ranges(scan_starts[rows].ravel(), hits[rows].ravel())
        ]
        pairs, hit_counts = np.unique(
            probe_rows * num_rows + matched_rows, return_counts=True
        )
        candidates = pairs[hit_counts >= hits_needed[pairs // num_rows]]
        left = fingerprints[candidates // num_rows]
        right = fingerprints[candidates % num_rows]
        is_close = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
        yield [left[is_close], right[is_close]]
