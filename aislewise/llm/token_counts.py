"""Incremental token counts that are updated on edits without re-encoding whole documents.

``index_documents`` builds two segment trees per document over runs of its pre-tokens. One sums
character counts and locates the leaves affected by an edit; the other sums token counts.
``apply_edits`` re-encodes only those leaves and updates their ancestors. The index is an ordinary
table: persist it, and pass each result to the next call.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.batches import (
    map_texts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from aislewise.llm.corpus import sanitized_text, join_decisions
from aislewise.llm.encoding import SharedEncoder
from aislewise.llm.segment_tree import SegmentTree

# The last leaf of a text or an edited region can hold up to twice this many chunks.
_CHUNKS_PER_LEAF = 32

_STATE_COLUMNS = ["text", "char_tree", "token_tree"]
_INDEX_SCHEMA = (
    "text string, char_tree array<int>, token_tree array<int>, n_tokens bigint"
)
_CHANGES_SCHEMA = "tokens_before bigint, n_edits bigint, reencoded_chars bigint"


def index_documents(docs: DataFrame, encoder: SharedEncoder) -> DataFrame:
    """Count tokens and build the segment trees for each document (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``text``, ``char_tree``, ``token_tree`` and
    ``n_tokens``. A null text becomes an empty string with no tokens. Texts are never truncated, and
    rows with null or duplicate ids are processed as usual. Empty input gives an empty result. Other
    columns are ignored, regardless of their names.
    """
    return map_texts(
        docs.select("doc_id", sanitized_text()),
        partial(_index_batch, encoder),
        _INDEX_SCHEMA,
    )


def apply_edits(
    index: DataFrame,
    edits: DataFrame,
    encoder: SharedEncoder,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Apply edits to an index built with the same encoder, returning one row per index row.

    An edit replaces ``length`` characters of document ``doc_id``, beginning at ``start``, with
    ``replacement``. As in a patch, positions refer to the original text; they are zero-based code
    point offsets. Returns the new index, ``tokens_before``, ``n_edits`` and ``reencoded_chars``.

    Edits with the same start are deduplicated, keeping the longest, then the one whose replacement
    sorts last. An edit is truncated where the next one starts, and positions are clamped to the
    bounds of the text. A null length is treated as 0 and a null replacement as empty. Edits with a
    null start or no matching document are ignored. Rows that share an id all receive its edits.
    Other columns are ignored, regardless of their names.

    The index is scanned for heavily skewed ids. If it is not persisted, pass its source documents
    as ``probe`` to avoid building it twice.
    """
    change = F.struct(
        F.greatest(F.col("length").cast("bigint"), F.lit(0)).alias("length"),
        F.coalesce(F.make_valid_utf8("replacement"), F.lit("")).alias("replacement"),
    )
    patches = (
        edits.filter(F.col("start").isNotNull())
        .groupBy(
            "doc_id", F.greatest(F.col("start").cast("bigint"), F.lit(0)).alias("start")
        )
        .agg(F.max(change).alias("change"))
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "change.*"))).alias("patch"))
    )
    joined = join_decisions(
        index.select("doc_id", *_STATE_COLUMNS), patches, ["doc_id"], "left", probe
    )
    return map_texts(
        joined,
        partial(_edit_batch, encoder),
        f"{_INDEX_SCHEMA}, {_CHANGES_SCHEMA}",
        [*_STATE_COLUMNS, "patch"],
    )


def _iter_leaf_counts(
    encoder: SharedEncoder, texts: pa.Array
) -> Iterator[tuple[list[int], list[int]]]:
    """Yield the per-leaf character counts and token counts of each text."""
    chunks = encoder.encode(texts)
    num_leaves = np.maximum(np.diff(chunks.bounds) // _CHUNKS_PER_LEAF, 1)
    starts = chunks.bounds[
        lengths_to_parent_indices(num_leaves)
    ] + _CHUNKS_PER_LEAF * concat_ranges(np.zeros_like(num_leaves), num_leaves)
    offsets = np.r_[starts, chunks.bounds[-1]]
    char_counts, token_counts = (
        segment_sums(sizes, offsets).tolist() for sizes in (chunks.chars, chunks.tokens)
    )
    bounds = lengths_to_offsets(num_leaves).tolist()
    return (
        (char_counts[span], token_counts[span])
        for span in map(slice, bounds, bounds[1:])
    )


def _tree_columns(trees: list[tuple[SegmentTree, SegmentTree]]) -> list[list]:
    return [
        [char_tree.nodes for char_tree, _ in trees],
        [token_tree.nodes for _, token_tree in trees],
        [token_tree.total for _, token_tree in trees],
    ]


def _index_batch(encoder: SharedEncoder, texts: pa.Array) -> list:
    leaf_counts = _iter_leaf_counts(encoder, texts)
    trees = [
        (SegmentTree.over(char_counts), SegmentTree.over(token_counts))
        for char_counts, token_counts in leaf_counts
    ]
    return [texts, *_tree_columns(trees)]


def _edit_batch(encoder: SharedEncoder, *columns: pa.Array) -> list:
    texts, char_trees, token_trees, patches = (column.to_pylist() for column in columns)
    trees = list(zip(map(SegmentTree, char_trees), map(SegmentTree, token_trees)))
    tokens_before = [token_tree.total for _, token_tree in trees]

    regions = []
    for row, patch in enumerate(patches):
        if patch:
            texts[row], edited_regions = _apply_patch(texts[row], trees[row][0], patch)
            # Process regions in reverse, because adding leaves shifts the indices of later ones.
            regions += [
                (row, leaves, texts[row][span])
                for leaves, span in reversed(edited_regions)
            ]

    reencoded_chars = [0] * len(texts)
    region_counts = _iter_leaf_counts(
        encoder, pa.array([text for _, _, text in regions], pa.string())
    )
    for (row, leaves, text), leaf_counts in zip(regions, region_counts):
        for tree, values in zip(trees[row], leaf_counts):
            tree.replace(leaves, values)
        reencoded_chars[row] += len(text)
    edit_counts = [len(patch or ()) for patch in patches]
    return [texts, *_tree_columns(trees), tokens_before, edit_counts, reencoded_chars]


def _apply_patch(
    text: str, char_tree: SegmentTree, patch: list[dict]
) -> tuple[str, list[tuple[range, slice]]]:
    """Return the edited text, plus each edited region's old leaf range and span in the new text.

    A region includes one character of context on each side of its edits. The characters around its
    boundaries are therefore unchanged, so those remain valid pre-token boundaries.
    """
    starts = [min(edit["start"], len(text)) for edit in patch]
    parts = []
    regions = []
    cursor = 0
    length_delta = 0
    for edit, start, limit in zip(patch, starts, [*starts[1:], len(text)]):
        stop = min(start + edit["length"], limit)
        first_leaf, region_start, _ = char_tree.locate(start - 1)
        last_leaf, _, region_stop = char_tree.locate(stop)
        region_start += length_delta
        if regions and first_leaf < regions[-1][0].stop:
            prev_leaves, prev_span = regions.pop()
            first_leaf = prev_leaves.start
            region_start = prev_span.start

        parts += [text[cursor:start], edit["replacement"]]
        cursor = stop
        length_delta = length_delta + len(edit["replacement"]) - (stop - start)
        regions.append(
            (
                range(first_leaf, last_leaf + 1),
                slice(region_start, region_stop + length_delta),
            )
        )
    return "".join([*parts, text[cursor:]]), regions
