"""Pack documents into fixed-length training sequences using the minimum bin slack heuristic.

``split_into_pieces`` tokenizes the documents, ``pack`` assigns each piece a sequence and offset,
and ``assemble_sequences`` concatenates the token ids. Sequences are filled one at a time. Each
starts with the longest remaining piece, which has to be placed anyway; a subset-sum table over the
available lengths then selects the pieces that leave the least slack, and those are consumed.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from aislewise.llm.batches import (
    Batches,
    to_binary_array,
    map_batches,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
    segment_sums,
    slice_text_batches,
)
from aislewise.llm.corpus import sanitized_text, with_salt
from aislewise.llm.encoding import SharedEncoder
from aislewise.sources.scratch import staged

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


def split_into_pieces(
    docs: DataFrame, encoder: SharedEncoder, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize documents (``doc_id``, ``text``), append ``end_id``, and split at ``capacity``.

    Returns one row per zero-indexed ``piece``, with the ``start`` and ``length`` of its tokens in
    the document and their ``ids`` as little-endian uint32 values. Null and empty texts produce only
    ``end_id``. Every row is treated as a document, even with a null or duplicate id. Empty input
    returns no rows. Other columns are ignored, regardless of name.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")

    def encode_and_split(batches: Batches) -> Iterator[list]:
        for batch in slice_text_batches(batches):
            chunks = encoder.encode(batch["text"])
            token_counts = segment_sums(chunks.tokens, chunks.bounds)
            ids = np.insert(chunks.ids(), np.cumsum(token_counts), end_id).astype("<u4")
            piece_counts = token_counts // capacity + 1
            doc_idx = lengths_to_parent_indices(piece_counts)
            piece_idx = concat_ranges(np.zeros_like(piece_counts), piece_counts)
            lengths = np.minimum(
                token_counts[doc_idx] + 1 - piece_idx * capacity, capacity
            )
            id_bytes = to_binary_array(
                ids.view(np.uint8), ids.itemsize * lengths_to_offsets(lengths)
            )
            yield [
                batch["doc_id"].take(doc_idx),
                piece_idx,
                piece_idx * capacity,
                lengths,
                id_bytes,
            ]

    return map_batches(
        docs.select("doc_id", sanitized_text()), encode_and_split, _PIECES_SCHEMA
    )


def pack(pieces: DataFrame, capacity: int, shard_size: int = 4096) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to pieces (``doc_id``, ``piece``, ``length``).

    Pieces are hash-partitioned into shards of about ``shard_size``, which are packed independently
    at a cost of at most one partially filled sequence per shard. The hash breaks ties between
    pieces of equal length, so the result does not depend on the input partitioning. Duplicate rows
    are placed separately, and other columns are passed through. Empty input returns no rows.
    Existing ``sequence_id`` and ``offset`` columns are overwritten.
    """
    pieces = pieces.drop("sequence_id", "offset")
    rows = staged(
        pieces.select("doc_id", "piece", "length", F.struct("*").alias("row"))
    )
    has_valid_length = F.col("length").between(1, capacity)
    total, fitting = rows.agg(F.count("*"), F.count_if(has_valid_length)).first()
    if fitting < total:
        raise ValueError(
            f"{total - fitting} pieces do not have from 1 to {capacity} tokens"
        )
    num_shards = max(1, math.ceil(total / shard_size))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("lot")
        bins = pack_minimum_slack(shard["length"].to_pylist(), capacity)
        order = np.concatenate(bins)
        bin_sizes = np.array([len(items) for items in bins])
        starts = lengths_to_offsets(shard["length"].to_numpy()[order])
        bin_idx = lengths_to_parent_indices(bin_sizes)
        return pa.table(
            {
                "row": shard["row"].take(order),
                "sequence_id": bin_idx * num_shards + shard["shard"][0].as_py(),
                "offset": starts[:-1] - starts[lengths_to_offsets(bin_sizes)[bin_idx]],
            }
        )

    salted = with_salt(rows, ["doc_id", "piece", "length"]).drop("doc_id", "piece")
    schema = StructType(
        [rows.schema["row"], *StructType.fromDDL("sequence_id long, offset long")]
    )
    shards = salted.withColumn("shard", F.pmod("lot", F.lit(num_shards))).groupBy(
        "shard"
    )
    return shards.applyInArrow(pack_shard, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into each sequence's ``ids``, ``length`` and ``boundaries``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("parts")
    ids = F.aggregate("parts.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    aggregated = packed_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return aggregated.withColumns(
        {"boundaries": F.col("parts.offset"), "ids": ids}
    ).drop("parts")


def pack_minimum_slack(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack items of the given lengths into bins, and return the item indices for each bin."""
    items_by_length = defaultdict(list)
    for item_idx, length in enumerate(lengths):
        items_by_length[length].append(item_idx)
    available_lengths = sorted(items_by_length)

    def pop_item(length: int) -> int:
        if len(items_by_length[length]) == 1:
            del available_lengths[bisect_left(available_lengths, length)]
        return items_by_length[length].pop()

    def iter_candidate_lengths(slack: int) -> Iterator[int]:
        for i in reversed(range(bisect_right(available_lengths, slack))):
            length = available_lengths[i]
            yield from [length] * min(len(items_by_length[length]), slack // length)

    bins = []
    while available_lengths:
        slack = capacity - available_lengths[-1]
        longest = pop_item(available_lengths[-1])
        bins.append(
            [
                longest,
                *map(pop_item, solve_subset_sum(iter_candidate_lengths(slack), slack)),
            ]
        )
    return bins


def solve_subset_sum(lengths: Iterable[int], capacity: int) -> list[int]:
    """Return the subset of lengths with the largest sum up to ``capacity``, preferring earlier ones.

    ``reachable`` is a bitset: bit ``n`` is set if a subset of the lengths so far sums to ``n``.
    """
    reachable = 1
    mask = (2 << capacity) - 1
    capacity_bit = 1 << capacity
    history = []
    for length in lengths:
        history.append((length, reachable))
        reachable |= (reachable << length) & mask
        if reachable >= capacity_bit:
            break

    subset, total = [], reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            subset.append(length)
            total -= length
    return subset
