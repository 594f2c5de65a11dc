"""Test sequence packing: lossless round trip of token IDs and packing efficiency."""

import math
import zlib
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aislewise.llm import packing, queries
from aislewise.llm.corpus import read_table
from aislewise.llm.encoding import SharedEncoder, get_tokenizer_path
from aislewise.sources.memory import create_local_df
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import with_clashes

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def expected_pieces(docs, capacity: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(queries.PACKING_VOCABULARY))
    pieces = []
    for doc_id, text in rows(docs.select("doc_id", "text")):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            pieces.append((doc_id, piece_index, start, len(chunk), chunk.tobytes()))
    return pieces


def sequence_lengths(placements: list[tuple], capacity: int) -> list[int]:
    """Return the length of each sequence, asserting there are no gaps, overlaps or overflows."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    assert all(length <= capacity for length in lengths.values())
    return list(lengths.values())


@given(st.lists(st.integers(1, 40), max_size=9), st.integers(0, 100))
def test_subset_sum_is_optimal(lengths, capacity):
    sums = (
        sum(subset)
        for size in range(len(lengths) + 1)
        for subset in combinations(lengths, size)
    )
    chosen = packing.solve_subset_sum(lengths, capacity)
    assert sum(chosen) == max(total for total in sums if total <= capacity)
    assert all(chosen.count(length) <= lengths.count(length) for length in chosen)


def test_minimum_slack_outperforms_first_fit_decreasing():
    lengths = [5, 4, 3, 3, 3, 2]
    bins = packing.pack_minimum_slack(lengths, 10)
    assert [sorted(lengths[item] for item in members) for members in bins] == [
        [2, 3, 5],
        [3, 3, 4],
    ]


def test_sequences_contain_every_token_exactly_once(spark, any_corpus):
    encoder = SharedEncoder(spark, get_tokenizer_path(queries.PACKING_VOCABULARY))
    pieces = packing.split_into_pieces(any_corpus, encoder, 512, end_id=1)
    packed = packing.pack(pieces, 512, shard_size=700)
    actual = rows(packed)
    assert_same_rows([row[:5] for row in actual], expected_pieces(any_corpus, 512))
    sequence_lengths([(row[5], row[6], row[3]) for row in actual], 512)

    assembled = {
        sequence_id: content
        for sequence_id, _, *content in rows(packing.assemble_sequences(packed))
    }
    for *_, length, ids, sequence_id, offset in actual:
        starts, sequence_bytes = assembled[sequence_id]
        assert (
            offset in starts
            and sequence_bytes[4 * offset : 4 * (offset + length)] == ids
        )


def test_packing_is_independent_of_partitioning_with_ties_duplicates_and_extra_columns(
    spark,
):
    pieces = [(i // 2, 0, 1 + i // 2 * 7 % 64) for i in range(1000)] + [
        (None, None, 64)
    ]
    pieces_df = with_clashes(create_local_df(spark, pieces, PIECES_SCHEMA))
    packed = packing.pack(pieces_df, 64, shard_size=300)
    assert_same_rows(packed.select("doc_id", "piece", "length"), pieces)
    assert_same_rows(packing.pack(pieces_df.repartition(5), 64, shard_size=300), packed)


def test_heavily_duplicated_piece_is_distributed_across_shards(spark):
    packed = packing.pack(
        create_local_df(spark, [(1, 0, 16)] * 4000, PIECES_SCHEMA), 64, shard_size=500
    )
    placements = rows(packed.select("sequence_id", "offset", "length"))
    assert sum(sequence_lengths(placements, 64)) == 64_000
    assert {sequence_id % 8 for sequence_id, _, _ in placements} == set(range(8))


@pytest.mark.parametrize("length", [None, 0, 65])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 64"):
        packing.pack(create_local_df(spark, [(1, 0, length)], PIECES_SCHEMA), 64)


def test_query_sequence_count_is_near_optimal(spark, sample_shop):
    actual = rows(queries.packed_pieces(spark, sample_shop))
    expected = expected_pieces(read_table(spark, sample_shop, "documents"), 4096)
    expected_with_checksums = [(*row[:4], zlib.crc32(row[4])) for row in expected]
    assert_same_rows([row[:5] for row in actual], expected_with_checksums)
    lengths = sequence_lengths([(row[5], row[6], row[3]) for row in actual], 4096)
    assert len(lengths) <= math.ceil(sum(lengths) / 4096) + 1
