"""Test SimHash near-deduplication against reference fingerprints and pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from aislewise.llm import queries, simhash
from aislewise.llm.corpus import read_table
from aislewise.sources.memory import create_local_df
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import (
    documents,
    lower_ascii,
    edge_case_rows,
    generate_prose,
    with_clashes,
    words_of,
)
from tests.llm.graphs import reachable_nodes, min_non_null_id


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    words = words_of(lower_ascii(text))
    starts = range(max(len(words) - shingle_words + 1, bool(words)))
    hashes = [
        xxh64_intdigest(" ".join(words[i : i + shingle_words]).encode(), 42)
        for i in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def brute_force(
    docs: list[tuple], shingle_words: int = 3, max_distance: int = 2
) -> list[tuple]:
    fingerprints = [fingerprint(text, shingle_words) for _, text in docs]
    pairs = combinations(range(len(docs)), 2)
    edges = (
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    components = reachable_nodes(range(len(docs)), edges)
    return [
        (
            docs[i][0],
            fingerprints[i],
            min_non_null_id(docs[j][0] for j in components[i]),
        )
        for i in components
    ]


def unsigned_fingerprint_rows(df) -> list[tuple]:
    return [
        (doc_id, signed % 2**64, component) for doc_id, signed, component in rows(df)
    ]


def test_groups_match_brute_force(any_corpus):
    expected = brute_force(rows(any_corpus.select("doc_id", "text")))
    assert_same_rows(
        unsigned_fingerprint_rows(simhash.near_duplicates(any_corpus)), expected
    )


def test_groups_near_duplicates_with_custom_shingle_size_and_distance(spark):
    words = generate_prose(1, 30).split(" ")
    docs = [(i, " ".join(words[:i] + ["changed"] + words[i + 1 :])) for i in range(150)]
    actual = unsigned_fingerprint_rows(
        simhash.near_duplicates(documents(spark, docs), 5, 4)
    )
    assert_same_rows(actual, brute_force(docs, 5, 4))
    assert len({component for _, _, component in actual}) < 75


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(0, 4), (1, 4), (2, 4), (2, 999), (3, 8), (7, 99)]
)
def test_index_finds_exactly_the_pairs_within_hamming_distance(
    spark, configure, max_distance, cell_size
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    rng = random.Random(max_distance)
    centres = [0, -1, rng.getrandbits(63)]
    flipped_bits = (rng.sample(range(63), rng.randint(0, 5)) for _ in range(600))
    masks = (sum(1 << bit for bit in bits) for bits in flipped_bits)
    fingerprints = sorted({rng.choice(centres) ^ mask for mask in masks} | {-(2**63)})

    fingerprints_df = create_local_df(spark, zip(fingerprints), "fingerprint bigint")
    edges = rows(simhash.find_close_pairs(fingerprints_df, max_distance, cell_size))
    actual = {tuple(sorted(pair)) for pair in edges}
    pairs = combinations(fingerprints, 2)
    assert actual == {
        (a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance
    }


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = with_clashes(documents(spark, edge_case_rows()))
    deduplicated = simhash.drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    actual = rows(deduplicated)
    assert set(actual) <= set(rows(docs))
    expected = {
        (hash_value, component)
        for _, hash_value, component in brute_force(
            [row[:2] for row in edge_case_rows()]
        )
    }
    assert_same_rows([(fingerprint(row[1]), row[0]) for row in actual], list(expected))


def test_query_formats_fingerprints_as_hex(spark, sample_shop):
    docs = rows(read_table(spark, sample_shop, "documents").select("doc_id", "text"))
    expected = [
        (doc_id, f"{hash_value:016x}", component)
        for doc_id, hash_value, component in brute_force(docs)
    ]
    assert_same_rows(queries.simhash_groups(spark, sample_shop), expected)
