"""Test incremental token counts against a full re-encoding of the edited texts."""

import random
from collections import defaultdict
from itertools import accumulate

import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from aislewise.llm.encoding import SharedEncoder, get_tokenizer_path
from aislewise.llm.segment_tree import SegmentTree
from aislewise.llm.token_counts import apply_edits, index_documents
from aislewise.sources.memory import create_local_df
from aislewise.sources.scratch import staged
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import documents, generate_prose, with_clashes

EDITS_SCHEMA = "doc_id bigint, start bigint, length bigint, replacement string"
REPLACEMENTS = [
    "",
    " ",
    "  \n",
    "x",
    "'s",
    "\u0301",
    "🙂 é",
    "\u00a0",
    generate_prose(9, 30),
]


@pytest.fixture(scope="module")
def encoder(spark) -> SharedEncoder:
    return SharedEncoder(spark, get_tokenizer_path("byte_bpe_50k.json"))


def expected_token_counts(
    docs: list[tuple], vocabulary: str = "byte_bpe_50k.json"
) -> list[tuple]:
    tokenizer = Tokenizer.from_file(get_tokenizer_path(vocabulary))
    encoded = tokenizer.encode_batch_fast(
        [text for _, text in docs], add_special_tokens=False
    )
    return [(*doc, len(tokens)) for doc, tokens in zip(docs, encoded)]


def random_edits(docs: list[tuple], rng: random.Random) -> list[tuple]:
    return [
        (doc_id, start, rng.choice([0, 1, 1, 5, 400]), rng.choice(REPLACEMENTS))
        for doc_id, text in dict(docs).items()
        for start in rng.sample(
            range(len(text) + 1), min(rng.randint(0, 12), len(text) + 1)
        )
    ]


def apply_reference_edits(docs: list[tuple], edits: list[tuple]) -> list[tuple]:
    edits_by_doc, result = defaultdict(list), []
    for doc_id, *edit in edits:
        edits_by_doc[doc_id] += [edit] if doc_id is not None else []
    for doc_id, text in docs:
        limit = len(text)
        for start, length, replacement in sorted(edits_by_doc[doc_id], reverse=True):
            start = min(start, limit)
            text = text[:start] + replacement + text[min(start + length, limit) :]
            limit = start
        result.append((doc_id, text))
    return result


def test_counts_before_and_after_edits_are_exact(spark, encoder, any_corpus):
    docs = [
        (doc_id, text or "")
        for doc_id, text in rows(any_corpus.select("doc_id", "text"))
    ]
    index = staged(index_documents(any_corpus, encoder))
    assert_same_rows(
        index.select("doc_id", "text", "n_tokens"), expected_token_counts(docs)
    )

    edits = random_edits(docs, random.Random(0))
    edits_df = with_clashes(create_local_df(spark, edits, EDITS_SCHEMA))
    result = apply_edits(with_clashes(index), edits_df, encoder)
    assert_same_rows(
        result.select("doc_id", "text", "n_tokens"),
        expected_token_counts(apply_reference_edits(docs, edits)),
    )


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_stored_index_remains_exact_across_revisions(spark, vocabulary):
    encoder = SharedEncoder(spark, get_tokenizer_path(vocabulary))
    rng = random.Random(1)
    docs = [(i, generate_prose(i, i)) for i in range(60)]
    index = index_documents(documents(spark, docs), encoder)
    for _ in range(4):
        edits = random_edits(docs, rng)
        index = staged(
            apply_edits(index, create_local_df(spark, edits, EDITS_SCHEMA), encoder)
        )
        docs = apply_reference_edits(docs, edits)
    assert_same_rows(
        index.select("doc_id", "text", "n_tokens"),
        expected_token_counts(docs, vocabulary),
    )


def test_small_edit_reencodes_only_nearby_text(spark, encoder):
    index = index_documents(
        documents(spark, [(1, generate_prose(1, 5000)), (2, generate_prose(2))]),
        encoder,
    )
    result = apply_edits(
        index, create_local_df(spark, [(1, 100_000, 3, "new")], EDITS_SCHEMA), encoder
    )
    reencoded_chars = dict(rows(result.select("doc_id", "reencoded_chars")))
    assert 0 < reencoded_chars[1] < 600 and reencoded_chars[2] == 0


def test_edge_case_edits_behave_as_documented(spark, encoder):
    cases = {
        "repeated": ([(0, 1, "X")] * 3, "Xbc def"),
        "same start": ([(0, 1, "X"), (0, 2, "A"), (0, 2, "B")], "Bc def"),
        "overlapping": ([(0, 5, "X"), (2, 1, "Y")], "XY def"),
        "outside": ([(-4, -1, "<"), (99, 2**62, ">")], "<abc def>"),
        "nulls": ([(None, 1, "X"), (1, None, "-"), (4, 1, None)], "a-bc ef"),
        "everything": ([(0, 7, "")], ""),
    }
    edits = [
        (i, *edit)
        for i, (case_edits, _) in enumerate(cases.values())
        for edit in case_edits
    ]
    edits_df = create_local_df(
        spark, [*edits, (None, 0, 1, "X"), (99, 0, 1, "X")], EDITS_SCHEMA
    )
    index = index_documents(
        documents(spark, [(i, "abc def") for i in range(len(cases))]), encoder
    )
    expected = expected_token_counts(
        [(i, text) for i, (_, text) in enumerate(cases.values())]
    )
    result = apply_edits(index, edits_df, encoder)
    assert_same_rows(result.select("doc_id", "text", "n_tokens"), expected)


@given(
    st.lists(st.integers(0, 5), min_size=1, max_size=20).filter(any),
    st.integers(-2, 105),
)
def test_segment_tree_locates_leaf_containing_position(leaves, position):
    ends = list(accumulate(leaves))
    leaf = next(
        i for i, end in enumerate(ends) if end > max(0, min(position, ends[-1] - 1))
    )
    actual = SegmentTree.over(leaves).locate(position)
    assert actual == (leaf, ends[leaf] - leaves[leaf], ends[leaf])
