"""Test that chunked encoding produces the same token ids as full-text encoding."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from aislewise.llm.encoding import ChunkEncoder, SharedEncoder, get_tokenizer_path

SPACES = " \t\n\r\x0b\x1c\x85\u00a0\u180e\u2003\u2028\u3000"
EDGE_CASE_FRAGMENTS = [*SPACES, *"aZ1'.,é\u0301Σ🙂\x00", "'s", "  ", "<|endoftext|>"]
TEXTS = (
    st.none() | st.text() | st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoder(request) -> ChunkEncoder:
    return ChunkEncoder(Path(get_tokenizer_path(request.param)).read_text())


@settings(max_examples=400, deadline=None)
@given(st.lists(TEXTS, max_size=5))
def test_chunked_encoding_matches_full_text_encoding(encoder, texts):
    chunks = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        encoder.tokenizer.encode(text or "", add_special_tokens=False).ids
        for text in texts
    ]
    assert chunks.ids().tolist() == [token_id for ids in expected for token_id in ids]
    for text, ids, span in zip(
        texts, expected, map(slice, chunks.bounds, chunks.bounds[1:])
    ):
        assert (chunks.chars[span].sum(), chunks.tokens[span].sum()) == (
            len(text or ""),
            len(ids),
        )


def test_rejects_tokenizer_with_cross_word_dependencies(spark, tmp_path):
    tokenizer = Tokenizer.from_file(get_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="beyond the end of a word"):
        SharedEncoder(spark, str(tmp_path / "prefixed.json"))
