"""Test vectorized slice hashing against hashing each slice individually."""

import numpy as np
from hypothesis import example, given, settings
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from aislewise.llm.hashing import xxh64_slices


@settings(deadline=None)
@given(st.binary(max_size=80), st.integers(0, 2**64 - 1))
@example(bytes(range(176, 256)), 42)
@example(b"", 0)
def test_slice_hashes_match_reference_xxh64(data, seed):
    starts, stops = np.triu_indices(len(data) + 1)
    expected = [
        xxh64_intdigest(data[start:stop], seed) for start, stop in zip(starts, stops)
    ]
    assert (
        xxh64_slices(np.frombuffer(data, np.uint8), starts, stops, seed).tolist()
        == expected
    )


def test_empty_input_returns_no_hashes():
    empty_offsets = np.zeros(0, np.int64)
    assert (
        xxh64_slices(np.zeros(0, np.uint8), empty_offsets, empty_offsets, 42).tolist()
        == []
    )
